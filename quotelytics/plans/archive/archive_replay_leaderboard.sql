-- The turnover leaderboard that each archived day would have ended with.
WITH input_quotes AS (
    SELECT *, row_number() OVER (ORDER BY round_no, line_no) AS turn
    FROM @archived_quotes
    WHERE invalid IS NULL
)
SELECT trade_date,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY rate DESC, turn) AS INTEGER)
           AS place,
       round_no, line_no, name, code, volume_delta, shares, rate
FROM @volume_increments
QUALIFY place <= 5
