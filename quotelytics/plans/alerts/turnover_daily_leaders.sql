-- Each market's five stocks with the largest turnover increment per day.
WITH best AS (
    SELECT *
    FROM @history_increments
    QUALIFY row_number() OVER (PARTITION BY trade_date, market, name ORDER BY rate DESC, turn) = 1
)
SELECT trade_date, market,
       CAST(row_number() OVER (PARTITION BY trade_date, market ORDER BY rate DESC, turn) AS INTEGER)
           AS place,
       seq, name, rate
FROM best
QUALIFY place <= 5
