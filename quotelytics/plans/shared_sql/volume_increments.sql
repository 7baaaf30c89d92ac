-- The turnover increments of input_quotes, which the including statement defines and orders by
-- turn.
WITH steps AS (
    SELECT *,
           volume - lag(volume) OVER stock_day AS volume_delta,
           CAST(trunc(first_value(volume / turnover_rate) OVER stock_day) AS BIGINT) * 100 AS shares
    FROM input_quotes
    WHERE volume IS NOT NULL AND turnover_rate <> 0
    WINDOW stock_day AS (PARTITION BY name, trade_date ORDER BY turn)
)
SELECT *, floor(volume_delta / nullif(shares, 0) * 100 * 100 + 0.5) / 100 AS rate
FROM steps
WHERE rate <> 0
