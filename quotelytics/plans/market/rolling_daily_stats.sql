-- A moving five-day view of each stock's close, high, low and return.
SELECT code, trade_date,
       CAST(count(*) OVER span AS INTEGER) AS day_count,
       last_price AS close_price,
       avg(last_price) OVER span AS avg_close,
       max(high) OVER span AS high,
       min(low) OVER span AS low,
       (last_price - first_value(first_price) OVER span) / first_value(first_price) OVER span * 100
           AS return_pct
FROM @stock_days
WINDOW span AS (PARTITION BY code ORDER BY trade_date ROWS 4 PRECEDING)
