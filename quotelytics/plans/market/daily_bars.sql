-- Each stock's daily bar, with volume, average traded price and overnight gap.
SELECT code, trade_date, first_price AS open_price, high, low, last_price AS close_price,
       day_volume AS volume, day_amount AS amount,
       CASE WHEN day_volume > 0 THEN day_amount / day_volume END AS vwap,
       lag(last_price) OVER (PARTITION BY code ORDER BY trade_date) AS previous_close,
       (first_price - previous_close) / previous_close * 100 AS gap_pct
FROM @stock_days
