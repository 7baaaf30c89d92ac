-- Stocks per date and market, by their outcome since the first quote and since the previous close.
WITH days AS (
    SELECT trade_date, market,
           last(price ORDER BY epoch_s, seq) - first(price ORDER BY epoch_s, seq) AS since_open,
           last(chg ORDER BY epoch_s, seq) FILTER (isfinite(chg)) AS since_close
    FROM @priced_quotes
    GROUP BY code, trade_date, market
)
SELECT trade_date, market,
       CASE sign(since_open) WHEN 1 THEN 'rise' WHEN 0 THEN 'const' ELSE 'fall' END AS outcome,
       CASE sign(since_close) WHEN 1 THEN 'rise' WHEN 0 THEN 'const' WHEN -1 THEN 'fall'
           ELSE 'unknown' END AS outcome_on_close,
       count(*) AS stock_count
FROM days
GROUP BY ALL
