-- Publish each stock's daily average, high, low and return from the archive.
WITH days AS (
    SELECT trade_date, name,
           first(code ORDER BY epoch_s, round_no, line_no) AS code,
           CAST(sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 4))) * 10000 AS HUGEINT) AS units,
           count(*) AS lines, max(price) AS high, min(price) AS low,
           first(price ORDER BY epoch_s, round_no, line_no) AS first_price,
           last(price ORDER BY epoch_s, round_no, line_no) AS last_price
    FROM @archived_quotes
    WHERE name IS NOT NULL
    GROUP BY trade_date, name
)
SELECT trade_date, name, code,
       sign(units) * ((abs(units) + 5 * lines) // (10 * lines)) / 1000 AS avg_price,
       high, low,
       floor((last_price - first_price) / nullif(first_price, 0) * 100 * 1000 + 0.5) / 1000
           AS return_pct,
       regexp_replace(printf('%.3f', return_pct), '0{1,2}$', '') || '%' AS return_text
FROM days
