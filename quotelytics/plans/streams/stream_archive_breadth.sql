-- Keep each day's market breadth current as snapshot files land.
WITH days AS (
    SELECT trade_date, code, count(*) AS lines,
           last(price ORDER BY epoch_s, round_no, line_no)
               - first(price ORDER BY epoch_s, round_no, line_no) AS change
    FROM @archived_quotes
    WHERE code IS NOT NULL
    GROUP BY trade_date, code
)
SELECT trade_date, substr(code, 1, 2) AS market,
       count(*) FILTER (change > 0) AS rise,
       count(*) FILTER (change = 0) AS const,
       count(*) FILTER (change < 0) AS fall,
       CAST(sum(lines) AS BIGINT) AS line_count
FROM days
GROUP BY trade_date, market
