-- The batch side end to end: landed responses, the CSV archive, the market report.
WITH days AS (
    SELECT trade_date, code, count(*) AS lines,
           last(price ORDER BY epoch_s, round_no, page, item_no)
               - first(price ORDER BY epoch_s, round_no, page, item_no) AS change
    FROM @round_snapshots
    WHERE code IS NOT NULL AND price IS NOT NULL
    GROUP BY trade_date, code
)
SELECT trade_date, substr(code, 1, 2) AS market,
       CAST(sum(lines) AS BIGINT) AS quote_count,
       count(*) FILTER (change > 0) AS rise,
       count(*) FILTER (change = 0) AS const,
       count(*) FILTER (change < 0) AS fall
FROM days
GROUP BY trade_date, market
