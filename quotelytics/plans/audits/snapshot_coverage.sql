-- Each snapshot's stocks, compared with the day's and with the previous snapshot's.
WITH snapshots AS (
    SELECT trade_date, round_no, count(*) AS line_count,
           coalesce(list(DISTINCT code) FILTER (unreadable IS NULL AND code IS NOT NULL), [])
               AS codes
    FROM @archive_files
    WHERE trade_date IS NOT NULL
    GROUP BY trade_date, round_no
), compared AS (
    SELECT *,
           lag(codes) OVER (PARTITION BY trade_date ORDER BY round_no) AS previous,
           list_distinct(flatten(list(codes) OVER (PARTITION BY trade_date))) AS day_codes
    FROM snapshots
)
SELECT trade_date, round_no, line_count,
       len(codes) AS stock_count,
       len(day_codes) - len(codes) AS missing_count,
       CASE WHEN previous IS NOT NULL THEN len(codes) - len(list_intersect(codes, previous)) END
           AS added_count,
       len(previous) - len(list_intersect(codes, previous)) AS dropped_count
FROM compared
