-- The quotes that arrived too late for some or all of their alert windows.
WITH arrivals AS (
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest_s
    FROM @complete_quotes
)
SELECT seq, name, epoch_s, newest_s, newest_s - epoch_s AS lag_s,
       CAST(count(*) AS INTEGER) AS missed_windows, count(*) = 6 AS wholly_late
FROM (SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS ahead_s FROM arrivals)
WHERE epoch_s - (epoch_s % 5 + 5) % 5 + ahead_s <= newest_s - 2
GROUP BY seq, name, epoch_s, newest_s
