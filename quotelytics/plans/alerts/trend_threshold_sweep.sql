-- What each of 25 pairs of trend thresholds would have raised.
WITH settings AS (
    SELECT warn_count, unnest([10, 20, 30, 50, 100]) AS warn_basis_points
    FROM (SELECT unnest([2, 3, 4, 5, 6]) AS warn_count)
)
SELECT warn_count, warn_basis_points,
       count(seq) AS alert_count,
       count(DISTINCT (name, streak_no)) FILTER (seq IS NOT NULL) AS streak_count,
       count(DISTINCT name) AS name_count
FROM settings LEFT JOIN @history_streaks
    ON move_count > warn_count AND rate > warn_basis_points / 100
GROUP BY warn_count, warn_basis_points
