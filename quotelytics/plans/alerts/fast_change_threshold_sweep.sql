-- What each of five fast-change thresholds would have raised.
SELECT basis_points,
       count(*) FILTER (state = 'rise') AS rise_count,
       count(*) FILTER (state = 'fall') AS fall_count,
       count(DISTINCT name) AS name_count
FROM (SELECT unnest([10, 25, 50, 100, 200]) AS basis_points)
LEFT JOIN @history_windows ON rate > basis_points / 100
GROUP BY basis_points
