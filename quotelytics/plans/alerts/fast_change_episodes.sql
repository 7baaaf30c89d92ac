-- The overlapping alerts of each fast move, merged into one episode.
WITH marked AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY name, state ORDER BY window_start)
              >= 30 AS apart
    FROM @fast_change_backfill
), chains AS (
    SELECT *,
           count(*) FILTER (apart) OVER (PARTITION BY name, state ORDER BY window_start) AS episode
    FROM marked
)
SELECT name, state, min(window_start) AS start_s, max(window_start) + 30 AS end_s,
       count(*) AS window_count, max(rate) AS peak_rate
FROM chains
GROUP BY name, state, episode
