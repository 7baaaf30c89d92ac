-- A running count of each stock's price changes.
WITH moves AS (
    SELECT *, coalesce(sign(price - lag(price)
               OVER (PARTITION BY name ORDER BY epoch_s, seq)), 0) AS step
    FROM @complete_quotes
)
SELECT seq, name, price, CAST(step AS INTEGER) AS move,
       count(*) FILTER (step <> 0) OVER (PARTITION BY name ORDER BY epoch_s, seq) AS change_count,
       change_count + 1 AS level_count
FROM moves
