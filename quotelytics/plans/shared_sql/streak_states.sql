-- The streak after each of input_quotes, which the including statement defines and orders by turn.
WITH moves AS (
    SELECT *, coalesce(sign(price - lag(price) OVER (PARTITION BY name ORDER BY turn)), 1) AS move
    FROM input_quotes
), directions AS (
    SELECT *, CAST(last_value(nullif(move, 0) IGNORE NULLS)
                   OVER (PARTITION BY name ORDER BY turn) AS INTEGER) AS direction
    FROM moves
), flips AS (
    SELECT *,
           direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY name ORDER BY turn) AS flip
    FROM directions
), numbered AS (
    SELECT *, count(*) FILTER (flip) OVER (PARTITION BY name ORDER BY turn) AS streak_no FROM flips
), paths AS (
    SELECT *, list(price) FILTER (move <> 0)
               OVER (PARTITION BY name, streak_no ORDER BY turn) AS prices
    FROM numbered
)
SELECT *,
       len(prices) - 1 AS move_count,
       floor(direction * (price - prices[1]) / nullif(prices[1], 0) * 100 * 100 + 0.5) / 100 AS rate
FROM paths
