-- The sliding windows of input_quotes, which the including statement defines. Its columns say
-- when a quote counts (time_s), which of equal prices wins (tie), which extreme is the later
-- (sense), and whose code is reported (turn). A window without a direction has no rate.
WITH windows AS (
    SELECT name, time_s - (time_s % 5 + 5) % 5 - age_s AS window_start,
           first(code ORDER BY turn) AS code,
           max(price) AS high, first(sense ORDER BY price DESC, tie, sense) AS high_at,
           min(price) AS low, first(sense ORDER BY price, tie, sense) AS low_at,
           count(*) AS quote_count
    FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25]) AS age_s FROM input_quotes)
    GROUP BY name, window_start
)
SELECT name, window_start, code,
       CASE WHEN high_at > low_at THEN 'rise' WHEN high_at < low_at THEN 'fall' END AS state,
       floor((high - low) / nullif(CASE state WHEN 'rise' THEN low WHEN 'fall' THEN high END, 0)
             * 100 * 100 + 0.5) / 100 AS rate,
       high, low, quote_count
FROM windows
