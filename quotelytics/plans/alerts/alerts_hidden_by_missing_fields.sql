-- Per name, the alerts raised now and those raised if unused fields could be missing.
WITH input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense,
           row_number() OVER (ORDER BY epoch_s, seq) AS turn
    FROM @dated_quotes
    WHERE name <> '' AND isfinite(price)
)
SELECT name, CAST(sum(COLUMNS('changes|alerts')) AS BIGINT) FROM @alerts_both_ways GROUP BY name
