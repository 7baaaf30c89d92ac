-- Per code, the alerts raised now and those raised if stocks were told apart by code.
WITH input_quotes AS (
    SELECT * REPLACE (code AS name), epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense
    FROM @ordered_quotes
)
SELECT code, CAST(sum(COLUMNS('changes|alerts')) AS BIGINT) FROM @alerts_both_ways GROUP BY code
