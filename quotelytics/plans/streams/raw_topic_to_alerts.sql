-- The stream side end to end: raw topic, relay, decoding, and fast-change alerts.
WITH input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense, code AS turn
    FROM @raw_quotes
    WHERE invalid IS NULL
)
SELECT name AS stock_name, window_start, 'change_warn' AS type, code AS stock_code, state, rate
FROM @fast_windows
