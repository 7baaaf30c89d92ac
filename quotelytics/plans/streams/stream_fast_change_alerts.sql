-- Publish a JSON alert whenever a stock moves by more than 0.25% within 30 seconds.
WITH input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense, msg_offset AS turn
    FROM @valid_messages
)
SELECT name AS stock_name, window_start, 'change_warn' AS type, code AS stock_code, state, rate
FROM @fast_windows
