-- Publish fast-change alerts with the legacy quirks, for comparison during a migration.
WITH input_quotes AS (
    SELECT *, epoch_us(record_ts) // 1000000 AS time_s, msg_offset AS tie, market_cap AS sense,
           msg_offset AS turn
    FROM @valid_messages
    WHERE market_cap IS NOT NULL
)
SELECT name AS stock_name, window_start, 'change_warn' AS type, code AS stock_code, state, rate
FROM @fast_windows
