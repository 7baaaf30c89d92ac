-- Join a topic at its newest offset, let the recording arrive, and return what was delivered.
WITH arrivals AS @message_lags, input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense, msg_offset AS turn
    FROM arrivals
    WHERE coalesce(lag_s, 0) <= 2
)
SELECT name AS stock_name, window_start AS epoch_s, 'change_warn' AS type, code AS stock_code,
       state, rate, NULL AS msg_offset, NULL AS lag_s
FROM @fast_windows
UNION ALL
SELECT name, epoch_s, 'late_quote', code, NULL, NULL, msg_offset, lag_s
FROM arrivals WHERE lag_s > 2
