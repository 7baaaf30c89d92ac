-- Per day, how alert directions by time compare with the legacy ones by market value.
WITH by_time AS @fast_change_backfill, input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, market_cap AS sense FROM @ordered_quotes
)
SELECT DATE '1970-01-01' + CAST(floor((window_start + 28800) / 86400) AS INTEGER) AS trade_date,
       coalesce(by_time.state, 'none') AS state,
       coalesce(by_value.state, 'none') AS legacy_state,
       count(*) AS window_count
FROM by_time FULL JOIN @fast_windows AS by_value USING (name, window_start)
GROUP BY ALL
