-- Each fast-change alert with the volume traded during and before its window.
SELECT alerts.name, window_start, state, alerts.rate,
       count(*) FILTER (epoch_s >= window_start) AS increment_count,
       CAST(coalesce(sum(volume_delta) FILTER (epoch_s >= window_start), 0) AS BIGINT)
           AS volume_during,
       CAST(coalesce(sum(volume_delta) FILTER (epoch_s < window_start), 0) AS BIGINT)
           AS volume_before
FROM @fast_change_backfill AS alerts
LEFT JOIN @history_increments AS increments
    ON alerts.name = increments.name AND epoch_s >= window_start - 300
        AND epoch_s < window_start + 30
GROUP BY alerts.name, window_start, state, alerts.rate
