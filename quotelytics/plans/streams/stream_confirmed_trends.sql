-- Publish the trend alerts that a turnover jump in the same stock has just confirmed.
SELECT alerts.msg_offset, alerts.name, direction, alerts.rate,
       count(*) AS jump_count, CAST(sum(volume_delta) AS BIGINT) AS jump_volume
FROM @topic_trend_alerts AS alerts
JOIN @topic_increments AS jumps
    ON jumps.name = alerts.name AND jumps.rate > 0 AND jumps.msg_offset <= alerts.msg_offset
   AND jumps.epoch_s BETWEEN alerts.epoch_s - 30 AND alerts.epoch_s
GROUP BY ALL
