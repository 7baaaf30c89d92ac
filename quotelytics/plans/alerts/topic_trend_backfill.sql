-- The trend alerts that the stream would raise on the recorded quote topic.
SELECT * FROM @stream_trend_alerts
