-- The turnover increments that the stream would publish for the recorded quote topic.
SELECT * FROM @stream_turnover_increments
