-- The turnover increments of the quote topic.
WITH input_quotes AS (SELECT *, msg_offset AS turn FROM @valid_messages)
SELECT * FROM @volume_increments
