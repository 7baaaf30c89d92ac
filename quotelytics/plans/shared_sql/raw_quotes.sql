-- The readable lines on the raw topic.
WITH input_lines AS (SELECT TRY(decode(msg_value)) AS line FROM raw_messages)
SELECT * FROM @parsed_lines WHERE unreadable IS NULL
