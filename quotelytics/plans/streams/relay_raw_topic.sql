-- Relay each raw record once, in an envelope that names its origin, and read them back.
SELECT DISTINCT topic AS source_topic, partition_id AS source_partition, msg_offset
           AS source_offset,
       'key' AS msg_key, TRY(decode(msg_value)) AS line,
       CAST(json_object('topic', topic, 'partition', partition_id, 'offset', msg_offset, 'value',
           line)
            AS VARCHAR) AS envelope
FROM raw_messages
WHERE msg_value IS NULL OR line IS NOT NULL
