-- Every message of the quote topic, with its line and its origin where it has them.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) THEN msg_value END AS document,
           json_type(document, '$.topic') = 'VARCHAR'
               AND json_type(document, '$.partition') IN ('BIGINT', 'UBIGINT')
               AND json_type(document, '$.offset') IN ('BIGINT', 'UBIGINT') AS has_origin
    FROM quote_messages
)
SELECT msg_offset, record_ts, msg_value,
       json_type(document) = 'OBJECT' AS is_envelope,
       CASE WHEN json_type(document, '$.value') = 'VARCHAR' THEN document ->> '$.value' END AS line,
       CASE WHEN has_origin THEN document ->> '$.topic' END AS source_topic,
       CASE WHEN has_origin THEN CAST(document ->> '$.partition' AS INTEGER) END
           AS source_partition,
       CASE WHEN has_origin THEN CAST(document ->> '$.offset' AS BIGINT) END AS source_offset
FROM documents
