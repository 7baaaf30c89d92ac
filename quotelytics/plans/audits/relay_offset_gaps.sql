-- The ranges of raw-topic offsets that the relay never delivered.
SELECT source_topic, source_partition,
       lag(source_offset)
           OVER (PARTITION BY source_topic, source_partition ORDER BY source_offset) + 1
           AS first_missing,
       source_offset - 1 AS last_missing,
       source_offset - first_missing AS missing_count
FROM @envelopes
QUALIFY missing_count > 0
