-- Remove the envelopes that the relay sent more than once.
SELECT msg_offset, source_topic, source_partition, source_offset, msg_value
FROM @envelopes
QUALIFY source_topic IS NULL
     OR msg_offset = min(msg_offset)
         OVER (PARTITION BY source_topic, source_partition, source_offset)
