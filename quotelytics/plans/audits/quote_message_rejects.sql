-- The topic's messages that never reach the analyses, each with its reason.
WITH input_lines AS @envelopes
SELECT msg_offset, if(is_envelope, invalid, 'no_envelope') AS reason, msg_value
FROM @parsed_lines
WHERE invalid IS NOT NULL
