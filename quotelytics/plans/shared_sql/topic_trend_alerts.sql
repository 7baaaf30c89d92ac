-- The messages at which a streak alerts.
WITH input_quotes AS (SELECT *, msg_offset AS turn FROM @valid_messages)
SELECT * FROM @streak_states WHERE move_count > 4 AND rate > 0.3
