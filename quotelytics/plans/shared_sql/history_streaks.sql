-- The streak after each complete quote of the history.
WITH input_quotes AS @ordered_quotes
SELECT * FROM @streak_states
