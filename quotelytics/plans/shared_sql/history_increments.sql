-- The turnover increments of the history.
WITH input_quotes AS @ordered_quotes
SELECT * FROM @volume_increments
