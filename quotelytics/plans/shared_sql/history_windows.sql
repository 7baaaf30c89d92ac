-- Every 30-second window in which a stock has a complete quote.
WITH input_quotes AS (
    SELECT *, epoch_s AS time_s, epoch_s AS tie, epoch_s AS sense FROM @ordered_quotes
)
SELECT * FROM @price_windows
