-- The alerting windows of input_quotes, which the including statement defines.
SELECT * FROM @price_windows WHERE rate > 0.25
