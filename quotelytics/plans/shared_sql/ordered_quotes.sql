-- Complete quotes, numbered in quote order.
SELECT *, row_number() OVER (ORDER BY epoch_s, seq) AS turn FROM @complete_quotes
