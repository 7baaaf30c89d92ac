-- Dated quotes with a code and a positive price.
SELECT * FROM @dated_quotes WHERE code <> '' AND isfinite(price) AND price > 0
