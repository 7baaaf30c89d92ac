-- The quotes of the stocks that a user follows by name.
SELECT * FROM quotes WHERE name <> '' AND name IN (SELECT name FROM watchlist)
