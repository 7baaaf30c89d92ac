-- Quotes with a known time, with their date at UTC+8 and their market.
SELECT *,
       DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400) AS INTEGER) AS trade_date,
       substr(code, 1, 2) AS market
FROM quotes
WHERE epoch_s <> 0
