-- The outcome of each request to the quote service, and its number of quotes.
SELECT round_no, page, epoch_s, trade_date, outcome, coalesce(len(items), 0) AS quote_count
FROM @responses
