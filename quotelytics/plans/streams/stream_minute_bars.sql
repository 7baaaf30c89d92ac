-- Turn the quote topic into one-minute price bars.
SELECT code, epoch_s // 60 * 60 AS minute_start,
       first(price ORDER BY epoch_s, msg_offset) AS open_price, max(price) AS high, min(price)
           AS low,
       last(price ORDER BY epoch_s, msg_offset) AS close_price,
       avg(price) AS avg_price, count(*) AS quote_count
FROM @valid_messages
GROUP BY code, minute_start
