-- Keep a table of each stock's newest quote.
SELECT code, msg_offset, name, price, volume, epoch_s,
       count(*) OVER (PARTITION BY code) AS message_count
FROM @valid_messages
QUALIFY row_number() OVER (PARTITION BY code ORDER BY epoch_s DESC, msg_offset DESC) = 1
