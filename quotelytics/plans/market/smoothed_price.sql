-- Each stock's price, smoothed quote by quote through the day.
SELECT seq, code, trade_date, price,
       list_reduce(list(price) OVER (PARTITION BY code, trade_date ORDER BY epoch_s, seq),
                   lambda earlier, latest: (latest + earlier) / 2) AS smoothed
FROM @priced_quotes
