-- Each market's daily rising, flat and falling counts, one row per outcome.
WITH days AS (
    SELECT trade_date, market,
           sign(last(price ORDER BY epoch_s, seq) - first(price ORDER BY epoch_s, seq)) AS move
    FROM @dated_quotes
    WHERE code <> '' AND isfinite(price)
    GROUP BY trade_date, market, code
)
SELECT trade_date, market,
       unnest(['rise', 'const', 'fall']) AS outcome,
       unnest([count(*) FILTER (move > 0), count(*) FILTER (move = 0), count(*) FILTER (move < 0)])
           AS stock_count
FROM days
GROUP BY trade_date, market
