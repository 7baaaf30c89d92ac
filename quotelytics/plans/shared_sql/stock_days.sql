-- The prices of each code and date.
SELECT code, trade_date, market,
       count(*) AS quote_count,
       first(price ORDER BY epoch_s, seq) AS first_price,
       last(price ORDER BY epoch_s, seq) AS last_price,
       max(price) AS high,
       min(price) AS low,
       avg(price) AS avg_price,
       max(epoch_s) AS last_epoch_s,
       last(name ORDER BY epoch_s, seq) AS last_name,
       first(market_cap ORDER BY epoch_s, seq)
           FILTER (isfinite(market_cap) AND market_cap > 0) AS weight,
       last(volume ORDER BY epoch_s, seq) FILTER (volume NOTNULL AND isfinite(amount))
           AS day_volume,
       last(amount ORDER BY epoch_s, seq) FILTER (volume NOTNULL AND isfinite(amount))
           AS day_amount,
       (last_price - first_price) / first_price * 100 AS day_return
FROM @priced_quotes
GROUP BY code, trade_date, market
