-- The midpoint between each quote's price and its stock's previous price.
SELECT seq, name, price,
       lag(price) OVER (PARTITION BY name ORDER BY epoch_s, seq) AS previous_price,
       (price + previous_price) / 2 AS mid_price
FROM @complete_quotes
