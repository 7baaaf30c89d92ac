-- Rising, flat and falling stocks per market as of each minute.
WITH bars AS (
    SELECT market, trade_date, code, epoch_s - (epoch_s % 60 + 60) % 60 AS bar_start,
           first(price ORDER BY epoch_s, seq) AS open_price,
           last(price ORDER BY epoch_s, seq) AS close_price
    FROM @priced_quotes
    GROUP BY ALL
), standings AS (
    SELECT market, minute_start, trade_date,
           arg_max(close_price, bar_start) - arg_min(open_price, bar_start) AS change
    FROM (SELECT DISTINCT market, trade_date, bar_start AS minute_start FROM bars)
    JOIN bars USING (market, trade_date)
    WHERE bar_start <= minute_start
    GROUP BY market, minute_start, trade_date, code
)
SELECT market, minute_start, trade_date,
       count(*) FILTER (change > 0) AS rise,
       count(*) FILTER (change = 0) AS const,
       count(*) FILTER (change < 0) AS fall
FROM standings
GROUP BY ALL
