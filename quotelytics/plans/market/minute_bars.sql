-- One-minute bars, with the volume traded in each.
WITH bars AS (
    SELECT code, trade_date, epoch_s - (epoch_s % 60 + 60) % 60 AS minute_start,
           first(price ORDER BY epoch_s, seq) AS open_price, max(price) AS high, min(price) AS low,
           last(price ORDER BY epoch_s, seq) AS close_price, count(*) AS quote_count,
           greatest(max(max(volume)) OVER (PARTITION BY code, trade_date ORDER BY minute_start), 0)
               AS level
    FROM @priced_quotes
    GROUP BY code, trade_date, minute_start
)
SELECT * EXCLUDE (trade_date, level),
       level - lag(level, 1, 0) OVER (PARTITION BY code, trade_date ORDER BY minute_start)
           AS traded_volume
FROM bars
