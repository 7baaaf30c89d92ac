-- The quotes whose price is more than 2% above, or below, both neighbours and the local median.
WITH neighbours AS (
    SELECT seq, trade_date, name, code, epoch_s,
           lag(price) OVER stock_day AS previous_price,
           price,
           lead(price) OVER stock_day AS next_price,
           median(price) OVER (stock_day ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS median_price
    FROM @complete_quotes
    WINDOW stock_day AS (PARTITION BY name, trade_date ORDER BY epoch_s, seq)
)
SELECT *, (price - median_price) / nullif(median_price, 0) * 100 AS spike_pct
FROM neighbours
WHERE previous_price IS NOT NULL AND next_price IS NOT NULL
    AND greatest(price - greatest(previous_price, next_price, median_price),
                 least(previous_price, next_price, median_price) - price)
        / nullif(abs(median_price), 0) * 100 > 2
