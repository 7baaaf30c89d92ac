-- How the price went on 30, 60 and 300 seconds after each fast-change alert.
WITH closes AS (
    SELECT name, epoch_s, arg_max(price, seq) AS price FROM @complete_quotes GROUP BY name, epoch_s
), alerts AS (
    SELECT name, window_start + 30 AS window_end, unnest([30, 60, 300]) AS horizon_s, state
    FROM @fast_change_backfill
)
SELECT alerts.*,
       entered.price AS entry_price,
       CASE WHEN exited.epoch_s >= window_end THEN exited.price END AS exit_price,
       (exit_price - entry_price) / nullif(entry_price, 0) * 100 AS return_pct
FROM alerts
ASOF JOIN closes AS entered ON alerts.name = entered.name AND window_end > entered.epoch_s
ASOF JOIN closes AS exited ON alerts.name = exited.name AND window_end + horizon_s > exited.epoch_s
