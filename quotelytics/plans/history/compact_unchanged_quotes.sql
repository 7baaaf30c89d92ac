-- Store the history with each run of unchanged quotes folded into one row.
WITH compared AS (
    SELECT *,
           (name, price, chg, pct_chg, ytd_pct, volume, amount, turnover_rate, pe_ttm,
            dividend_yield, market_cap) AS contents
    FROM @dated_quotes
    WHERE code <> ''
), marked AS (
    SELECT *, contents IS DISTINCT FROM
              lag(contents) OVER (PARTITION BY code, trade_date ORDER BY epoch_s, seq) AS changed
    FROM compared
), runs AS (
    SELECT *, count(*) FILTER (changed)
               OVER (PARTITION BY code, trade_date ORDER BY epoch_s, seq) AS run
    FROM marked
)
SELECT first(seq ORDER BY epoch_s, seq) AS seq, trade_date, code, price, volume,
       min(epoch_s) AS epoch_s, max(epoch_s) AS last_epoch_s, count(*) AS quote_count
FROM runs
GROUP BY trade_date, code, price, volume, run
