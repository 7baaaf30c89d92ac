-- Each stock's first and last estimate of its tradable shares per day.
WITH estimates AS (
    SELECT *, CAST(trunc(volume / turnover_rate) AS BIGINT) * 100 AS estimate
    FROM @complete_quotes
    WHERE turnover_rate <> 0
)
SELECT name, trade_date,
       first(seq ORDER BY epoch_s, seq) AS first_seq,
       first(estimate ORDER BY epoch_s, seq) AS shares,
       last(estimate ORDER BY epoch_s, seq) AS closing_shares,
       (shares - closing_shares) / nullif(closing_shares, 0) * 100 AS error_pct
FROM estimates
GROUP BY name, trade_date
