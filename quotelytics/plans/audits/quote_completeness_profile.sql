-- Which missing fields keep quotes, and whole stocks, away from the alert analyses.
WITH flags AS (
    SELECT nullif(code, '') AS known_code,
           list_transform(
               [name <> '', code <> '', isfinite(price), isfinite(chg), isfinite(pct_chg),
                isfinite(ytd_pct), volume IS NOT NULL, isfinite(amount), isfinite(turnover_rate),
                isfinite(pe_ttm), isfinite(dividend_yield), isfinite(market_cap), epoch_s <> 0],
               lambda present: if(present, 0, 1)) AS gaps
    FROM quotes
), fields AS (
    SELECT known_code, list_sum(gaps) AS gap_count, unnest(gaps) = 1 AS missing,
           unnest(['name', 'code', 'price', 'chg', 'pct_chg', 'ytd_pct', 'volume', 'amount',
                   'turnover_rate', 'pe_ttm', 'dividend_yield', 'market_cap', 'epoch_s'])
                       AS field_name
    FROM flags
)
SELECT coalesce(substr(known_code, 1, 2), 'unknown') AS market, field_name,
       count(*) AS quote_count,
       count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (missing AND gap_count = 1) AS sole_cause_count,
       count(DISTINCT known_code) - count(DISTINCT known_code) FILTER (NOT missing)
           AS hidden_stock_count
FROM fields
GROUP BY ALL
