-- Dated quotes that lack no field.
SELECT *
FROM @dated_quotes
WHERE name <> '' AND code <> '' AND volume IS NOT NULL
  AND isfinite(price) AND isfinite(chg) AND isfinite(pct_chg) AND isfinite(ytd_pct)
  AND isfinite(amount) AND isfinite(turnover_rate) AND isfinite(pe_ttm)
  AND isfinite(dividend_yield) AND isfinite(market_cap)
