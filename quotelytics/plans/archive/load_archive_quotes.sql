-- Load the archive's readable lines into a typed table stored by trade date.
SELECT trade_date, round_no, line_no, substr(code, 1, 2) AS market, name, code, price, chg, pct_chg,
       ytd_pct, volume, amount, turnover_rate, pe_ttm, dividend_yield, market_cap, epoch_s
FROM @archived_quotes
