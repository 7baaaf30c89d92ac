-- Decode and validate the quote topic into a typed table.
SELECT msg_offset, trade_date, name, code, price, chg, pct_chg, ytd_pct, volume,
       coalesce(amount, 0) AS amount, turnover_rate, pe_ttm, dividend_yield, market_cap, epoch_s
FROM @valid_messages
