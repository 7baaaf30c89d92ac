-- The first of each round's quotes that differ only in time.
SELECT *
FROM @listed_quotes
QUALIFY row_number() OVER (
    PARTITION BY trade_date, round_no, name, code, price, chg, pct_chg, ytd_pct, volume, amount,
                 turnover_rate, pe_ttm, dividend_yield, market_cap
    ORDER BY epoch_s, page, item_no) = 1
