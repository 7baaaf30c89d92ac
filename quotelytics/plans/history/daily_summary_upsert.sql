-- Build the per-stock daily summary by merging in the history as three successive loads.
SELECT trade_date, code, quote_count, first_price, last_price, high, low, avg_price, last_epoch_s
FROM @stock_days
