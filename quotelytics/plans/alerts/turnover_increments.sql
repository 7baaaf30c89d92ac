-- How much of each stock changed hands between one quote and the next.
SELECT seq, trade_date, name, code, price, volume_delta, shares, rate FROM @history_increments
