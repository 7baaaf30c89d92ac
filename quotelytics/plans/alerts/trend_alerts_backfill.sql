-- Every quote at which a stock had moved one way more than four times and 0.3%.
SELECT seq, name, code, epoch_s, price, direction, move_count, prices, rate
FROM @history_streaks
WHERE move_count > 4 AND rate > 0.3
