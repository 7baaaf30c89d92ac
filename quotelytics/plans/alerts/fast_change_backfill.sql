-- Every 30-second window in which a stock moved by more than 0.25%.
SELECT * FROM @history_windows WHERE rate > 0.25
