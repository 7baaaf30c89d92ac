-- The direction, length and price path of its stock's streak after each quote.
SELECT seq, name, price, streak_no, direction, move_count, prices FROM @history_streaks
