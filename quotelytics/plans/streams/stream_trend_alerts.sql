-- Alert while a stock keeps moving one way for more than four moves and 0.3%.
SELECT msg_offset, name, code, price, direction, move_count, prices, rate FROM @topic_trend_alerts
