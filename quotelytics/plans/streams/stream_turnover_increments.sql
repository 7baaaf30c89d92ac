-- Publish every turnover increment as it happens.
SELECT msg_offset, trade_date, name, code, price, volume_delta, shares, rate FROM @topic_increments
