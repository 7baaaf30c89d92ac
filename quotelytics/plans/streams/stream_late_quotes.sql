-- Divert the quotes that arrive after all their alert windows have closed.
SELECT msg_offset, name, code, price, epoch_s, lag_s
FROM @message_lags
WHERE epoch_s // 5 * 5 + 30 <= epoch_s + lag_s - 2
