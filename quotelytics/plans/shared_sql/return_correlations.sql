-- The correlation of each two codes with at least eight shared dates and changing returns.
WITH days AS @stock_days
SELECT own.code, peer.code AS peer_code,
       count(*) AS shared_days,
       round(corr(own.day_return, peer.day_return), 6) AS correlation
FROM days AS own JOIN days AS peer ON own.trade_date = peer.trade_date AND own.code <> peer.code
GROUP BY own.code, peer.code
HAVING shared_days >= 8
   AND min(own.day_return) < max(own.day_return) AND min(peer.day_return) < max(peer.day_return)
