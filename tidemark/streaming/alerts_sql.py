"""The alerts of a whole price table as plain SQL, for tests of the stream."""

COIN_JUMP_ALERTS_SQL = """
WITH before AS (
  SELECT id, symbol, price_usd, created_at, lag(id) OVER w AS previous_id, lag(price_usd) OVER w AS previous_usd
  FROM crypto_price WHERE symbol IS NOT NULL AND price_usd > 0 WINDOW w AS (PARTITION BY symbol ORDER BY id))
SELECT *, CAST(price_usd - previous_usd AS DOUBLE) / CAST(previous_usd AS DOUBLE) * 100 AS change_pct
FROM before WHERE abs(price_usd - previous_usd) * 10 >= previous_usd
"""
