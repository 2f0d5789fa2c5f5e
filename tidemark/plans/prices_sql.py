"""Equivalent SQL (DuckDB dialect) for the read-only price jobs.

Views are named after the tables. A run's answer for an endpoint is its
status-200 row with a body from the highest attempt, ties by smallest
response_id. Parameters are the jobs' defaults (the day of the latest insert).
"""


def _answers(endpoint: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC, response_id ASC) AS rk
  FROM api_responses WHERE endpoint = '{endpoint}' AND status = 200 AND body IS NOT NULL) WHERE rk = 1)"""


_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"

GOLD_SPOT_PRICES_SQL = f"""
SELECT run_id, requested_at AS polled_at, price, price IS NOT NULL AS valid FROM (
  SELECT run_id, requested_at,
         CASE WHEN {_OBJECT} AND json_type(body, '$.price') IN {_NUMERIC}
              THEN CAST(json_extract_string(body, '$.price') AS DOUBLE) END AS price
  FROM {_answers('gold')})
"""

FX_THB_RATES_SQL = f"""
SELECT run_id, requested_at AS polled_at,
       CASE WHEN {_OBJECT} AND json_type(body, '$.rates.THB') IN {_NUMERIC}
            THEN CAST(json_extract_string(body, '$.rates.THB') AS DOUBLE) END AS thb_rate
FROM {_answers('fx')}
"""

QUOTE_OF_DAY_SQL = f"""
SELECT run_id, quote_date, content, 'Quote of the day: "' || content || '"' AS line FROM (
  SELECT run_id, CAST(requested_at AS DATE) AS quote_date,
         CASE WHEN {_OBJECT} AND json_type(body, '$.content') = 'VARCHAR'
              THEN json_extract_string(body, '$.content') END AS content
  FROM {_answers('quote')})
"""

CATALOG_SIZES_SQL = """
SELECT response_id, run_id, requested_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS coins
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE endpoint = 'catalog' AND status = 200)
"""

CRYPTO_ASSET_QUOTES_SQL = f"""
SELECT a.run_id, a.requested_at AS polled_at, m.key AS coin,
       CASE WHEN json_type(m.value, '$.usd') IN {_NUMERIC}
            THEN CAST(json_extract_string(m.value, '$.usd') AS DOUBLE) END AS usd,
       CASE WHEN json_type(m.value) <> 'OBJECT' THEN 'invalid'
            WHEN json_type(m.value, '$.usd') IS NULL THEN 'missing'
            WHEN json_type(m.value, '$.usd') = 'NULL' THEN 'null'
            WHEN json_type(m.value, '$.usd') IN {_NUMERIC} THEN 'ok'
            ELSE 'invalid' END AS status
FROM {_answers('crypto')} a, json_each(a.body) m
WHERE json_valid(a.body) AND json_type(a.body) = 'OBJECT'
"""

GOLD_IN_THB_SQL = f"""
SELECT g.run_id, g.price AS price_usd, f.thb_rate, g.price * f.thb_rate AS price_thb
FROM ({GOLD_SPOT_PRICES_SQL}) g JOIN ({FX_THB_RATES_SQL}) f USING (run_id)
WHERE g.valid AND f.thb_rate IS NOT NULL
"""

GOLD_THB_DAILY_SQL = f"""
SELECT CAST(g.polled_at AS DATE) AS day, count(*) AS runs, avg(g.price * f.thb_rate) AS avg_thb,
       min(g.price * f.thb_rate) AS min_thb, max(g.price * f.thb_rate) AS max_thb
FROM ({GOLD_SPOT_PRICES_SQL}) g JOIN ({FX_THB_RATES_SQL}) f USING (run_id)
WHERE g.valid AND f.thb_rate IS NOT NULL
GROUP BY 1
"""

CRYPTO_IN_THB_SQL = f"""
SELECT q.run_id, q.coin, q.usd, q.usd * f.thb_rate AS thb
FROM ({CRYPTO_ASSET_QUOTES_SQL}) q JOIN ({FX_THB_RATES_SQL}) f USING (run_id)
WHERE q.status IN ('ok', 'null') AND f.thb_rate IS NOT NULL
"""

RESPONSE_ERROR_RATES_SQL = """
SELECT endpoint, CAST(requested_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS transport_error,
       count(*) FILTER (WHERE attempt > 1) AS retried,
       count(*) FILTER (WHERE landed_at > requested_at + INTERVAL 1 HOUR) AS late,
       count(DISTINCT run_id) AS runs
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
GROUP BY 1, 2
"""

RUN_COMPLETENESS_SQL = """
SELECT run_id, endpoint, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       coalesce(bool_or(status = 200 AND body IS NOT NULL), false) AS answered,
       min(requested_at) AS first_requested, max(landed_at) AS last_landed
FROM api_responses GROUP BY 1, 2
"""

RESPONSE_OUTCOMES_SQL = """
SELECT response_id, run_id, endpoint, attempt, status,
       CASE WHEN status IS NULL THEN 'transport'
            WHEN status <> 200 THEN 'http'
            WHEN body IS NULL THEN 'empty'
            WHEN NOT json_valid(trim(body)) THEN 'malformed'
            WHEN endpoint = 'catalog' AND json_type(trim(body)) <> 'ARRAY' THEN 'malformed'
            WHEN endpoint <> 'catalog' AND json_type(trim(body)) <> 'OBJECT' THEN 'malformed'
            ELSE 'ok' END AS outcome,
       landed_at > requested_at + INTERVAL 1 HOUR AS late
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
"""

DAILY_GOLD_PRICES_SQL = """
SELECT id, price_usd, created_at FROM gold_price
WHERE created_at >= CAST(CAST((SELECT max(created_at) FROM gold_price) AS DATE) AS TIMESTAMP)
  AND created_at < CAST(CAST((SELECT max(created_at) FROM gold_price) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
"""

DAILY_CRYPTO_PRICES_SQL = """
SELECT id, symbol, price_usd, created_at FROM crypto_price
WHERE created_at >= CAST(CAST((SELECT max(created_at) FROM crypto_price) AS DATE) AS TIMESTAMP)
  AND created_at < CAST(CAST((SELECT max(created_at) FROM crypto_price) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
"""

DAILY_COIN_OHLC_SQL = """
SELECT symbol, CAST(created_at AS DATE) AS day, count(*) AS rows,
       arg_min(price_usd, (created_at, id)) FILTER (WHERE price_usd IS NOT NULL) AS open,
       max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, (created_at, id)) FILTER (WHERE price_usd IS NOT NULL) AS close
FROM crypto_price WHERE created_at IS NOT NULL AND symbol IS NOT NULL
GROUP BY 1, 2
"""

GOLD_DAILY_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS rows,
       arg_min(price_usd, (created_at, id)) FILTER (WHERE price_usd IS NOT NULL) AS first_usd,
       arg_max(price_usd, (created_at, id)) FILTER (WHERE price_usd IS NOT NULL) AS last_usd,
       min(price_usd) AS min_usd, max(price_usd) AS max_usd, avg(CAST(price_usd AS DOUBLE)) AS avg_usd
FROM gold_price WHERE created_at IS NOT NULL
GROUP BY 1
"""

LATEST_PRICE_PER_COIN_SQL = """
SELECT symbol, id, price_usd, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, id DESC) AS rk
  FROM crypto_price WHERE symbol IS NOT NULL AND price_usd IS NOT NULL AND created_at IS NOT NULL)
WHERE rk = 1
"""

TOP_COINS_BY_ROWS_SQL = """
SELECT month, CAST(rk AS INTEGER) AS rank, symbol, rows FROM (
  SELECT month, symbol, rows,
         row_number() OVER (PARTITION BY month ORDER BY rows DESC, symbol ASC) AS rk
  FROM (SELECT strftime(created_at, '%Y-%m') AS month, symbol, count(*) AS rows
        FROM crypto_price WHERE created_at IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 20
"""

GOLD_POLL_GAPS_SQL = """
WITH hrs AS (SELECT CAST(created_at AS DATE) AS day, list(DISTINCT CAST(hour(created_at) AS INTEGER)) AS h
             FROM gold_price WHERE created_at IS NOT NULL GROUP BY 1),
     days AS (SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
              FROM gold_price WHERE created_at IS NOT NULL)
SELECT d.day, CAST(coalesce(len(h.h), 0) AS INTEGER) AS hours_with_rows,
       list_sort(list_filter(range(0, 24)::INTEGER[], lambda x: NOT list_contains(coalesce(h.h, []::INTEGER[]), x))) AS missing_hours
FROM days d LEFT JOIN hrs h USING (day)
"""

PRICES_NEWEST_FIRST_SQL = """
SELECT target, id, day,
       row_number() OVER (PARTITION BY target, day ORDER BY created_at DESC, id DESC) AS position
FROM (SELECT 'gold_price' AS target, id, CAST(created_at AS DATE) AS day, created_at FROM gold_price
      WHERE created_at IS NOT NULL
      UNION ALL
      SELECT 'crypto_price', id, CAST(created_at AS DATE), created_at FROM crypto_price
      WHERE created_at IS NOT NULL)
"""

_CATALOG_IDS = """
SELECT DISTINCT c.response_id, c.requested_at,
       CASE WHEN json_type(e.value, '$.id') IN ('VARCHAR') THEN json_extract_string(e.value, '$.id')
            WHEN json_type(e.value, '$.id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract(e.value, '$.id')::VARCHAR
       END AS coin_id
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE endpoint = 'catalog' AND status = 200) c,
     json_each(c.body) e
WHERE json_valid(c.body) AND json_type(c.body) = 'ARRAY'
"""

STORED_COINS_NOT_IN_CATALOG_SQL = f"""
SELECT symbol, count(*) AS rows, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM crypto_price
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT coin_id FROM ({_CATALOG_IDS}) WHERE coin_id IS NOT NULL)
GROUP BY symbol
"""

CATALOG_COIN_CHANGES_SQL = f"""
WITH ids AS (SELECT * FROM ({_CATALOG_IDS}) WHERE coin_id IS NOT NULL),
     cats AS (SELECT DISTINCT c.response_id, c.requested_at
              FROM (SELECT DISTINCT ON (response_id) * FROM api_responses
                    WHERE endpoint = 'catalog' AND status = 200) c
              WHERE json_valid(c.body) AND json_type(c.body) = 'ARRAY'),
     pairs AS (SELECT response_id, lag(response_id) OVER (ORDER BY requested_at, response_id) AS prev_id FROM cats)
SELECT p.response_id, i.coin_id, 'added' AS change
FROM pairs p JOIN ids i ON i.response_id = p.response_id
WHERE p.prev_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids j WHERE j.response_id = p.prev_id AND j.coin_id = i.coin_id)
UNION ALL
SELECT p.response_id, i.coin_id, 'removed'
FROM pairs p JOIN ids i ON i.response_id = p.prev_id
WHERE NOT EXISTS (SELECT 1 FROM ids j WHERE j.response_id = p.response_id AND j.coin_id = i.coin_id)
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH closes AS (SELECT symbol, day, close FROM ({DAILY_COIN_OHLC_SQL}) WHERE close IS NOT NULL),
before AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM closes),
moved AS (
  SELECT *, CAST(close - previous_close AS DOUBLE) / CAST(previous_close AS DOUBLE) * 100 AS change_pct,
         CASE WHEN close > previous_close THEN 'up' ELSE 'down' END AS direction
  FROM before WHERE previous_close <> 0 AND close <> previous_close)
SELECT day, direction,
       row_number() OVER (PARTITION BY day, direction
                          ORDER BY CASE direction WHEN 'up' THEN -change_pct ELSE change_pct END, symbol) AS rank,
       symbol, close, previous_close, change_pct
FROM moved QUALIFY rank <= 10
"""

GOLD_COIN_CORRELATION_SQL = f"""
WITH both_closes AS (
  SELECT c.symbol, c.day, ln(CAST(c.close AS DOUBLE)) AS coin, ln(CAST(g.last_usd AS DOUBLE)) AS gold
  FROM ({DAILY_COIN_OHLC_SQL}) c JOIN ({GOLD_DAILY_SUMMARY_SQL}) g USING (day) WHERE c.close > 0 AND g.last_usd > 0),
changes AS (
  SELECT symbol, coin - lag(coin) OVER w AS coin, gold - lag(gold) OVER w AS gold
  FROM both_closes WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, count(coin) AS changes,
       CASE WHEN count(coin) >= 3 AND max(coin) - min(coin) > 1e-12 AND max(gold) - min(gold) > 1e-12
            THEN corr(coin, gold) END AS correlation
FROM changes GROUP BY symbol
"""

THB_PRICE_HISTORY_SQL = f"""
WITH rates AS (
  SELECT polled_at, arg_max(thb_rate, run_id) AS thb_rate FROM ({FX_THB_RATES_SQL})
  WHERE thb_rate IS NOT NULL GROUP BY polled_at),
stored AS (
  SELECT 'gold_price' AS target, id, CAST(NULL AS VARCHAR) AS symbol, created_at,
         CAST(price_usd AS DECIMAL(24, 8)) AS price_usd FROM gold_price
  UNION ALL SELECT 'crypto_price', id, symbol, created_at, CAST(price_usd AS DECIMAL(24, 8)) FROM crypto_price)
SELECT s.*, r.thb_rate, r.polled_at AS rate_at, CAST(s.price_usd AS DOUBLE) * r.thb_rate AS price_thb
FROM stored s ASOF LEFT JOIN rates r ON s.created_at >= r.polled_at
"""

PRICE_HISTORY_BY_DAY_SQL = """
SELECT target, day, count(*) AS rows, CAST(sum(price_usd) AS DECIMAL(38,8)) AS total_usd
FROM (SELECT 'gold_price' AS target, CAST(created_at AS DATE) AS day, CAST(price_usd AS DECIMAL(24,8)) AS price_usd FROM gold_price
      UNION ALL SELECT 'crypto_price', CAST(created_at AS DATE), CAST(price_usd AS DECIMAL(24,8)) FROM crypto_price)
GROUP BY target, day
"""

COIN_CATALOG_HISTORY_SQL = """
WITH bodies AS (SELECT DISTINCT ON (response_id) response_id, requested_at, body FROM api_responses
                WHERE endpoint = 'catalog' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
cats AS (SELECT *, row_number() OVER (ORDER BY requested_at, response_id) AS n FROM bodies),
entries AS (SELECT n, unnest(CAST(body AS JSON[])) AS e, generate_subscripts(CAST(body AS JSON[]), 1) AS pos FROM cats),
coins AS (SELECT DISTINCT ON (n, coin_id) n, e ->> '$.id' AS coin_id, e ->> '$.symbol' AS symbol, e ->> '$.name' AS name
          FROM entries WHERE e ->> '$.id' IS NOT NULL ORDER BY n, coin_id, pos),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY n) AS island FROM coins),
periods AS (SELECT coin_id, symbol, name, min(n) AS first, max(n) AS last, count(*) AS catalogs
            FROM islands GROUP BY coin_id, symbol, name, island)
SELECT coin_id, f.response_id AS first_response_id, symbol, name, f.requested_at AS valid_from, e.requested_at AS valid_to, catalogs
FROM periods p JOIN cats f ON f.n = p.first LEFT JOIN cats e ON e.n = p.last + 1
"""

PRICE_RISK_PROFILE_SQL = f"""
WITH closes AS (
  SELECT 'gold_price' AS target, CAST(NULL AS VARCHAR) AS symbol, day, last_usd AS close FROM ({GOLD_DAILY_SUMMARY_SQL}) WHERE last_usd > 0
  UNION ALL SELECT 'crypto_price', symbol, day, close FROM ({DAILY_COIN_OHLC_SQL}) WHERE close > 0),
units AS (SELECT target, symbol, day, CAST(close * 100000000 AS DOUBLE) AS close FROM closes),
changes AS (SELECT target, symbol, ln(close / lag(close) OVER (PARTITION BY target, symbol ORDER BY day)) AS change FROM units),
swings AS (SELECT target, symbol, count(*) AS days, CASE WHEN count(change) > 1 THEN stddev_samp(change) END AS volatility
           FROM changes GROUP BY target, symbol),
falls AS (SELECT a.target, a.symbol, a.day AS peak_day, b.day AS trough_day, (a.close - b.close) / a.close AS fall
          FROM units a JOIN units b ON a.target = b.target AND a.symbol IS NOT DISTINCT FROM b.symbol AND a.day < b.day AND b.close < a.close),
worst AS (SELECT DISTINCT ON (target, symbol) * FROM falls ORDER BY target, symbol, fall DESC, trough_day, peak_day DESC)
SELECT s.target, s.symbol, days, volatility, coalesce(fall, 0) * 100 AS max_fall_pct, peak_day, trough_day
FROM swings s LEFT JOIN worst w ON s.target = w.target AND s.symbol IS NOT DISTINCT FROM w.symbol
"""
