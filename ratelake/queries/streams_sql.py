"""DuckDB reference queries for each streaming job's output after all input is processed."""

from ratelake.queries.shared_sql import (
    RATES_CTE,
    RESPONSES_CTE,
    PRICED_QUOTES_CTE,
    hour_start,
    refined_columns,
    utc_day,
)

STREAM_INGEST_RATES = f"""
WITH {RATES_CTE}
SELECT batch_id, dt_partition, name, response_id, timestamp, rate, high, low, vol, cap, sup
FROM rate_rows WHERE wins
"""

STREAM_REFINE_RATES = f"""
SELECT DISTINCT quote_id, {refined_columns()} FROM raw_rates WHERE date IS NOT NULL
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT *, (timeouts + http_errors + bad_bodies) / responses AS failure_share
FROM (SELECT endpoint, {hour_start("fetched_at")} AS hour_start, count(*) AS responses,
        count(*) FILTER (http_status IS NULL) AS timeouts,
        count(*) FILTER (http_status <> 200) AS http_errors,
        count(*) FILTER (http_status = 200 AND success IS DISTINCT FROM 'true') AS bad_bodies
      FROM (SELECT *, CAST(TRY_CAST(body AS JSON) -> '$.success' AS VARCHAR) AS success
            FROM responses)
      GROUP BY ALL)
"""

STREAM_LATEST_QUOTES = f"""
WITH {PRICED_QUOTES_CTE}
SELECT name, quote_id, timestamp, rate, vol, cap FROM used
QUALIFY row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, quote_id DESC) = 1
"""

STREAM_DAILY_TOP_TEN = f"""
WITH caps AS (
  SELECT name, {utc_day("timestamp")} AS day, rates.cap AS cap
  FROM raw_rates WHERE timestamp IS NOT NULL AND rates.cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, day ORDER BY timestamp DESC, quote_id DESC) = 1
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cap DESC, name) AS INT) AS position,
       name AS coin_name, cap / 1e9 AS market_cap_billion
FROM caps QUALIFY position <= 10
"""

STREAM_HOURLY_CANDLES = f"""
WITH {PRICED_QUOTES_CTE}
SELECT name, {hour_start("timestamp")} AS hour_start,
       first(rate ORDER BY timestamp, quote_id) AS open, max(rate) AS high, min(rate) AS low,
       last(rate ORDER BY timestamp, quote_id) AS close, count(*) AS quotes
FROM used GROUP BY name, hour_start
"""

STREAM_MOVE_ALERTS = f"""
WITH {PRICED_QUOTES_CTE}
SELECT quote_id, name, timestamp, rate, lag(quote_id) OVER coin AS previous_quote_id,
       lag(rate) OVER coin AS previous_rate, rate / lag(rate) OVER coin - 1 AS move
FROM used WINDOW coin AS (PARTITION BY name ORDER BY timestamp, quote_id)
QUALIFY move > 0.1 OR move < -0.1
"""

STREAM_QUOTE_SESSIONS = """
WITH quotes AS (
  SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
    PARTITION BY name ORDER BY timestamp)) > 1800e6 AS after_pause
  FROM (SELECT DISTINCT quote_id, name, timestamp FROM raw_rates WHERE timestamp IS NOT NULL)
)
SELECT name, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS quotes
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY name ORDER BY timestamp) AS session
      FROM quotes)
GROUP BY name, session
"""

STREAM_CHANGE_SINCE_CLOSE = f"""
WITH {PRICED_QUOTES_CTE}
SELECT quote_id, name, timestamp, rate, date AS close_date, exchange_rate AS close_rate,
       (rate - exchange_rate) / exchange_rate AS perc_diff
FROM (SELECT *, {utc_day("timestamp")} AS day FROM used)
ASOF LEFT JOIN (SELECT * FROM refined_rates WHERE exchange_rate > 0)
  ON name = coin_name AND day > date
"""
