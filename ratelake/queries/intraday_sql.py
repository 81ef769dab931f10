"""DuckDB SQL equivalents of the intraday queries."""

from ratelake.queries.shared_sql import PRICED_QUOTES_CTE, utc_day

_TICKS_CTE = f"""{PRICED_QUOTES_CTE},
ticks AS (
  SELECT * FROM used
  QUALIFY row_number() OVER (PARTITION BY name, timestamp ORDER BY quote_id DESC) = 1
)"""

_MICROS_PER_DAY = 86_400_000_000

QUOTES_IN_BTC = f"""
WITH {_TICKS_CTE}
SELECT quote_id, name, timestamp, rate, if(fresh, btc_quote_id, NULL) AS btc_quote_id,
       if(fresh, btc_rate, NULL) AS btc_rate, if(fresh, rate / btc_rate, NULL) AS rate_in_btc
FROM (SELECT q.*, b.quote_id AS btc_quote_id, b.rate AS btc_rate,
             epoch_us(q.timestamp) - epoch_us(b.timestamp) <= {_MICROS_PER_DAY} AS fresh
      FROM (SELECT * FROM used WHERE name <> 'BTC') q
      ASOF LEFT JOIN (SELECT * FROM ticks WHERE name = 'BTC') b ON q.timestamp >= b.timestamp)
"""

ROLLING_DAY_RANGE = f"""
WITH {PRICED_QUOTES_CTE}
SELECT quote_id, name, timestamp, rate, count(*) OVER span AS quotes_24h,
       max(rate) OVER span AS high_24h, min(rate) OVER span AS low_24h
FROM used
WINDOW span AS (PARTITION BY name ORDER BY epoch_us(timestamp) RANGE {_MICROS_PER_DAY - 1} PRECEDING)
"""

TIME_WEIGHTED_RATE = f"""
WITH {_TICKS_CTE},
dated AS (SELECT *, {utc_day("timestamp")} AS day, epoch_us(timestamp) AS micros FROM ticks),
held AS (
  SELECT *, (coalesce(lead(micros) OVER (PARTITION BY name, day ORDER BY micros),
                      epoch_us(CAST(day + 1 AS TIMESTAMP))) - micros) / 1e6 AS seconds
  FROM dated
)
SELECT name, day, count(*) AS quotes, sum(seconds) AS covered_seconds,
       sum(rate * seconds) / sum(seconds) AS weighted_rate
FROM held GROUP BY name, day
"""
