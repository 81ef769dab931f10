"""DuckDB SQL for the expected outputs of the batch jobs."""

from ratelake.queries.shared_sql import (
    CLOSING_ROWS_CTE,
    COINS_CTE,
    DAY,
    LAST_ATTEMPTS_CTE,
    QUOTE_FIELDS,
    RATES_CTE,
    REFINED_COLUMNS,
    refined_columns,
    utc_day,
)

FETCH_API_RESPONSES = f"""
WITH {LAST_ATTEMPTS_CTE}
SELECT endpoint, request_date, batch_id, tries, succeeded, response_id, http_status,
       strlen(body) AS body_bytes
FROM last_tries
"""

INGEST_RATES = f"""
WITH {RATES_CTE}
SELECT response_id, name, timestamp, target, dt_partition, {", ".join(QUOTE_FIELDS)}
FROM rate_rows WHERE wins
"""

INGEST_COIN_LIST = f"""
WITH {COINS_CTE}
SELECT response_id, name, dt_partition, symbol, display_name, name_full, icon_url
FROM coin_rows WHERE wins
"""

_HISTORY_WITH_LOADED_DAYS = f"""
SELECT * FROM loaded
UNION ALL
SELECT {REFINED_COLUMNS} FROM refined_rates WHERE date NOT IN (SELECT date FROM loaded)
"""

REFINE_RATES_DAY = f"""
WITH loaded AS (
  SELECT {refined_columns()} FROM raw_rates WHERE dt_partition = {DAY} AND date IS NOT NULL
)
{_HISTORY_WITH_LOADED_DAYS}
"""

REFINE_RATES_BACKFILL = f"""
SELECT {refined_columns()} FROM raw_rates WHERE dt_partition IS NOT NULL AND date IS NOT NULL
"""

RUN_LAKE_END_TO_END = f"""
WITH {RATES_CTE},
loaded AS (SELECT {refined_columns(day_of="timestamp", measures="")} FROM rate_rows WHERE wins)
{_HISTORY_WITH_LOADED_DAYS}
"""

UPSERT_REFINED_RATES = f"""
WITH {CLOSING_ROWS_CTE},
taken AS (
  SELECT c.*, if(s.coin_name IS NULL, 'inserted', 'updated') AS action
  FROM closing c LEFT JOIN refined_rates s ON s.coin_name = c.coin_name AND s.date = c.date
  WHERE s.coin_name IS NULL OR c.timestamp_data_collected >= s.timestamp_data_collected
)
SELECT * FROM taken
UNION ALL
SELECT {REFINED_COLUMNS}, 'kept' FROM refined_rates ANTI JOIN taken USING (coin_name, date)
"""

RECOVER_TABLE_PARTITIONS = f"""
SELECT dt_partition, if(dt_partition < {DAY}, count(*), 0) AS rows_before, count(*) AS rows_after
FROM refined_rates GROUP BY dt_partition
"""

COMPACT_RAW_RATES = """
SELECT dt_partition, count(*) AS rows_before, count(DISTINCT quote_id) AS rows_after,
       count(DISTINCT name) AS coins, max(loaded_at) AS last_loaded_at
FROM raw_rates GROUP BY dt_partition
"""

REPAIR_REFINED_RATES = """
WITH blanked AS (
  SELECT coin_name, date,
    CASE WHEN exchange_rate > 0 THEN exchange_rate END AS rate,
    CASE WHEN highest_rate > 0 THEN highest_rate END AS high,
    CASE WHEN lowest_rate > 0 THEN lowest_rate END AS low,
    CASE WHEN volume_exchanged >= 0 THEN volume_exchanged END AS vol,
    CASE WHEN market_cap > 0 THEN market_cap END AS cap,
    CASE WHEN supply_ammount > 0 THEN supply_ammount END AS sup,
    volume_exchanged < 0
      OR least(exchange_rate, highest_rate, lowest_rate, market_cap, supply_ammount) <= 0 AS blanks
  FROM refined_rates
),
swapped AS (
  SELECT * REPLACE (if(high < low, low, high) AS high, if(high < low, high, low) AS low),
    high < low AS swaps
  FROM blanked
),
banded AS (
  SELECT *, [rate * slip FOR slip IN [1e-2, 1e-1, 1e1, 1e2]
             IF rate * slip BETWEEN 99e-2 * low AND 101e-2 * high] AS fitting,
    len(fitting) = 1 AND rate NOT BETWEEN 99e-2 * low AND 101e-2 * high AS rescales
  FROM swapped
),
rescaled AS (SELECT * REPLACE (if(rescales, fitting[1], rate) AS rate) FROM banded)
SELECT coin_name, date, coalesce(rate, cap / sup) AS exchange_rate, high AS highest_rate,
  low AS lowest_rate, vol AS volume_exchanged, coalesce(cap, rate * sup) AS market_cap,
  coalesce(sup, cap / rate) AS supply_ammount,
  nullif(concat_ws(',', if(blanks, 'blanked', NULL), if(swaps, 'swapped', NULL),
    if(rescales, 'rescaled', NULL), if(list_count([rate, cap, sup]) = 2, 'derived', NULL)), '')
    AS repairs
FROM rescaled
"""

POINT_IN_TIME_RATES = f"""
WITH quotes AS (
  SELECT DISTINCT quote_id, name, timestamp, rates, {utc_day("timestamp")} AS day,
    {utc_day("loaded_at")} AS load_day
  FROM raw_rates WHERE timestamp IS NOT NULL
),
replaced AS (
  SELECT own.quote_id, min(better.load_day) AS known_to
  FROM quotes own JOIN quotes better USING (name, day)
  WHERE (better.timestamp, better.quote_id) > (own.timestamp, own.quote_id)
  GROUP BY ALL
)
SELECT name AS coin_name, day AS date, load_day AS known_from, known_to, quote_id,
  rates.rate AS exchange_rate, rates.high AS highest_rate, rates.low AS lowest_rate,
  rates.vol AS volume_exchanged, rates.cap AS market_cap, rates.sup AS supply_ammount
FROM quotes LEFT JOIN replaced USING (quote_id)
WHERE known_to IS NULL OR known_to > load_day
"""

EXPIRE_RAW_RATES = """
SELECT quote_id,
  CASE WHEN dt_partition < DATE '2023-01-16' AND row_number() OVER latest_first > 1
    THEN 'archive' ELSE 'raw' END AS tier,
  copies, name, timestamp, dt_partition, rate
FROM (
  SELECT quote_id, name, timestamp, dt_partition, rates.rate AS rate, count(*) AS copies
  FROM raw_rates GROUP BY ALL
)
WINDOW latest_first AS (
  PARTITION BY name, dt_partition ORDER BY timestamp DESC NULLS LAST, quote_id DESC
)
"""
