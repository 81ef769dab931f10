"""DuckDB SQL queries for data quality checks on API responses and data lake layers."""

from ratelake.queries.shared_sql import (
    CLOSING_ROWS_CTE,
    PRICED_CTE,
    QUOTE_FIELDS,
    RATES_CTE,
    response_validation_ctes,
    utc_day,
)

_RESPONSE_VALIDATION_CTES = f"""{response_validation_ctes("rate_responses", "rates")},
{response_validation_ctes("coin_responses", "crypto")}"""

VALIDATE_RESPONSES = f"""
WITH {_RESPONSE_VALIDATION_CTES}
SELECT endpoint, response_id, request_date, status,
       CAST(if(status IN ('ok', 'partial'), tickers, 0) AS INT) AS tickers
FROM (SELECT 'rates' AS endpoint, * FROM rates_statuses
      UNION ALL
      SELECT 'list', * FROM crypto_statuses)
"""


def _undeclared_fields_sql(
    endpoint: str, map_field: str, document_fields: tuple, entry_fields: tuple
) -> str:
    return f"""
  SELECT '{endpoint}' AS endpoint, 'document' AS level, field, response_id, request_date
  FROM {map_field}_documents, unnest(json_keys(doc)) AS sent(field)
  WHERE field NOT IN {document_fields}
  UNION
  SELECT '{endpoint}', 'entry', field, response_id, request_date
  FROM {map_field}_documents JOIN {map_field}_entries USING (response_id),
       unnest(json_keys(entry)) AS sent(field)
  WHERE entry_type = 'OBJECT' AND field NOT IN {entry_fields}"""


_RATES_FIELDS = ("success", "terms", "privacy", "timestamp", "target", "rates")
_COIN_FIELDS = ("symbol", "name", "name_full", "icon_url")

RESPONSE_SCHEMA_DRIFT = f"""
WITH {_RESPONSE_VALIDATION_CTES},
undeclared AS (
  {_undeclared_fields_sql("rates", "rates", _RATES_FIELDS, QUOTE_FIELDS)}
  UNION
  {_undeclared_fields_sql("list", "crypto", ("success", "crypto"), _COIN_FIELDS)}
)
SELECT endpoint, level, field, count(*) AS responses, min(request_date) AS first_date,
       max(request_date) AS last_date
FROM undeclared GROUP BY ALL
"""

UNLOADED_REQUESTS = f"""
WITH {_RESPONSE_VALIDATION_CTES}
SELECT endpoint, request_date, batch_id, count(*) AS responses, max(fetched_at) AS last_fetched_at,
       last(http_status ORDER BY fetched_at, response_id) AS http_status,
       last(status ORDER BY fetched_at, response_id) AS reason
FROM (SELECT 'rates' AS endpoint, * FROM rates_statuses
      UNION ALL
      SELECT 'list', * FROM crypto_statuses)
GROUP BY endpoint, request_date, batch_id HAVING NOT bool_or(status IN ('ok', 'partial'))
"""

RATE_REVISIONS = f"""
WITH {RATES_CTE},
ends AS (
  SELECT batch_id, dt_partition,
         first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
         last(response_id ORDER BY fetched_at, response_id) AS last_response_id
  FROM accepted_rates GROUP BY ALL HAVING count(*) > 1
),
earlier AS (
  SELECT ends.*, name, rate, true AS held
  FROM ends JOIN rate_rows ON response_id = first_response_id
),
later AS (
  SELECT ends.*, name, rate, true AS held
  FROM ends JOIN rate_rows ON response_id = last_response_id
)
SELECT batch_id, dt_partition, name, first_response_id, last_response_id,
       earlier.rate AS first_rate, later.rate AS last_rate,
       CASE WHEN earlier.held IS NULL THEN 'added' WHEN later.held IS NULL THEN 'dropped'
            ELSE 'revised' END AS change
FROM earlier FULL JOIN later
  USING (batch_id, dt_partition, name, first_response_id, last_response_id)
WHERE earlier.held IS NULL OR later.held IS NULL OR earlier.rate IS DISTINCT FROM later.rate
"""

REPORTED_CHANGE_AUDIT = f"""
WITH closes AS (
  SELECT name, {utc_day("timestamp")} AS day, if(rates.rate > 0, rates.rate, NULL) AS close,
         rates.change_pct AS reported
  FROM raw_rates WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, day ORDER BY timestamp DESC, quote_id DESC) = 1
)
SELECT date, count(*) AS coins, count(gap) AS compared, count(*) FILTER (gap > 0.5) AS disagreeing,
       max(gap) AS largest_gap
FROM (SELECT t.day AS date, abs(100 * ((t.close - y.close) / y.close) - t.reported) AS gap
      FROM closes t LEFT JOIN closes y ON y.name = t.name AND y.day = t.day - 1)
GROUP BY date
"""

PLAN_BACKFILL = """
WITH known AS (
  SELECT request_date AS day FROM rate_responses
  UNION SELECT dt_partition FROM raw_rates
  UNION SELECT dt_partition FROM refined_rates
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known
),
layers AS (
  SELECT day,
    (SELECT count(*) FROM rate_responses WHERE request_date = day AND http_status = 200)
      AS responses,
    (SELECT count(DISTINCT quote_id) FROM raw_rates WHERE dt_partition = day) AS raw_quotes,
    (SELECT count(*) FROM refined_rates WHERE dt_partition = day) AS refined_rows,
    (SELECT max(loaded_at) FROM raw_rates WHERE dt_partition = day)
      > (SELECT max(timestamp_data_collected) FROM refined_rates WHERE dt_partition = day)
      AS outdated
  FROM days
)
SELECT day, responses, raw_quotes, refined_rows,
  CASE WHEN raw_quotes > 0 AND (refined_rows = 0 OR outdated) THEN 'refine'
       WHEN refined_rows > 0 THEN 'done'
       WHEN responses > 0 THEN 'ingest'
       ELSE 'fetch' END AS action
FROM layers
"""

RECONCILE_RAW_REFINED = f"""
WITH {CLOSING_ROWS_CTE}
SELECT date, coin_name, c.exchange_rate AS raw_rate, r.exchange_rate AS refined_rate,
  CASE WHEN r.dt_partition IS NULL THEN 'only_raw'
       WHEN c.dt_partition IS NULL THEN 'only_refined'
       WHEN c.exchange_rate IS NOT DISTINCT FROM r.exchange_rate THEN 'same'
       ELSE 'differs' END AS status,
  (c.exchange_rate - r.exchange_rate) / nullif(r.exchange_rate, 0) AS relative_diff
FROM closing c FULL JOIN refined_rates r USING (date, coin_name)
WHERE date IN (SELECT date FROM closing INTERSECT SELECT date FROM refined_rates)
"""

QUOTE_QUALITY_CHECK = """
SELECT DISTINCT quote_id, rule, name
FROM (SELECT quote_id, name, timestamp, unnest(rates) FROM raw_rates),
  unnest([
    if(timestamp IS NULL, 'no_timestamp', NULL),
    if(rate IS NULL, 'no_rate', NULL),
    if(rate <= 0, 'rate_not_positive', NULL),
    if(vol < 0 OR cap < 0 OR sup < 0, 'negative_amount', NULL),
    if(high < low, 'high_below_low', NULL),
    if(low <= high AND (rate < low OR rate > high), 'rate_outside_range', NULL),
    if(rate > 0 AND cap > 0 AND sup > 0 AND abs(cap - rate * sup) > 0.01 * cap,
       'cap_mismatch', NULL)
  ]) AS broken(rule)
WHERE rule IS NOT NULL
"""

REFINED_MEASURE_PROFILE = """
SELECT date, measure, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (value = 0) AS zero_rows, count(*) FILTER (value < 0) AS negative_rows,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM refined_rates UNPIVOT INCLUDE NULLS (value FOR measure IN (
  exchange_rate, highest_rate, lowest_rate, volume_exchanged, market_cap, supply_ammount))
GROUP BY date, measure
"""

LOAD_LATENESS = f"""
WITH quotes AS (
  SELECT quote_id, {utc_day("timestamp")} AS day,
         (epoch_us(loaded_at) - epoch_us(timestamp)) / 1e6 AS delay, count(*) - 1 AS repeats
  FROM raw_rates WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT day, count(*) AS quotes, CAST(sum(repeats) AS BIGINT) AS repeated_rows,
       count(*) FILTER (delay > 3600) AS late_quotes,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM quotes GROUP BY day
"""

COVERAGE_GAPS = """
WITH gaps AS (
  SELECT coin_name, lag(date) OVER (PARTITION BY coin_name ORDER BY date) + 1 AS gap_start,
         date - 1 AS gap_end
  FROM refined_rates QUALIFY gap_start <= gap_end
),
loaded AS (SELECT DISTINCT date FROM refined_rates)
SELECT *, CAST(gap_end - gap_start + 1 AS INT) AS missing_days,
  CAST(gap_end - gap_start + 1
       - (SELECT count(*) FROM loaded WHERE date BETWEEN gap_start AND gap_end) AS INT)
    AS lake_wide_days
FROM gaps
"""

STALE_RATE_RUNS = """
SELECT coin_name, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INT) AS days,
       exchange_rate, max(date) = (SELECT max(date) FROM refined_rates) AS ongoing
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY coin_name, exchange_rate
                                               ORDER BY date) AS INT) AS run
      FROM refined_rates WHERE exchange_rate IS NOT NULL)
GROUP BY coin_name, exchange_rate, run HAVING count(*) >= 3
"""

RATE_OUTLIERS = f"""
WITH {PRICED_CTE}
SELECT p.coin_name, p.date, p.exchange_rate, median(n.exchange_rate) AS local_median,
       p.exchange_rate / median(n.exchange_rate) AS ratio
FROM priced p JOIN priced n
  ON n.coin_name = p.coin_name AND n.date BETWEEN p.date - 3 AND p.date + 3
GROUP BY p.coin_name, p.date, p.exchange_rate
HAVING count(*) >= 3 AND (ratio > 4 OR ratio < 0.25)
"""
