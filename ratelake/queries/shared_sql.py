"""DuckDB SQL fragments shared by the `*_sql` modules."""

from ratelake.queries import DEFAULT_DAY

DAY = f"DATE '{DEFAULT_DAY}'"

WATCHLIST = "('BTC', 'ETH', 'USDT', 'BNB', 'XRP', 'ADA', 'DOGE', 'LINK', 'LTC', 'TRX')"

QUOTE_FIELDS = ("rate", "high", "low", "vol", "cap", "sup", "change", "change_pct")

REFINED_COLUMNS = """coin_name, timestamp_data_collected, currency, date, exchange_rate,
  highest_rate, lowest_rate, volume_exchanged, market_cap, supply_ammount, dt_partition"""


def utc_day(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def hour_start(timestamp_expr: str) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / 3600e6) * 3600)"


def refined_columns(day_of: str = "date", measures: str = "rates.") -> str:
    """Build the SELECT list that maps a raw row to the refined schema."""
    return f"""name AS coin_name, timestamp AS timestamp_data_collected, target AS currency,
  {utc_day(day_of)} AS date, {measures}rate AS exchange_rate, {measures}high AS highest_rate,
  {measures}low AS lowest_rate, {measures}vol AS volume_exchanged, {measures}cap AS market_cap,
  {measures}sup AS supply_ammount, {utc_day(day_of)} AS dt_partition"""


def response_validation_ctes(table: str, map_field: str) -> str:
    """Build the `<map_field>_documents`, `_entries` and `_statuses` CTEs."""
    is_rates = map_field == "rates"
    non_numeric_predicate = " OR ".join(
        f"json_type(entry, '$.{field}') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
        for field in QUOTE_FIELDS
    )
    rates_when_clauses = """
      WHEN coalesce(json_type(doc, '$.timestamp'), '') NOT IN ('BIGINT', 'UBIGINT')
        THEN 'no_timestamp'
      WHEN has_unreadable THEN 'partial'"""
    return f"""
{map_field}_documents AS (
  SELECT *, json_type(doc, '$.{map_field}') AS map_type
  FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                       THEN TRY_CAST(body AS JSON) END AS doc
        FROM {table})
),
{map_field}_entries AS (
  SELECT d.response_id, e.key AS name, e.value AS entry, e.type AS entry_type
  FROM {map_field}_documents d, json_each(d.doc, '$.{map_field}') e
  WHERE d.map_type = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY d.response_id, e.key ORDER BY e.id DESC) = 1
),
{map_field}_statuses AS (
  SELECT *,
    CASE
      WHEN doc IS NULL OR map_type NOT IN ('NULL', 'OBJECT') OR has_stray THEN 'malformed'
      WHEN CAST(doc -> '$.success' AS VARCHAR) IS DISTINCT FROM 'true'
        OR map_type IS DISTINCT FROM 'OBJECT' THEN 'api_error'
      WHEN tickers IS NULL THEN 'empty'{rates_when_clauses if is_rates else ""}
      ELSE 'ok'
    END AS status
  FROM {map_field}_documents LEFT JOIN (
    SELECT response_id, count(*) AS tickers,
           bool_or(entry_type NOT IN ('OBJECT', 'NULL')) AS has_stray,
           bool_or({non_numeric_predicate}) AS has_unreadable
    FROM {map_field}_entries GROUP BY response_id
  ) USING (response_id)
)"""


_MEASURE_COLUMNS = ",\n    ".join(
    f"CASE WHEN json_type(entry, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN CAST(entry ->> '$.{field}' AS DOUBLE) END AS {field}"
    for field in QUOTE_FIELDS
)

_IS_LATEST_RESPONSE = """row_number() OVER (PARTITION BY batch_id, dt_partition
                       ORDER BY fetched_at DESC, response_id DESC) = 1 AS wins"""

# `accepted_rates` has one row per accepted response; `rate_rows` has one per response and ticker.
RATES_CTE = f"""{response_validation_ctes("rate_responses", "rates")},
accepted_rates AS (
  SELECT *, {_IS_LATEST_RESPONSE}
  FROM (SELECT *, doc ->> '$.target' AS target, {utc_day("timestamp")} AS dt_partition
        FROM (SELECT *, to_timestamp(TRY_CAST(doc ->> '$.timestamp' AS BIGINT)) AS timestamp
              FROM rates_statuses WHERE status IN ('ok', 'partial')))
),
rate_rows AS (
  SELECT response_id, batch_id, wins, name, timestamp, target, dt_partition, entry_type,
    {_MEASURE_COLUMNS}
  FROM accepted_rates JOIN rates_entries USING (response_id)
)"""

# Equivalent CTEs for the coin list: `accepted_coins` and `coin_rows`.
COINS_CTE = f"""{response_validation_ctes("coin_responses", "crypto")},
accepted_coins AS (
  SELECT *, {_IS_LATEST_RESPONSE}
  FROM (SELECT *, request_date AS dt_partition FROM crypto_statuses WHERE status = 'ok')
),
coin_rows AS (
  SELECT response_id, wins, name, dt_partition, entry ->> '$.symbol' AS symbol,
    entry ->> '$.name' AS display_name, entry ->> '$.name_full' AS name_full,
    entry ->> '$.icon_url' AS icon_url
  FROM accepted_coins JOIN crypto_entries USING (response_id)
)"""

RESPONSES_CTE = """
responses AS (
  SELECT 'rates' AS endpoint, * FROM rate_responses
  UNION ALL
  SELECT 'list', * FROM coin_responses
)"""

# The final attempt per request: the first success within three attempts, else the last failure.
LAST_ATTEMPTS_CTE = f"""{RESPONSES_CTE},
tries AS (
  SELECT *, coalesce(http_status = 200 AND length(body) > 0, false) AS succeeded,
    CAST(row_number() OVER (PARTITION BY endpoint, request_date, batch_id
                            ORDER BY fetched_at, response_id) AS INT) AS tries
  FROM responses
),
last_tries AS (
  SELECT * FROM tries WHERE tries <= 3
  QUALIFY row_number() OVER (PARTITION BY endpoint, request_date, batch_id
                             ORDER BY succeeded DESC, if(succeeded, tries, -tries)) = 1
)"""

COHORT_CTE = f"""
cohort AS (
  SELECT coin_name FROM refined_rates WHERE dt_partition = {DAY}
  ORDER BY market_cap DESC NULLS LAST, coin_name LIMIT 10
)"""

OPEN_CLOSE_CTE = """
open_close AS (
  SELECT *, (close - open) / nullif(open, 0) AS perc_diff
  FROM (SELECT date, coin_name,
               lag(exchange_rate) OVER (PARTITION BY coin_name ORDER BY date) AS open,
               exchange_rate AS close
        FROM refined_rates)
)"""

PRICED_CTE = "priced AS (SELECT * FROM refined_rates WHERE exchange_rate > 0)"

IN_RANGE_CTE = """
in_range AS (
  SELECT coin_name, date, exchange_rate FROM refined_rates
  WHERE exchange_rate > 0 AND exchange_rate BETWEEN lowest_rate AND highest_rate
)"""

RETURNS_CTE = f"""{PRICED_CTE},
returns AS (
  SELECT t.coin_name, t.date, t.exchange_rate AS rate, y.exchange_rate AS previous_rate,
         t.exchange_rate / y.exchange_rate - 1 AS daily_return,
         ln(t.exchange_rate / y.exchange_rate) AS log_return
  FROM priced t JOIN priced y ON y.coin_name = t.coin_name AND y.date = t.date - 1
)"""

PRICED_QUOTES_CTE = """
used AS (
  SELECT DISTINCT quote_id, name, timestamp, rates.rate AS rate, rates.vol AS vol, rates.cap AS cap
  FROM raw_rates WHERE timestamp IS NOT NULL AND rates.rate > 0
)"""

CLOSING_ROWS_CTE = f"""
closing AS (
  SELECT {refined_columns(day_of="timestamp")}
  FROM (SELECT * FROM raw_rates WHERE timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name, {utc_day("timestamp")}
                                   ORDER BY timestamp DESC, quote_id DESC) = 1)
)"""
