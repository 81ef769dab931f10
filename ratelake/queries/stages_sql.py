"""DuckDB SQL queries for the individual ETL and exploration stages."""

from ratelake.queries.shared_sql import (
    COHORT_CTE,
    COINS_CTE,
    DAY,
    LAST_ATTEMPTS_CTE,
    OPEN_CLOSE_CTE,
    QUOTE_FIELDS,
    RATES_CTE,
    REFINED_COLUMNS,
    WATCHLIST,
    refined_columns,
)

_FETCHED_BODIES_SQL = f"WITH {LAST_ATTEMPTS_CTE} SELECT request_date, batch_id, body FROM last_tries WHERE succeeded"
_COIN_ATTRIBUTE_COLUMNS = "symbol, display_name, name_full, icon_url"
_QUOTES_SUBQUERY = f"(SELECT quote_id, {refined_columns()} FROM raw_rates)"
_REFINED_SQL = f"SELECT {REFINED_COLUMNS} FROM refined_rates"

FETCHED_RATE_BODIES = f"{_FETCHED_BODIES_SQL} AND endpoint = 'rates'"

FETCHED_COIN_BODIES = f"{_FETCHED_BODIES_SQL} AND endpoint = 'list'"

LANDED_RATE_BODIES = (
    f"WITH {RATES_CTE} SELECT response_id, request_date, body FROM accepted_rates"
)

LANDED_COIN_BODIES = (
    f"WITH {COINS_CTE} SELECT response_id, request_date, body FROM accepted_coins"
)

RATE_DOCUMENTS = f"""
WITH {RATES_CTE}
SELECT response_id, true AS success, doc ->> '$.terms' AS terms, doc ->> '$.privacy' AS privacy,
       CAST(epoch(timestamp) AS BIGINT) AS timestamp, target, CAST(tickers AS INT) AS tickers
FROM accepted_rates
"""

COIN_DOCUMENTS = f"""
WITH {COINS_CTE}
SELECT response_id, true AS success, CAST(tickers AS INT) AS tickers FROM accepted_coins
"""

DOCUMENT_TIMES = f"WITH {RATES_CTE} SELECT response_id, timestamp FROM accepted_rates"

DOCUMENT_DAYS = f"WITH {RATES_CTE} SELECT response_id, request_date, dt_partition FROM accepted_rates"

QUOTED_TICKERS = f"""
WITH {RATES_CTE} SELECT response_id, name, entry_type = 'OBJECT' AS has_quote FROM rate_rows
"""

LISTED_COINS = f"WITH {COINS_CTE} SELECT response_id, name, {_COIN_ATTRIBUTE_COLUMNS} FROM coin_rows"

DATED_LISTINGS = (
    f"WITH {COINS_CTE} SELECT response_id, name, dt_partition FROM coin_rows"
)

RAW_RATE_ROWS = f"""
WITH {RATES_CTE}
SELECT name, timestamp, target, timestamp AS date, {", ".join(QUOTE_FIELDS)}, dt_partition
FROM rate_rows WHERE wins
"""

RAW_COIN_ROWS = f"WITH {COINS_CTE} SELECT name, {_COIN_ATTRIBUTE_COLUMNS}, dt_partition FROM coin_rows WHERE wins"

REFINED_ROWS = f"SELECT {refined_columns()} FROM raw_rates"

QUOTE_LABELS = f"SELECT quote_id, coin_name, timestamp_data_collected, currency FROM {_QUOTES_SUBQUERY}"

QUOTE_MEASURES = f"""
SELECT quote_id, exchange_rate, highest_rate, lowest_rate, volume_exchanged, market_cap,
       supply_ammount
FROM {_QUOTES_SUBQUERY}
"""

QUOTE_DAYS = f"SELECT quote_id, date FROM {_QUOTES_SUBQUERY}"

REFINED_BY_NAME = _REFINED_SQL

REFINED_AFTER_RELOAD = _REFINED_SQL

REFINED_DAY = f"{_REFINED_SQL} WHERE dt_partition = {DAY}"

ALL_RATES = "SELECT date, coin_name, exchange_rate FROM refined_rates"

CHART_ROWS = f"""
SELECT * REPLACE (market_cap / 1e9 AS market_cap), highest_rate - lowest_rate AS spread
FROM ({_REFINED_SQL})
"""

SCALED_AMOUNTS = """
SELECT date, coin_name, market_cap / 1e9 AS market_cap_billion,
       supply_ammount / 1e9 AS supply_billion, volume_exchanged / 1e6 AS volume_exchanged_million
FROM refined_rates
"""

ALL_SPREADS = (
    "SELECT date, coin_name, highest_rate - lowest_rate AS spread FROM refined_rates"
)

WATCHLIST_ROWS = f"{_REFINED_SQL} WHERE coin_name IN {WATCHLIST}"

COHORT_ROWS = f"WITH {COHORT_CTE} {_REFINED_SQL} WHERE coin_name IN (SELECT coin_name FROM cohort)"

LARGEST_COIN_ROWS = (
    f"{REFINED_DAY} ORDER BY market_cap DESC NULLS LAST, coin_name LIMIT 10"
)

MOST_TRADED_TICKERS = f"""
SELECT coin_name FROM refined_rates WHERE dt_partition = {DAY}
ORDER BY volume_exchanged DESC NULLS LAST, coin_name LIMIT 10
"""

ROW_COUNT = "SELECT count(*) AS total_rows FROM refined_rates"

DISTINCT_COUNTS = """
SELECT count(DISTINCT coin_name) AS total_coins, count(DISTINCT date) AS total_period_in_days
FROM refined_rates
"""

DATE_RANGE = "SELECT min(date) AS first_date, max(date) AS max_date FROM refined_rates"

ALL_OPENS_AND_CLOSES = (
    f"WITH {OPEN_CLOSE_CTE} SELECT date, coin_name, open, close FROM open_close"
)

ALL_RETURNS = f"WITH {OPEN_CLOSE_CTE} SELECT date, coin_name, perc_diff FROM open_close"

ALL_RETURNS_BY_SQL = f"WITH {OPEN_CLOSE_CTE} SELECT * FROM open_close"
