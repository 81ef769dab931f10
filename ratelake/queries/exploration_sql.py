"""DuckDB SQL equivalents of the exploratory queries."""

from ratelake.analytics import exploration
from ratelake.queries.shared_sql import COHORT_CTE, DAY, OPEN_CLOSE_CTE, WATCHLIST


def _top_ten_sql(measure: str, select_expr: str) -> str:
    return f"""
SELECT coin_name, {select_expr} FROM refined_rates r WHERE dt_partition = {DAY}
ORDER BY r.{measure} DESC NULLS LAST, coin_name LIMIT 10
"""


def _series_sql(select_expr: str) -> str:
    return f"""
WITH {COHORT_CTE}
SELECT date, coin_name, {select_expr} FROM refined_rates JOIN cohort USING (coin_name)
"""


PROFILE = """
SELECT count(*) AS total_rows, count(DISTINCT coin_name) AS total_coins,
       count(DISTINCT date) AS total_period_in_days, min(date) AS first_date, max(date) AS max_date
FROM refined_rates
"""

TOP_MARKET_CAP = _top_ten_sql("market_cap", "market_cap / 1e9 AS market_cap_billion")
TOP_SUPPLY = _top_ten_sql("supply_ammount", "supply_ammount / 1e9 AS supply_ammount")
TOP_VOLUME = _top_ten_sql(
    "volume_exchanged", "volume_exchanged / 1e6 AS volume_exchanged_million"
)
TOP_EXCHANGE_RATE = _top_ten_sql("exchange_rate", "exchange_rate")
TOP_COHORT = f"WITH {COHORT_CTE} SELECT coin_name FROM cohort"

SERIES_EXCHANGE_RATE = _series_sql("exchange_rate")
SERIES_MARKET_CAP = _series_sql("market_cap / 1e9 AS market_cap")
SERIES_SUPPLY = _series_sql("supply_ammount / 1e9 AS supply_ammount")
SERIES_VOLUME = _series_sql("volume_exchanged / 1e9 AS volume_exchanged")
SERIES_SPREAD = _series_sql("highest_rate - lowest_rate AS spread")

DAILY_RETURN = f"""
WITH {OPEN_CLOSE_CTE} SELECT date, coin_name, perc_diff FROM open_close WHERE coin_name IN {WATCHLIST}
"""

SQL_OPEN_CLOSE = f"""
WITH {OPEN_CLOSE_CTE} SELECT * FROM open_close WHERE date BETWEEN {DAY} - 1 AND {DAY}
"""

_RANKING_QUERIES = {
    "top_market_cap": TOP_MARKET_CAP,
    "top_supply": TOP_SUPPLY,
    "top_volume": TOP_VOLUME,
    "top_exchange_rate": TOP_EXCHANGE_RATE,
}
_SERIES_QUERIES = {
    "series_exchange_rate": SERIES_EXCHANGE_RATE,
    "series_market_cap": SERIES_MARKET_CAP,
    "series_supply": SERIES_SUPPLY,
    "series_volume": SERIES_VOLUME,
    "series_spread": SERIES_SPREAD,
    "daily_return": DAILY_RETURN,
}
_SECTIONS = "UNION ALL\n".join(
    [
        f"SELECT '{name}', {DAY}, * FROM ({sql})\n"
        for name, sql in _RANKING_QUERIES.items()
    ]
    + [f"SELECT '{name}', * FROM ({sql})\n" for name, sql in _SERIES_QUERIES.items()]
)

EXPLORATION_REPORT = (
    f"SELECT * FROM ({_SECTIONS}) AS report(section, date, coin_name, value)"
)

_COIN_COLUMNS = ", ".join(
    f"max(exchange_rate) FILTER (coin_name = '{coin}') AS {coin.lower()}"
    for coin in exploration.WATCHLIST
)

WATCHLIST_RATE_MATRIX = f"""
SELECT date, {_COIN_COLUMNS} FROM refined_rates WHERE coin_name IN {WATCHLIST} GROUP BY date
"""
