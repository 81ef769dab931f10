"""DuckDB SQL equivalents of the coin dimension and coin list queries."""

from ratelake.queries.shared_sql import IN_RANGE_CTE

_LISTINGS_CTE = """
listings AS (
  SELECT DISTINCT name AS ticker, dt_partition AS day, crypto_info.symbol AS symbol,
    crypto_info.name AS display_name, crypto_info.name_full AS name_full,
    crypto_info.icon_url AS icon_url
  FROM raw_coins
),
snapshots AS (
  SELECT day, row_number() OVER in_order AS number, lag(day) OVER in_order AS previous_day,
         lead(day) OVER in_order AS next_day
  FROM (SELECT DISTINCT day FROM listings) WINDOW in_order AS (ORDER BY day)
)"""

_ATTRIBUTES = ("symbol", "display_name", "name_full", "icon_url")
_ATTRIBUTE_COLUMNS = ", ".join(_ATTRIBUTES)

COIN_DIMENSION_HISTORY = f"""
WITH {_LISTINGS_CTE}
SELECT ticker, min(day) AS valid_from, arg_max_null(next_day, day) AS valid_to,
       arg_max_null(next_day, day) IS NULL AS is_current, {_ATTRIBUTE_COLUMNS}
FROM (SELECT *, number - row_number() OVER (PARTITION BY ticker, {_ATTRIBUTE_COLUMNS} ORDER BY day) AS run
      FROM listings JOIN snapshots USING (day))
GROUP BY ticker, run, {_ATTRIBUTE_COLUMNS}
"""

_LATEST_ATTRIBUTE_COLUMNS = ", ".join(
    f"arg_max({name}, day) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _ATTRIBUTES
)

MERGE_COIN_DIMENSION = f"""
WITH {_LISTINGS_CTE}
SELECT ticker, min(day) AS first_seen, max(day) AS last_seen,
       max(day) = (SELECT max(day) FROM snapshots) AS is_listed, {_LATEST_ATTRIBUTE_COLUMNS}
FROM listings GROUP BY ticker
"""

COIN_LISTING_CHANGES = f"""
WITH {_LISTINGS_CTE},
tickers AS (SELECT ticker, min(day) AS first_seen FROM listings GROUP BY ticker)
SELECT * FROM (
  SELECT s.day AS snapshot_date, t.ticker,
    CASE WHEN earlier.ticker IS NULL AND later.ticker IS NOT NULL
           THEN if(t.first_seen = s.day, 'listed', 'relisted')
         WHEN earlier.ticker IS NOT NULL AND later.ticker IS NULL THEN 'delisted'
         WHEN earlier.display_name <> later.display_name THEN 'renamed' END AS event,
    earlier.display_name AS old_name, later.display_name AS new_name
  FROM snapshots s JOIN tickers t ON t.first_seen <= s.day
  LEFT JOIN listings earlier ON earlier.ticker = t.ticker AND earlier.day = s.previous_day
  LEFT JOIN listings later ON later.ticker = t.ticker AND later.day = s.day
  WHERE s.previous_day IS NOT NULL
) WHERE event IS NOT NULL
"""

RATES_WITH_COIN_NAMES = f"""
WITH {_LISTINGS_CTE}
SELECT coin_name, date, exchange_rate, market_cap, day AS snapshot_date, display_name, name_full
FROM refined_rates ASOF LEFT JOIN listings ON coin_name = ticker AND date >= day
"""

UNMATCHED_COINS = """
WITH sides AS (
  SELECT *, translate(trim(ticker, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz') AS spelling
  FROM (SELECT date, coin_name AS ticker, 'not_listed' AS problem FROM refined_rates
        UNION
        SELECT dt_partition, name, 'not_quoted' FROM raw_coins)
  WHERE date IN (SELECT date FROM refined_rates INTERSECT SELECT dt_partition FROM raw_coins)
)
SELECT s.date, s.ticker, s.problem, min(o.ticker) AS near_match
FROM sides s LEFT JOIN sides o
  ON o.date = s.date AND o.spelling = s.spelling AND o.problem <> s.problem
GROUP BY s.date, s.ticker, s.problem
HAVING count(*) FILTER (o.ticker = s.ticker) = 0
"""

TICKER_LINEAGE = f"""
WITH RECURSIVE {_LISTINGS_CTE},
icons AS (SELECT DISTINCT ticker, icon_url FROM listings WHERE icon_url <> ''),
linked AS MATERIALIZED (
  SELECT DISTINCT a.ticker, b.ticker AS other FROM icons a JOIN icons b USING (icon_url)
),
tickers AS (SELECT ticker, max(day) AS last_seen FROM listings GROUP BY ticker),
reached AS (
  SELECT ticker, ticker AS other FROM tickers
  UNION
  SELECT r.ticker, l.other FROM reached r JOIN linked l ON l.ticker = r.other
)
SELECT r.ticker, min(other) AS lineage, count(*) AS lineage_size,
       first(other ORDER BY last_seen DESC, other) AS current_ticker
FROM reached r JOIN tickers t ON t.ticker = r.other GROUP BY r.ticker
"""

LINEAGE_HISTORY = f"""
SELECT coalesce(l.current_ticker, r.coin_name) AS coin_name, date, r.coin_name AS quoted_as,
       exchange_rate, market_cap
FROM refined_rates r LEFT JOIN ({TICKER_LINEAGE}) l ON l.ticker = r.coin_name
QUALIFY row_number() OVER (PARTITION BY coalesce(l.current_ticker, r.coin_name), date
                           ORDER BY r.coin_name <> l.current_ticker, r.coin_name) = 1
"""

LISTING_EVENT_STUDY = f"""
WITH {_LISTINGS_CTE}, {IN_RANGE_CTE},
spans AS (SELECT ticker, min(day) AS first_day, max(day) AS last_day FROM listings GROUP BY ALL),
events(ticker, event, day) AS (
  SELECT ticker, 'listed', day FROM spans JOIN snapshots ON day = first_day AND number > 1
  UNION ALL
  SELECT ticker, 'delisted', next_day FROM spans JOIN snapshots ON day = last_day
  UNION ALL
  SELECT new.ticker, 'renamed', new.day
  FROM listings new JOIN snapshots USING (day)
  JOIN listings old ON old.ticker = new.ticker AND old.day = previous_day
  WHERE old.display_name <> new.display_name
),
excesses AS (
  SELECT new.coin_name, new.date, new.exchange_rate / old.exchange_rate AS ratio,
    ratio / median(ratio) OVER (PARTITION BY new.date) AS excess
  FROM in_range new JOIN in_range old ON old.coin_name = new.coin_name AND old.date = new.date - 1
),
means AS (
  SELECT event, CAST(date - day AS INT) AS offset_days, count(*) AS observations,
    geomean(excess) AS excess_growth
  FROM events JOIN excesses ON coin_name = ticker AND abs(date - day) <= 14
  GROUP BY ALL
)
SELECT *, product(excess_growth) OVER (PARTITION BY event ORDER BY offset_days) AS cumulative_growth
FROM means
"""
