"""DuckDB SQL queries for rankings, market aggregates and co-movement."""

from ratelake.queries.shared_sql import COHORT_CTE, DAY, IN_RANGE_CTE, RETURNS_CTE

_DAYS_CTE = """
days AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS previous_date
  FROM (SELECT DISTINCT date FROM refined_rates)
)"""

DAILY_RANKINGS = """
SELECT date, measure,
  CAST(row_number() OVER (PARTITION BY date, measure
                          ORDER BY value DESC NULLS LAST, coin_name) AS INT) AS position,
  coin_name, value
FROM refined_rates UNPIVOT INCLUDE NULLS (value FOR measure IN (
  market_cap, supply_ammount, volume_exchanged, exchange_rate))
QUALIFY position <= 10
"""

TOP_TEN_TURNOVER = f"""
WITH {_DAYS_CTE},
ranked AS (
  SELECT date, coin_name,
    CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, coin_name) AS INT) AS place
  FROM refined_rates WHERE market_cap IS NOT NULL
),
compared AS (
  SELECT d.date, r.coin_name, d.previous_date,
         max(place) FILTER (r.date = d.date) AS position,
         max(place) FILTER (r.date = d.previous_date) AS previous_position
  FROM days d JOIN ranked r ON r.date IN (d.date, d.previous_date)
  WHERE d.previous_date IS NOT NULL GROUP BY ALL
)
SELECT date, coin_name, previous_date, if(position <= 10, 'entered', 'left') AS movement,
       position, previous_position
FROM compared
WHERE coalesce(position <= 10, false) <> coalesce(previous_position <= 10, false)
"""

DAILY_MOVERS = f"""
WITH {RETURNS_CTE}
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
  CAST(row_number() OVER (PARTITION BY date, daily_return > 0
                          ORDER BY abs(daily_return) DESC, coin_name) AS INT) AS position,
  coin_name, daily_return
FROM returns WHERE daily_return <> 0 QUALIFY position <= 10
"""

MARKET_CONCENTRATION = """
SELECT date, count(*) AS coins, sum(market_cap) AS total_cap,
       max(share) FILTER (coin_name = 'BTC') AS btc_share,
       sum(share) FILTER (place <= 10) AS top_ten_share, sum(share * share) AS herfindahl
FROM (SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY date) AS share,
             row_number() OVER (PARTITION BY date ORDER BY market_cap DESC) AS place
      FROM refined_rates WHERE market_cap > 0)
GROUP BY date
"""

MARKET_BREADTH = f"""
WITH {RETURNS_CTE}
SELECT *, CAST(sum(advancing - declining) OVER (ORDER BY date) AS BIGINT) AS advance_decline_line
FROM (SELECT date, count(*) FILTER (rate > previous_rate) AS advancing,
             count(*) FILTER (rate < previous_rate) AS declining,
             count(*) FILTER (rate = previous_rate) AS unchanged,
             median(daily_return) AS median_return
      FROM returns GROUP BY date)
"""

CAP_TIER_ROLLUP = """
SELECT coalesce(m, 'all') AS month, coalesce(t, 'all') AS tier, count(*) AS coin_days,
       count(DISTINCT coin_name) AS coins,
       sum(volume_exchanged) FILTER (volume_exchanged >= 0) AS total_volume
FROM (SELECT *, strftime(date, '%Y-%m') AS m,
        CASE WHEN market_cap >= 1e9 THEN 'large' WHEN market_cap >= 1e7 THEN 'mid'
             WHEN market_cap > 0 THEN 'small' ELSE 'unknown' END AS t
      FROM refined_rates)
GROUP BY CUBE (m, t)
"""

LISTING_SURVIVAL = """
WITH active AS (
  SELECT DISTINCT coin_name, CAST(date_trunc('month', date) AS DATE) AS month FROM refined_rates
),
coins AS (SELECT coin_name, min(month) AS first_month FROM active GROUP BY coin_name),
followed AS (
  SELECT *, unnest(generate_series(
    0, date_diff('month', first_month, (SELECT max(month) FROM active)))) AS later
  FROM coins
)
SELECT first_month, CAST(later AS INT) AS months_later, count(*) AS cohort_coins,
       count(a.month) AS active_coins, count(a.month) / count(*) AS active_share
FROM followed f LEFT JOIN active a
  ON a.coin_name = f.coin_name AND date_diff('month', f.first_month, a.month) = f.later
GROUP BY first_month, later
"""

CAP_WEIGHTED_INDEX = f"""
WITH {_DAYS_CTE},
members AS (
  SELECT d.date, earlier.market_cap AS weight, later.exchange_rate / earlier.exchange_rate AS ratio
  FROM days d
  JOIN refined_rates earlier ON earlier.date = d.previous_date
  JOIN refined_rates later ON later.date = d.date AND later.coin_name = earlier.coin_name
  WHERE earlier.market_cap > 0 AND earlier.exchange_rate > 0 AND later.exchange_rate > 0
    AND later.exchange_rate / earlier.exchange_rate BETWEEN 0.25 AND 4
  QUALIFY row_number() OVER (PARTITION BY d.date ORDER BY weight DESC, earlier.coin_name) <= 100
)
SELECT *, 1000 * product(growth) OVER (ORDER BY date) AS level
FROM (SELECT date, CAST(count(ratio) AS INT) AS members,
             coalesce(sum(weight * ratio) / sum(weight), 1) AS growth
      FROM days LEFT JOIN members USING (date) GROUP BY date)
"""

# Solve for the weight scaling factor by bisection in log space.
CAPPED_INDEX_WEIGHTS = """
WITH RECURSIVE members AS (
  SELECT date, coin_name, market_cap / sum(market_cap) OVER (PARTITION BY date) AS raw_weight,
         count(*) OVER (PARTITION BY date) AS size
  FROM (SELECT * FROM refined_rates WHERE market_cap > 0
        QUALIFY row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, coin_name) <= 100)
),
search AS (
  SELECT date, list(raw_weight) AS weights, CAST(0 AS DOUBLE) AS log_factor,
         CAST(256 AS DOUBLE) AS step
  FROM members GROUP BY date
  UNION ALL
  SELECT date, weights,
    log_factor + if(list_sum([least(0.1, exp(log_factor + step) * w) FOR w IN weights]) <= 1,
                    step, 0),
    step / 2
  FROM search WHERE step > 1e-15
)
SELECT date, coin_name, raw_weight,
       if(size <= 10, 1 / size, least(0.1, exp(log_factor) * raw_weight)) AS weight
FROM members JOIN search USING (date) WHERE step <= 1e-15
"""

COHORT_CORRELATION = f"""
WITH {COHORT_CTE}, {RETURNS_CTE},
shared AS (
  SELECT a.coin_name AS coin_a, b.coin_name AS coin_b, a.daily_return AS x, b.daily_return AS y
  FROM (SELECT * FROM returns JOIN cohort USING (coin_name)) a
  JOIN (SELECT * FROM returns JOIN cohort USING (coin_name)) b USING (date)
)
SELECT coin_a, coin_b, count(x) AS shared_days,
       if(count(x) >= 10 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.coin_name AS coin_a, b.coin_name AS coin_b
      FROM cohort a JOIN cohort b ON a.coin_name < b.coin_name)
LEFT JOIN shared USING (coin_a, coin_b)
GROUP BY coin_a, coin_b
"""

COIN_BETA = f"""
WITH {RETURNS_CTE}
SELECT coin_name, count(*) AS shared_days,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT coin_name, date, daily_return AS y FROM returns WHERE coin_name <> 'BTC')
JOIN (SELECT date, daily_return AS x FROM returns WHERE coin_name = 'BTC') USING (date)
GROUP BY coin_name HAVING count(*) >= 20
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {RETURNS_CTE},
members AS (
  SELECT coin_name FROM refined_rates WHERE date = {DAY} AND market_cap > 0
  ORDER BY market_cap DESC, coin_name LIMIT 1000
),
series AS (SELECT coin_name, date, log_return AS r FROM returns JOIN members USING (coin_name)),
linked AS MATERIALIZED (
  SELECT a.coin_name, b.coin_name AS other
  FROM series a JOIN series b ON a.date = b.date AND a.coin_name <> b.coin_name
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.6
),
reached AS (
  SELECT coin_name, coin_name AS other FROM members
  UNION
  SELECT r.coin_name, l.other FROM reached r JOIN linked l ON l.coin_name = r.other
)
SELECT coin_name,
       CAST((SELECT count(*) FROM linked l WHERE l.coin_name = r.coin_name) AS INT) AS links,
       min(other) AS group_name, CAST(count(*) AS INT) AS group_size
FROM reached r GROUP BY coin_name
"""

MARKET_CAP_ATTRIBUTION = """
WITH used AS (
  SELECT coin_name, date, market_cap AS cap, supply_ammount AS supply, cap / supply AS price,
    min(date) OVER coin AS first_date, max(date) OVER coin AS last_date
  FROM refined_rates WHERE market_cap > 0 AND supply_ammount > 0
  WINDOW coin AS (PARTITION BY coin_name)
),
steps AS (
  SELECT date AS later, lag(date) OVER (ORDER BY date) AS earlier
  FROM (SELECT DISTINCT date FROM used) QUALIFY earlier IS NOT NULL
),
pairs AS (
  SELECT later AS date, a AS old, b AS new
  FROM (SELECT * FROM steps JOIN used ON date = earlier) a
  FULL JOIN (SELECT * FROM steps JOIN used ON date = later) b USING (later, coin_name)
),
parts(date, cause, amount) AS (
  SELECT date, 'price', old.supply * (new.price - old.price) FROM pairs
  UNION ALL SELECT date, 'supply', new.price * (new.supply - old.supply) FROM pairs
  UNION ALL SELECT date, if(new.date = new.first_date, 'new', 'returned'), new.cap
    FROM pairs WHERE old.cap IS NULL
  UNION ALL SELECT date, if(old.date = old.last_date, 'gone', 'paused'), -old.cap
    FROM pairs WHERE new.cap IS NULL
)
SELECT date, cause, count(*) AS coins, sum(amount) / 1e9 AS amount_billion
FROM parts WHERE amount IS NOT NULL GROUP BY ALL
"""

BACKTEST_MOMENTUM = f"""
WITH {IN_RANGE_CTE},
trades AS (
  SELECT trade_date, lag(trade_date) OVER in_order AS earlier,
    lead(trade_date) OVER in_order AS later
  FROM (SELECT min(date) AS trade_date FROM in_range GROUP BY date_trunc('week', date))
  WINDOW in_order AS (ORDER BY trade_date)
),
quoted AS (
  SELECT *, trade_date - lookback_days AS start
  FROM in_range JOIN trades ON date = trade_date, (VALUES (7), (28), (84)) periods(lookback_days)
  WHERE later IS NOT NULL
),
members AS (
  SELECT q.coin_name, lookback_days, trade_date, earlier,
    sold.exchange_rate / q.exchange_rate AS gain,
    CAST(5 * (row_number() OVER (ranking ORDER BY q.exchange_rate / past.exchange_rate, q.coin_name)
      - 1) // count(*) OVER ranking + 1 AS INT) AS quintile
  FROM quoted q
  ASOF JOIN in_range past ON past.coin_name = q.coin_name AND past.date <= q.start
  ASOF JOIN in_range sold ON sold.coin_name = q.coin_name AND sold.date <= q.later
  WINDOW ranking AS (PARTITION BY lookback_days, trade_date)
),
weeks AS (
  SELECT m.lookback_days, m.quintile, m.trade_date, count(*) AS coins, avg(m.gain) AS growth,
    avg(if(held.coin_name IS NULL, 1, 0)) AS turnover
  FROM members m LEFT JOIN members held
    ON (held.coin_name, held.lookback_days, held.quintile, held.trade_date)
     = (m.coin_name, m.lookback_days, m.quintile, m.earlier)
  GROUP BY ALL
)
SELECT *, product(growth * (1 - 2e-3 * turnover))
  OVER (PARTITION BY lookback_days, quintile ORDER BY trade_date) AS equity
FROM weeks
"""
