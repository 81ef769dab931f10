"""DuckDB SQL equivalents of the indicator queries."""

from ratelake.queries.shared_sql import PRICED_CTE, RETURNS_CTE

_NUMBERED_CTE = f"""{PRICED_CTE},
numbered AS MATERIALIZED (
  SELECT coin_name, date, exchange_rate AS rate, row_number() OVER coin AS step,
         exchange_rate - lag(exchange_rate) OVER coin AS change
  FROM priced WINDOW coin AS (PARTITION BY coin_name ORDER BY date)
)"""

_HORIZONS = (1, 7, 30, 90)
_RETURN_COLUMNS = ", ".join(
    f"p.exchange_rate / b{days}.exchange_rate - 1 AS return_{days}d"
    for days in _HORIZONS
)
_BASE_RATE_JOINS = "\n".join(
    f"ASOF LEFT JOIN priced b{days} "
    f"ON b{days}.coin_name = p.coin_name AND p.date - {days} >= b{days}.date"
    for days in _HORIZONS
)

TRAILING_RETURNS = f"""
WITH {PRICED_CTE}
SELECT p.coin_name, p.date, {_RETURN_COLUMNS}
FROM priced p
{_BASE_RATE_JOINS}
"""

FILL_DAILY_CALENDAR = """
WITH days AS (
  SELECT coin_name,
         CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM refined_rates GROUP BY coin_name
)
SELECT d.coin_name, d.date, known.exchange_rate, known.date AS rate_date,
       seen.coin_name IS NOT NULL AS observed
FROM days d
ASOF LEFT JOIN (SELECT * FROM refined_rates WHERE exchange_rate IS NOT NULL) known
  ON known.coin_name = d.coin_name AND d.date >= known.date
LEFT JOIN refined_rates seen ON seen.coin_name = d.coin_name AND seen.date = d.date
"""

PERIOD_CANDLES = f"""
WITH {PRICED_CTE}
SELECT coin_name, period, CAST(date_trunc(period, date) AS DATE) AS period_start,
       CAST(count(*) AS INT) AS days, arg_min(exchange_rate, date) AS open,
       greatest(max(exchange_rate), max(highest_rate)) AS high,
       least(min(exchange_rate), min(lowest_rate) FILTER (lowest_rate > 0)) AS low,
       arg_max(exchange_rate, date) AS close,
       sum(volume_exchanged) FILTER (volume_exchanged >= 0) AS volume
FROM priced, unnest(['week', 'month']) AS periods(period)
GROUP BY coin_name, period, period_start
"""

MOVING_AVERAGES = f"""
WITH {PRICED_CTE}
SELECT coin_name, date, exchange_rate,
       avg(exchange_rate) OVER week AS average_7d, CAST(count(*) OVER week AS INT) AS days_7d,
       avg(exchange_rate) OVER month AS average_30d, CAST(count(*) OVER month AS INT) AS days_30d
FROM priced
WINDOW week AS (PARTITION BY coin_name ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY coin_name ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {_NUMBERED_CTE},
averages AS (
  SELECT coin_name, date, step, rate AS ema_12, rate AS ema_26 FROM numbered WHERE step = 1
  UNION ALL
  SELECT n.coin_name, n.date, n.step, 2 / 13 * n.rate + (1 - 2 / 13) * a.ema_12,
         2 / 27 * n.rate + (1 - 2 / 27) * a.ema_26
  FROM averages a JOIN numbered n ON n.coin_name = a.coin_name AND n.step = a.step + 1
)
SELECT coin_name, date, ema_12, ema_26, ema_12 / ema_26 AS trend_ratio FROM averages
"""

RELATIVE_STRENGTH_INDEX = f"""
WITH RECURSIVE {_NUMBERED_CTE},
averages AS (
  SELECT coin_name, max(date) AS date, max(step) AS step, avg(greatest(change, 0)) AS gain,
         avg(greatest(-change, 0)) AS loss
  FROM numbered WHERE step BETWEEN 2 AND 15 GROUP BY coin_name HAVING count(*) = 14
  UNION ALL
  SELECT n.coin_name, n.date, n.step, (13 * a.gain + greatest(n.change, 0)) / 14,
         (13 * a.loss + greatest(-n.change, 0)) / 14
  FROM averages a JOIN numbered n ON n.coin_name = a.coin_name AND n.step = a.step + 1
)
SELECT coin_name, date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi FROM averages
"""

ROLLING_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT coin_name, date, CAST(count(*) OVER month AS INT) AS return_days,
  CASE WHEN count(*) OVER month < 10 THEN NULL
       WHEN min(log_return) OVER month = max(log_return) OVER month THEN 0
       ELSE stddev_samp(log_return) OVER month * sqrt(365) END AS volatility
FROM returns
WINDOW month AS (PARTITION BY coin_name ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

MAX_DRAWDOWN = f"""
WITH {PRICED_CTE},
worst AS (
  SELECT coin_name, date AS trough, peak, 1 - exchange_rate / peak AS depth
  FROM (SELECT *, max(exchange_rate) OVER (PARTITION BY coin_name ORDER BY date) AS peak
        FROM priced)
  QUALIFY row_number() OVER (PARTITION BY coin_name ORDER BY depth DESC, date) = 1
)
SELECT coin_name, depth AS max_drawdown,
       min(date) FILTER (depth > 0 AND exchange_rate = peak) AS peak_date,
       if(depth > 0, trough, NULL) AS trough_date,
       min(date) FILTER (depth > 0 AND date > trough AND exchange_rate >= peak) AS recovery_date
FROM worst JOIN priced USING (coin_name) GROUP BY coin_name, depth, trough
"""

RETURN_RISK = f"""
WITH {RETURNS_CTE}
SELECT coin_name, n AS return_days, sorted[(n + 19) // 20] AS value_at_risk,
       list_avg(sorted[1:(n + 19) // 20]) AS expected_shortfall,
       sorted[1] AS worst_return, sorted[n] AS best_return
FROM (SELECT coin_name, count(*) AS n, list_sort(list(daily_return)) AS sorted
      FROM returns GROUP BY coin_name)
WHERE n >= 20
"""

FIT_COIN_TRENDS = f"""
WITH {PRICED_CTE}
SELECT coin_name, count(*) AS days, max(date) AS last_date,
  if(min(y) < max(y), exp(regr_slope(y, x)), 1) AS daily_growth,
  if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared,
  if(min(y) < max(y), exp(regr_intercept(y, x) + 7 * regr_slope(y, x)), max(exchange_rate))
    AS projected_rate
FROM (SELECT *, ln(exchange_rate) AS y, date - max(date) OVER (PARTITION BY coin_name) AS x
      FROM priced)
GROUP BY coin_name HAVING count(*) >= 10
"""

SUPPLY_CHANGES = """
WITH RECURSIVE readings AS (
  SELECT coin_name, date, supply_ammount AS supply, lag(date) OVER coin AS previous_date,
         lag(supply_ammount) OVER coin AS previous_supply,
         (supply - previous_supply) / previous_supply AS change,
         coalesce(abs(change) > 0.01 AND abs((lead(supply_ammount) OVER coin - previous_supply)
                                             / previous_supply) <= 0.01, false) AS reverted
  FROM refined_rates WHERE supply_ammount > 0
  WINDOW coin AS (PARTITION BY coin_name ORDER BY date)
),
walk AS (
  SELECT *, false AS is_way_back FROM readings WHERE previous_date IS NULL
  UNION ALL
  SELECT r.*, w.reverted AND NOT w.is_way_back
  FROM walk w JOIN readings r ON r.coin_name = w.coin_name AND r.previous_date = w.date
)
SELECT coin_name, date, previous_date, previous_supply, supply, change,
       if(supply > previous_supply, 'minted', 'burned') AS event, reverted
FROM walk WHERE abs(change) > 0.01 AND NOT is_way_back
"""

PEG_BREAKS = f"""
WITH {PRICED_CTE},
days AS (
  SELECT coin_name, date, exchange_rate - 1 AS deviation, abs(exchange_rate - 1) > 0.01 AS off_peg
  FROM priced
),
stable AS (
  SELECT coin_name, min(date) AS since
  FROM (SELECT *, count(*) FILTER (NOT off_peg) OVER (
          PARTITION BY coin_name ORDER BY date ROWS 19 PRECEDING) AS held FROM days)
  WHERE held = 20 GROUP BY coin_name
),
breaks AS (
  SELECT d.*, back.date AS recovery_date
  FROM (SELECT * FROM days JOIN stable USING (coin_name) WHERE off_peg AND date > since) d
  ASOF LEFT JOIN (SELECT * FROM days WHERE NOT off_peg) back
    ON back.coin_name = d.coin_name AND d.date < back.date
)
SELECT coin_name, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INT) AS days,
       last(deviation ORDER BY abs(deviation), deviation) AS worst_deviation, recovery_date
FROM breaks GROUP BY coin_name, recovery_date
"""
