"""Market-wide analytics: concentration, breadth, cap tiers, survival, indices and attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics.exploration import TOP_N
from ratelake.analytics.returns import compute_daily_returns
from ratelake.functions.measures import not_negative, positive
from ratelake.functions.utc import month_label, month_start
from ratelake.operators.calendar import (
    build_calendar,
    history_window,
    last_day,
    with_calendar,
)
from ratelake.operators.quantiles import MEDIAN, exact_quantiles
from ratelake.operators.ranking import descending_order, top_n_per_group

BENCHMARK = "BTC"

LARGE_CAP_THRESHOLD = 1e9
MID_CAP_THRESHOLD = 1e7

INDEX_MEMBERS = 100
INDEX_BASE = 1000.0
MAX_INDEX_WEIGHT = 0.1

# A rate that changes by more than this factor between two loads is treated as a feed error.
MAX_PLAUSIBLE_FACTOR = 4.0


def compute_concentration(refined: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute total market cap, the benchmark and top-ten shares, and the Herfindahl index per
    date, over the coins with a positive cap."""
    cap = F.col("market_cap")
    total_cap = F.col("total_cap")
    positive_caps = refined.filter(cap > 0)
    totals = positive_caps.groupBy("date").agg(
        F.count("*").alias("coins"),
        F.sum(cap).alias("total_cap"),
        F.max(F.when(F.col("coin_name") == benchmark, cap)).alias("benchmark_cap"),
        F.sum(cap * cap).alias("squares"),
    )
    top_coins = top_n_per_group(
        positive_caps.select("date", cap), ["date"], [cap.desc()], TOP_N
    )
    return totals.join(
        top_coins.groupBy("date").agg(F.sum(cap).alias("top_cap")), "date"
    ).select(
        "date",
        "coins",
        total_cap,
        (F.col("benchmark_cap") / total_cap).alias("btc_share"),
        (F.col("top_cap") / total_cap).alias("top_ten_share"),
        (F.col("squares") / total_cap / total_cap).alias("herfindahl"),
    )


def compute_market_cap_attribution(refined: DataFrame) -> DataFrame:
    """Break down the change in total market cap by date and `cause`, with a count of `coins`.

    Each date is compared with the previous date that has market cap data. A coin present on both
    contributes to `price` and `supply`. Any other coin adds its full cap (`new` or `returned`) or
    subtracts it (`gone` or `paused`). A date's `amount_billion` values therefore sum to the change
    in total market cap.
    """
    cap = F.col("market_cap")
    supply = F.col("supply_ammount")
    coin_window = history_window()
    price = cap / supply
    coin_changes = with_calendar(
        refined.filter((cap > 0) & (supply > 0)), "date"
    ).withColumns(
        {
            "seen_before": F.lag("date").over(coin_window),
            "seen_next": F.lead("date").over(coin_window),
            "by_price": F.lag(supply).over(coin_window)
            * (price - F.lag(price).over(coin_window)),
            "by_supply": price * (supply - F.lag(supply).over(coin_window)),
        }
    )
    previous_seen = F.col("seen_before")
    next_seen = F.col("seen_next")
    is_retained = previous_seen == F.col("previous_day")
    is_entry = ~previous_seen.eqNullSafe(F.col("previous_day"))
    is_exit = ~next_seen.eqNullSafe(F.col("next_day"))

    def build_contribution(
        date_column: str, condition: Column, cause: Column | str, amount: Column
    ) -> Column:
        cause = F.when(condition, cause).alias("cause")
        return F.struct(F.col(date_column).alias("date"), cause, amount.alias("amount"))

    contributions = F.array(
        build_contribution("date", is_retained, "price", F.col("by_price")),
        build_contribution("date", is_retained, "supply", F.col("by_supply")),
        build_contribution(
            "date",
            is_entry,
            F.when(previous_seen.isNull(), "new").otherwise("returned"),
            cap,
        ),
        build_contribution(
            "next_day",
            is_exit,
            F.when(next_seen.isNull(), "gone").otherwise("paused"),
            -cap,
        ),
    )
    return (
        coin_changes.select(F.inline(contributions))
        .filter(F.col("cause").isNotNull())
        .groupBy("date", "cause")
        .agg(
            F.count("*").alias("coins"), (F.sum("amount") / 1e9).alias("amount_billion")
        )
    )


def compute_market_breadth(refined: DataFrame) -> DataFrame:
    """Compute daily counts of advancing, declining and unchanged coins, their exact median
    return, and the cumulative advance-decline line."""
    rate = F.col("exchange_rate")
    previous_rate = F.col("previous_rate")
    directions = {
        "advancing": rate > previous_rate,
        "declining": rate < previous_rate,
        "unchanged": rate == previous_rate,
    }
    daily_stats = exact_quantiles(
        compute_daily_returns(refined),
        ["date"],
        "daily_return",
        {"median_return": MEDIAN},
        sums={name: condition.cast("long") for name, condition in directions.items()},
    )
    advance_decline = F.sum(F.col("advancing") - F.col("declining")).over(
        Window.orderBy("date")
    )
    return daily_stats.select(
        "date",
        *directions,
        "median_return",
        advance_decline.alias("advance_decline_line")
    )


def rollup_by_cap_tier(refined: DataFrame) -> DataFrame:
    """Aggregate rows, distinct coins and volume by month and cap tier, labelling subtotals 'all'.

    Rows are pre-aggregated by coin, month and tier before the grouping sets expand them.
    """
    cap = F.col("market_cap")
    tier = (
        F.when(cap >= LARGE_CAP_THRESHOLD, "large")
        .when(cap >= MID_CAP_THRESHOLD, "mid")
        .when(cap > 0, "small")
        .otherwise("unknown")
    )
    month = month_start("date").alias("month")
    per_coin = refined.groupBy("coin_name", month, tier.alias("tier")).agg(
        F.count("*").alias("days"),
        F.sum(not_negative("volume_exchanged")).alias("volume"),
    )
    aggregations = (
        F.coalesce(F.sum("days"), F.lit(0)).alias("coin_days"),
        F.count_distinct("coin_name").alias("coins"),
        F.sum("volume").alias("total_volume"),
    )
    # Compute the grand total separately, since grouping sets return no rows for an empty table.
    grouped = per_coin.groupingSets(
        [["month", "tier"], ["month"], ["tier"]], "month", "tier"
    )
    report = grouped.agg(*aggregations).unionByName(
        per_coin.agg(*aggregations), allowMissingColumns=True
    )
    label = F.when(F.col("month").isNotNull(), month_label("month"))
    return report.withColumn("month", label).fillna("all", ["month", "tier"])


def compute_listing_survival(refined: DataFrame) -> DataFrame:
    """Group coins into cohorts by first quoted month and compute each one's monthly active share."""
    first_month = F.array_min("months")
    coin_months = refined.groupBy("coin_name").agg(
        F.collect_set(month_start("date")).alias("months")
    )
    cohort_activity = (
        coin_months.select(
            first_month.alias("first_month"), F.explode("months").alias("month")
        )
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_coins"))
    )
    months = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    cohort_months = (
        cohort_activity.filter(F.col("month") == F.col("first_month"))
        .select(
            "first_month",
            F.col("active_coins").alias("cohort_coins"),
            month_start(last_day(refined, "date")).alias("last_month"),
        )
        .select(
            "first_month", "cohort_coins", F.posexplode(months).alias("later", "month")
        )
    )
    active_count = F.coalesce("active_coins", F.lit(0))
    return cohort_months.join(cohort_activity, ["first_month", "month"], "left").select(
        "first_month",
        F.col("later").alias("months_later"),
        "cohort_coins",
        active_count.alias("active_coins"),
        (active_count / F.col("cohort_coins")).alias("active_share"),
    )


def compute_cap_weighted_index(
    refined: DataFrame, max_members: int = INDEX_MEMBERS
) -> DataFrame:
    """Compute a chained index of the largest coins, weighted by the previous loaded day's caps."""
    calendar = build_calendar(refined, "date")
    rate = positive("exchange_rate")
    rate_ratios = refined.select(
        "date",
        "coin_name",
        F.lag("date").over(history_window()).alias("previous_day"),
        F.lag(positive("market_cap")).over(history_window()).alias("weight"),
        (rate / F.lag(rate).over(history_window())).alias("ratio"),
    )
    eligible = rate_ratios.filter(
        F.col("weight").isNotNull()
        & F.col("ratio").between(1 / MAX_PLAUSIBLE_FACTOR, MAX_PLAUSIBLE_FACTOR)
    ).join(F.broadcast(calendar), ["date", "previous_day"], "left_semi")
    growth = (
        top_n_per_group(eligible, ["date"], descending_order("weight"), max_members)
        .groupBy("date")
        .agg(
            F.count("*").cast("int").alias("members"),
            (F.sum(F.col("weight") * F.col("ratio")) / F.sum("weight")).alias("growth"),
        )
    )
    filled_growth = (
        calendar.select("date")
        .join(growth, "date", "left")
        .fillna({"members": 0, "growth": 1.0})
    )
    return filled_growth.withColumn(
        "level", INDEX_BASE * F.product("growth").over(Window.orderBy("date"))
    )


def compute_capped_weights(
    refined: DataFrame,
    max_members: int = INDEX_MEMBERS,
    limit: float = MAX_INDEX_WEIGHT,
) -> DataFrame:
    """Compute daily market cap index weights, capped at `limit` with the excess redistributed.

    If the j largest coins were at the limit, the rest would be scaled by (1 - j * limit) divided by
    their total cap. The largest of these factors is the one that makes the weights sum to 1,
    so no iteration is needed.
    """
    cap = F.col("market_cap")
    positive_caps = refined.filter(cap > 0).select("date", "coin_name", cap)
    members = top_n_per_group(
        positive_caps, ["date"], descending_order("market_cap"), max_members
    )

    date_window = Window.partitionBy("date")
    remaining_cap = F.sum(cap).over(date_window.orderBy(F.desc("position")))
    factor = (1 - (F.col("position") - 1) * limit) / remaining_cap
    member_count = F.count("*").over(date_window)
    weight = F.when(member_count * limit <= 1, 1 / member_count).otherwise(
        F.least(F.lit(limit), cap * F.max("factor").over(date_window))
    )
    raw_weight = cap / F.sum(cap).over(date_window)
    return members.withColumn("factor", factor).select(
        "date", "coin_name", raw_weight.alias("raw_weight"), weight.alias("weight")
    )
