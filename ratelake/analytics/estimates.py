"""Low-cost approximations from sketches and samples, with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.returns import compute_daily_returns
from ratelake.operators.ranking import top_n_per_group

# A sketch has 2 ** SKETCH_BITS registers (8 KB in total) and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def hll_sketch(value: Column | str) -> Column:
    """Aggregate into a HyperLogLog sketch, hashing first so empty strings are not skipped."""
    column = F.col(value) if isinstance(value, str) else value
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)


def profile_raw_quotes(quotes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct coins and quotes per day and overall ('all') in one scan."""
    daily_sketches = quotes.groupBy("dt_partition").agg(
        F.count("*").alias("rows"),
        hll_sketch("name").alias("coins"),
        hll_sketch("quote_id").alias("quotes"),
    )
    totals = (
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("approx_coins"),
        F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("approx_quotes"),
    )
    per_day = daily_sketches.groupBy(
        F.col("dt_partition").cast("string").alias("day")
    ).agg(*totals)
    overall = daily_sketches.agg(F.lit("all").alias("day"), *totals)
    return per_day.filter(F.col("day").isNotNull()).unionByName(overall)


def build_activity_sketches(refined: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch, `coins`, of the coins traded on each `date`."""
    traded_coin = F.when(F.col("volume_exchanged") > 0, F.col("coin_name"))
    return refined.groupBy("date").agg(hll_sketch(traded_coin).alias("coins"))


def active_coins(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct coins traded in trailing windows, using only `build_activity_sketches` output."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("coins"))))
        for days in window_sizes
    )
    return (
        exploded.groupBy(F.date_add("date", age).alias("date"))
        .agg(
            F.bool_or(age == 0).alias("is_loaded"),
            *(
                n.alias(f"active_{days}d")
                for n, days in zip(estimates, window_sizes, strict=True)
            ),
        )
        .filter("is_loaded")
        .drop("is_loaded")
    )


def estimate_return_quantiles(
    refined: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Count the coins with a return and estimate return percentiles for each date."""
    probabilities = [percent / 100 for percent in percentiles]
    daily_stats = (
        compute_daily_returns(refined)
        .groupBy("date")
        .agg(
            F.count("*").alias("coins"),
            F.percentile_approx("daily_return", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(f"p{percent:02}")
        for i, percent in enumerate(percentiles)
    )
    return daily_stats.select("date", "coins", *quantile_cols)


def sample_by_coin(quotes: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` quotes per coin; `weight` is the number of quotes each represents.

    Sampling uses a hash of the quote id, so it is deterministic across row orders and retries.
    """
    deduplicated = quotes.select(
        "name", "quote_id", "timestamp", "rates.rate"
    ).distinct()
    sample_hash = F.xxhash64(F.lit(seed), "quote_id")
    sample = top_n_per_group(
        deduplicated.withColumn("draw", sample_hash),
        ["name"],
        ["draw", "quote_id"],
        size,
    )
    population = deduplicated.groupBy("name").agg(F.count("*").alias("quotes"))
    return sample.join(population, "name").select(
        "name",
        F.col("position").alias("slot"),
        "quote_id",
        "timestamp",
        "rate",
        (F.col("quotes") / F.least("quotes", F.lit(size))).alias("weight"),
    )
