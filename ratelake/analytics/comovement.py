"""Coin co-movement: correlations, betas, clusters, the market factor and similarity search."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics import exploration
from ratelake.analytics.market import BENCHMARK
from ratelake.analytics.returns import (
    MIN_RETURNS,
    demean_log_returns,
    compute_daily_returns,
)
from ratelake.functions.measures import correlation, has_multiple_values
from ratelake.operators import vectors
from ratelake.operators.components import label_components
from ratelake.operators.neighbours import find_nearest_neighbours
from ratelake.session import materialize


def compute_cohort_correlation(
    refined: DataFrame, day: date, n: int = exploration.TOP_N, min_shared: int = 10
) -> DataFrame:
    """Compute pairwise correlations of daily returns for the `n` largest coins on `day`."""
    cohort = exploration.cohort(refined, day, n)
    sorted_coins = cohort.agg(F.sort_array(F.collect_list("coin_name")).alias("coins"))
    pairs = sorted_coins.select(
        "coins", F.posexplode("coins").alias("at", "coin_a")
    ).select("coin_a", F.explode(F.slice("coins", F.col("at") + 2, n)).alias("coin_b"))
    returns = compute_daily_returns(exploration.get_cohort_history(refined, day, n))
    returns_a, returns_b = (
        returns.select("date", "coin_name", "daily_return").toDF(
            "date", f"coin_{side}", side
        )
        for side in "ab"
    )
    pair_stats = (
        returns_a.join(returns_b, "date")
        .filter(F.col("coin_a") < F.col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(
            F.count("*").alias("shared_days"),
            correlation("a", "b").alias("correlation"),
        )
    )
    has_min_overlap = F.col("shared_days") >= min_shared
    return (
        pairs.join(pair_stats, ["coin_a", "coin_b"], "left")
        .fillna(0, ["shared_days"])
        .withColumn("correlation", F.when(has_min_overlap, F.col("correlation")))
    )


def compute_betas(
    refined: DataFrame, benchmark: str = BENCHMARK, min_shared: int = 20
) -> DataFrame:
    """Fit a least-squares regression of each coin's daily return on the benchmark's.

    The benchmark has at most one return per day, so its returns are broadcast.
    """
    is_benchmark = F.col("coin_name") == benchmark
    benchmark_return = F.col("daily_return").alias("x")
    market = compute_daily_returns(refined.filter(is_benchmark)).select(
        "date", benchmark_return
    )
    returns = compute_daily_returns(refined.filter(~is_benchmark)).join(
        F.broadcast(market), "date"
    )
    regressions = returns.groupBy("coin_name").agg(
        F.count("*").alias("shared_days"),
        F.when(has_multiple_values("x"), F.regr_slope("daily_return", "x")).alias(
            "beta"
        ),
        F.when(has_multiple_values("x"), F.regr_intercept("daily_return", "x")).alias(
            "alpha"
        ),
        F.pow(correlation("daily_return", "x"), 2).alias("r_squared"),
    )
    return regressions.filter(F.col("shared_days") >= min_shared)


def groups(
    refined: DataFrame, day: date, n: int = 1_000, threshold: float = 0.6
) -> DataFrame:
    """Cluster the `n` largest coins on `day` into connected components linked by high correlation."""
    cohort = exploration.cohort(refined.filter(F.col("market_cap") > 0), day, n)
    returns = compute_daily_returns(
        exploration.filter_by_coins(refined, F.broadcast(cohort))
    )
    series = vectors.build_daily_vectors(
        returns, "log_return", days_of=refined, missing=float("nan")
    )
    eligible_series = series.filter(F.col("days") >= MIN_RETURNS)
    edges = materialize(
        vectors.find_correlated_pairs(eligible_series, n, MIN_RETURNS, threshold)
    )
    endpoints = edges.select(F.explode(F.array("coin_a", "coin_b")).alias("coin_name"))
    degrees = endpoints.groupBy("coin_name").agg(
        F.count("*").cast("int").alias("links")
    )
    components = label_components(cohort, "coin_name", edges)
    return components.join(degrees, "coin_name", "left").select(
        "coin_name",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.col("component").alias("group_name"),
        F.count("*")
        .over(Window.partitionBy("component"))
        .cast("int")
        .alias("group_size"),
    )


def standardize_returns(refined: DataFrame) -> DataFrame:
    """Return each coin's log return z-scores as a `vector` by date, with their count as `days`.
    Missing dates are filled with 0. Coins with too few or constant returns are excluded.
    """
    returns = demean_log_returns(compute_daily_returns(refined))
    z_scores = returns.withColumn("score", F.col("centred") / F.col("deviation"))
    return vectors.build_daily_vectors(z_scores, "score", days_of=refined, missing=0.0)


def compute_factor_loadings(refined: DataFrame) -> DataFrame:
    """Compute each coin's loading on the leading factor of all coins' returns."""
    standardized = materialize(standardize_returns(refined))
    factor = vectors.compute_leading_factor(standardized)
    null_double = F.lit(None).cast("double")
    return standardized.select(
        "coin_name",
        F.col("days").alias("return_days"),
        (vectors.dot("vector", factor.weights) if factor else null_double).alias(
            "loading"
        ),
        (F.lit(factor.explained_share) if factor else null_double).alias(
            "explained_share"
        ),
    )


def find_similar_coins(
    refined: DataFrame, k: int = 5, tolerance: float = 0.03
) -> DataFrame:
    """Find each coin's `k` nearest neighbours by cosine similarity of returns."""
    norm = F.sqrt(F.col("days") - 1)
    unit_vector = F.transform("vector", lambda score: score / norm)
    normalized = standardize_returns(refined).withColumn("vector", unit_vector)
    return find_nearest_neighbours(normalized, k, tolerance)
