"""Test skew-safe operators against brute force, with low thresholds to cover every code path."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelake.functions import utc
from ratelake.functions.arrays import array_median
from ratelake.operators import components, neighbours, timeline, vectors
from ratelake.operators.components import label_components
from ratelake.operators.quantiles import (
    MEDIAN,
    Quantile,
    exact_quantiles,
    find_brackets,
)
from ratelake.operators.series import smooth_exponentially
from ratelake.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from ratelake.operators.slices import SLICE, Slices
from ratelake.session import setting
from tests.builders import at, jan
from tests.support import assert_rows_equal, to_sorted_tuples


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so the small test data does not run as a single task."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_day_and_hour_truncation_use_utc_including_before_epoch(spark):
    timestamps = [at(jan(1)), at(jan(1), seconds=-1e-6), at(jan(-20_000), 23.99)]
    df = table(spark, t=timestamps).select("t", utc.utc_day("t"), utc.hour_start("t"))
    assert_rows_equal(df, [(t, t.date(), at(t.date(), t.hour)) for t in timestamps])


def test_array_median(spark):
    df = table(spark, values=[[3.0, 1.0, 2.0], [4.0, 1.0], []])
    assert_rows_equal(
        df.select(array_median(F.col("values"))), [(2.0,), (2.5,), (None,)]
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
@pytest.mark.parametrize("bracket_values", [4, 1_000_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, accuracy, bracket_values
):
    rng = random.Random(accuracy)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-9, 9) for _ in range(30_000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2_000)] + [None] * 50,
        "constant": [7.0] * 100,
        "nulls": [None] * 3,
        **{
            f"size {n}": [rng.random() for _ in range(n)]
            for n in (1, 2, 3, 4, 99, 100, 101)
        },
    }
    names, values = zip(
        *((g, v) for g, members in groups.items() for v in members), strict=True
    )
    df = table(spark, group=names, value=values).repartition(13)
    quantiles = {"median": MEDIAN} | {
        f"p{p}": Quantile(Fraction(p, 100)) for p in (1, 99)
    }
    actual = exact_quantiles(
        df, ["group"], "value", quantiles, None, accuracy, bracket_values
    )

    def compute_expected(name, members):
        ordered = sorted(value for value in members if value is not None)
        if not ordered:
            return name, len(members), 0, None, None, None, None, None
        percentiles = (
            ordered[math.ceil(Fraction(p * len(ordered), 100)) - 1] for p in (1, 99)
        )
        min_max = ordered[0], ordered[-1]
        return (
            name,
            len(members),
            len(ordered),
            *min_max,
            float(np.median(ordered)),
            *percentiles,
        )

    assert_rows_equal(
        actual, [compute_expected(name, members) for name, members in groups.items()]
    )


@pytest.mark.parametrize("size", [3_000, 300_000])
def test_bracket_size_is_bounded_regardless_of_group_size(spark, size):
    # A third of the values are tied just below the median.
    values = np.arange(size)
    values[size // 6 - 2 : size // 2 - 2] = size // 2 - 3
    df = table(spark, group=["all"] * size, value=values.tolist()).repartition(5)
    quantiles = [MEDIAN, Quantile(Fraction(9, 10))]
    bounds = find_brackets(df, ["group"], "value", quantiles, 10, 20).first()["_edges"]
    for low, high, quantile in zip(bounds[::2], bounds[1::2], quantiles, strict=True):
        assert low <= values[int(size * quantile.share) - 1] <= high
        assert np.count_nonzero((values > low) & (values < high)) <= 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (
        [b"hot"] * 900
        + [b"unknown"] * 400
        + [None] * 400
        + [b"%d" % n for n in range(500)]
    )
    left = table(spark, key=keys, number=list(range(len(keys))))
    right = table(
        spark, key=[b"hot", b"hot", b"7", b"unused", None], value=[1, 2, 3, 4, 5]
    )
    actual = salted_join(left, right, "key", "number", how)
    expected = left.join(right, "key", how)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(20_000)))
    right = spark.range(60_000).toDF("key").hint("merge")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        counts_df = (
            salted_join(left, right, "key", "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 6_000


def test_group_aggregates_match_window_aggregates(spark):
    df = spark.range(500).withColumn("group", F.least(F.col("id") % 7, F.lit(2)))
    actual = with_group_aggregates(
        df, ["group"], "id", total=(F.sum, "id"), least=(F.min, "id")
    )
    window = Window.partitionBy("group")
    expected = df.select(
        "group", "id", F.sum("id").over(window), F.min("id").over(window)
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


def test_hot_keys_exceed_half_the_average_partition_size(spark):
    names = (
        ["hot"] * 300
        + ["warm"] * 63
        + ["mild"] * 62
        + [str(number) for number in range(575)]
    )
    assert sorted(find_hot_keys(table(spark, name=names), "name")) == ["hot", "warm"]


@pytest.mark.parametrize("links_per_task", [110, components.LINKS_PER_TASK])
def test_connected_components_across_graph_shapes(
    spark, small_tasks, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(3)
    names = [
        f"{rng.choice('aÄＡ🚀')}{number}" for number in rng.sample(range(10_000), 900)
    ]
    chain = names[:400]
    star = names[400:800]
    ring = sorted(names[800:880])
    isolated = names[880:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1]), (chain[1], chain[0])]
    a, b = zip(*edges, strict=True)
    actual = label_components(table(spark, name=names), "name", table(spark, a=a, b=b))
    groups = [chain, star, ring, *([node] for node in isolated)]
    assert_rows_equal(
        actual, [(name, min(group)) for group in groups for name in group]
    )


@pytest.fixture(scope="module")
def quotes(spark):
    """Return (quote_id, name, timestamp, rate) tuples and the equivalent DataFrame.

    Timestamps are drawn from a grid so that they coincide with window boundaries.
    """
    rng = random.Random(5)
    times = [
        at(jan(1), rng.randrange(160) / 2, rng.choice([0, 0, 1e-6])) for _ in range(500)
    ]
    ids = rng.sample(range(-(2**22), 2**22), len(times))
    rows = [
        (i, rng.choice("AAAAAABBC"), t, rng.random())
        for i, t in zip(ids, times, strict=True)
    ]
    columns = dict(
        zip(("quote_id", "name", "timestamp", "rate"), zip(*rows), strict=True)
    )
    return rows, table(spark, **columns)


# Ranges from many slices, often splitting rows with the same timestamp, to a single slice.
PARAMETRIZE_SLICE_ROWS = pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
PARAMETRIZE_HOT_KEYS = pytest.mark.parametrize("hot_names", [[], ["A", "C"]])
SPAN = timedelta(hours=6)


@PARAMETRIZE_SLICE_ROWS
@PARAMETRIZE_HOT_KEYS
def test_trailing_range(quotes, hot_names, slice_rows):
    rows, df = quotes

    def compute_expected(name, time):
        rates = [r for _, n, t, r in rows if n == name and time - SPAN < t <= time]
        return len(rates), max(rates), min(rates)

    actual = timeline.with_trailing_range(
        df.union(df), SPAN.seconds, hot_names, slice_rows
    )
    assert_rows_equal(
        actual.select("quote_id", "quotes", "high", "low"),
        [(i, *compute_expected(name, time)) for i, name, time, _ in rows],
    )


@PARAMETRIZE_SLICE_ROWS
def test_as_of_join_on_timestamp(quotes, slice_rows):
    rows, df = quotes
    ticks = [
        (time, quote_id, rate) for quote_id, name, time, rate in rows if name == "C"
    ]
    max_age = timedelta(hours=2)

    def find_tick(time):
        return max(
            (t for t in ticks if time - max_age <= t[0] <= time), default=[None]
        )[-1]

    ticks_df = df.filter("name = 'C'").withColumnRenamed("rate", "tick")
    actual = timeline.join_as_of_timestamp(
        df, ticks_df, ["tick"], max_age.seconds, slice_rows
    )
    assert_rows_equal(
        actual.select("quote_id", "tick"), [(i, find_tick(t)) for i, _, t, _ in rows]
    )


@PARAMETRIZE_SLICE_ROWS
def test_previous_quote(quotes, slice_rows):
    rows, df = quotes
    previous, expected = {}, []
    for quote_id, name, _, rate in sorted(rows, key=lambda row: (row[2], row[0])):
        expected.append((quote_id, *previous.get(name, (None, None))))
        previous[name] = quote_id, rate
    actual = timeline.with_previous_quote(df, slice_rows)
    assert_rows_equal(
        actual.select("quote_id", "previous.quote_id", "previous.rate"), expected
    )


@PARAMETRIZE_SLICE_ROWS
def test_time_weighted_mean(quotes, slice_rows):
    rows, df = quotes
    rates = defaultdict(dict)
    for _, name, time, rate in sorted(rows):
        rates[name, time.date()][time] = rate

    def compute_expected(day, series):
        times = [*sorted(series), at(day, 24)]
        weighted_sum = sum(
            series[a] * (b - a).total_seconds() for a, b in pairwise(times)
        )
        covered_seconds = (times[-1] - times[0]).total_seconds()
        return len(series), covered_seconds, weighted_sum / covered_seconds

    assert_rows_equal(
        timeline.daily_time_weighted_mean(df, slice_rows),
        [
            (name, day, *compute_expected(day, series))
            for (name, day), series in rates.items()
        ],
    )


def test_slices_follow_sort_order_and_have_bounded_count(spark):
    names = ["", " ", "a", '"\\', "\n", "Ａ", "🚀"]
    numbers = [-(2**63), -1, 2**53 + 1, 2**63 - 1, *range(200)]
    rows = [(name, number, 0.1 * number) for name in names for number in numbers]
    df = table(spark, **dict(zip("abc", zip(*rows), strict=True)))
    slices = Slices(df, ["a", "b", "c"], "b", slice_rows=1)
    assigned_rows = sorted(
        slices.assign(df).withColumn("cut", slices.previous_cut()).collect()
    )
    assert 50 < slices.last <= 8 * 8 and assigned_rows[0][SLICE] == 0
    for previous, row in pairwise(assigned_rows):
        is_boundary = row.cut == previous[:3]
        assert row[SLICE] == previous[SLICE] + is_boundary
    assert assigned_rows[-1][SLICE] >= slices.last - 1


def test_exponential_smoothing_is_accurate_over_long_series(spark):
    rng = random.Random(1)
    series = [[rng.random() for _ in range(length)] for length in (8_000, 0, 1, 3, 50)]

    def compute_expected(values):
        results = []
        for step, value in enumerate(values):
            warmup_mean = sum(values[: step + 1]) / (step + 1) if step < 3 else None
            results.append(warmup_mean or 0.2 * value + 0.8 * results[-1])
        return results

    rows = (
        table(spark, values=series)
        .select("values", smooth_exponentially("values", 0.2, 3))
        .collect()
    )
    assert len(rows) == len(series)
    for values, results in rows:
        assert results == pytest.approx(compute_expected(values), rel=1e-12)


def make_vectors_df(spark, matrix):
    names = [f"C{number}" for number in range(len(matrix))]
    return table(spark, coin_name=names, vector=matrix.tolist()).repartition(5)


def test_correlated_pairs_across_tiles(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4, 60))[rng.integers(4, size=300)] + rng.normal(
        size=(300, 60)
    )
    matrix[:6] = 0.1
    matrix[:3, 50:] = rng.normal(size=(3, 10))
    matrix[3:6, 50:] = np.nan
    matrix[rng.random(matrix.shape) < 0.2] = np.nan

    def is_correlated(x, y):
        overlap = ~np.isnan(x + y)
        x, y = x[overlap], y[overlap]
        return (
            len(x) >= 30
            and np.ptp(x) > 0
            and np.ptp(y) > 0
            and np.corrcoef(x, y)[0, 1] >= 0.6
        )

    pairs = combinations(enumerate(matrix), 2)
    expected = [
        sorted((f"C{a}", f"C{b}")) for (a, x), (b, y) in pairs if is_correlated(x, y)
    ]
    actual = vectors.find_correlated_pairs(
        make_vectors_df(spark, matrix), 1_000, 30, 0.6
    )
    assert len(expected) > 100
    assert sorted(sorted(pair) for pair in actual.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("coins", "days", "copies", "tolerance", "page_size"),
    [(3_000, 24, 1_000, 0.01, 32), (8_000, 200, 0, 0.03, neighbours.PAGE_SIZE)],
    ids=["copies", "default"],
)
def test_nearest_neighbours_are_within_tolerance_without_exhaustive_search(
    spark, monkeypatch, coins, days, copies, tolerance, page_size
):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(30, days))[rng.integers(30, size=coins)] + rng.normal(
        size=(coins, days)
    )
    matrix[:copies] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)

    original_search, passes = neighbours._search, []

    def record_passes(table, count, sample, pass_ids, *args):
        passes.extend(pass_ids)
        return original_search(table, count, sample, pass_ids, *args)

    monkeypatch.setattr(neighbours, "_search", record_passes)
    actual = defaultdict(dict)
    vectors_df = make_vectors_df(spark, matrix)
    for row in neighbours.find_nearest_neighbours(
        vectors_df, 5, tolerance, page_size
    ).collect():
        coin = int(row.coin_name[1:])
        neighbour = int(row.neighbour[1:])
        assert row.similarity == pytest.approx(similarities[coin, neighbour], abs=1e-9)
        actual[coin][neighbour] = row.similarity

    assert len(actual) == coins and {len(scores) for scores in actual.values()} == {5}
    mean_similarity = np.mean([list(scores.values()) for scores in actual.values()])
    assert (
        mean_similarity
        >= np.partition(similarities, -5, axis=1)[:, -5:].mean() - tolerance
    )
    assert len(passes) < coins / page_size / 3


def test_leading_factor_matches_svd_without_dominant_component(spark):
    matrix = np.random.default_rng(5).normal(size=(300, 200))
    u, sigma, _ = np.linalg.svd(matrix, full_matrices=False)
    factor = vectors.compute_leading_factor(make_vectors_df(spark, matrix).coalesce(2))
    assert np.allclose(
        matrix @ factor.weights, u[:, 0] * np.sign(u[:, 0].sum()), atol=1e-9
    )
    assert factor.explained_share == pytest.approx(sigma[0] ** 2 / (sigma**2).sum())
