"""Check the error bounds of sketches, sampling and linear algebra against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.analytics import estimates
from ratelake.plans.summaries import store_activity
from ratelake.queries import estimates as queries
from ratelake.queries import market
from ratelake.queries.shared_sql import RETURNS_CTE
from ratelake.sources.dataset import read_quotes, read_refined
from tests.builders import jan
from tests.support import (
    assert_tables_equal,
    resolve_dataset_path,
    to_sorted_tuples,
    run_sql,
)


@pytest.fixture(scope="module", params=["sf0.1", "awkward_dataset"])
def data_dir(request):
    return resolve_dataset_path(request)


def assert_estimates(actual, expected):
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for estimated, exact in zip(actual, expected, strict=True):
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_raw_profile(spark, data_dir):
    counts_sql = (
        "count(*), count(DISTINCT name), count(DISTINCT quote_id) FROM raw_rates"
    )
    daily_sql = f"SELECT dt_partition::VARCHAR, {counts_sql} WHERE dt_partition IS NOT NULL GROUP BY 1"
    expected = to_sorted_tuples(
        run_sql(data_dir, f"{daily_sql} UNION ALL SELECT 'all', {counts_sql}")
    )
    actual = to_sorted_tuples(queries.approx_raw_profile(spark, data_dir))
    assert_estimates(actual, expected)
    assert [row[1] for row in actual] == [row[1] for row in expected]


def test_active_coins(spark, data_dir):
    counts_sql = ", ".join(
        f"count(DISTINCT coin_name) FILTER (volume_exchanged > 0 AND r.date > d.date - {days})"
        for days in (1, 7, 30)
    )
    exact_sql = f"""SELECT d.date, {counts_sql} FROM (SELECT DISTINCT date FROM refined_rates) d
                JOIN refined_rates r ON r.date BETWEEN d.date - 29 AND d.date GROUP BY d.date"""
    actual = to_sorted_tuples(queries.approx_active_coins(spark, data_dir))
    assert_estimates(actual, to_sorted_tuples(run_sql(data_dir, exact_sql)))


def test_incrementally_stored_sketches_match_single_run(spark, lake, awkward_dataset):
    refined_df = read_refined(spark, awkward_dataset)
    store_activity(lake, refined_df.where(F.col("date") < jan(9)))
    sketches_df = store_activity(lake, refined_df.where(F.col("date") > jan(5))).read()
    assert_tables_equal(
        estimates.active_coins(sketches_df),
        queries.approx_active_coins(spark, awkward_dataset),
    )


def test_return_quantiles(spark, data_dir):
    sql = f"WITH {RETURNS_CTE} SELECT date, list_sort(list(daily_return)) FROM returns GROUP BY date"
    returns_by_day = dict(to_sorted_tuples(run_sql(data_dir, sql)))
    actual = to_sorted_tuples(queries.approx_return_quantiles(spark, data_dir))
    assert len(actual) == len(returns_by_day)
    for day, coin_count, *quantiles in actual:
        sorted_returns = returns_by_day[day]
        n = len(returns_by_day[day])
        assert coin_count == n and quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.01) * n), 1)
            max_rank = min(math.ceil((probability + 0.01) * n), n)
            assert sorted_returns[min_rank - 1] <= value <= sorted_returns[max_rank - 1]


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    sql = """SELECT *, count(*) OVER coin AS n,
                    (row_number() OVER (coin ORDER BY quote_id) - 0.5) / count(*) OVER coin AS place
             FROM (SELECT DISTINCT name, quote_id, rates.rate AS rate FROM raw_rates)
             WINDOW coin AS (PARTITION BY name)"""
    population = run_sql(data_dir, sql).to_pandas()
    sample_df = queries.sample_quotes_by_coin(spark, data_dir)
    sample_pdf = sample_df.toPandas().merge(
        population, on=["name", "quote_id", "rate"], validate="1:1"
    )
    expected_sizes = population.groupby("name").size().clip(upper=20)
    assert sample_pdf.groupby("name").slot.agg(sorted).to_dict() == {
        name: list(range(1, size + 1)) for name, size in expected_sizes.items()
    }
    assert np.allclose(sample_pdf.weight, sample_pdf.n / sample_pdf.n.clip(upper=20))
    assert abs(sample_pdf.place.mean() - 0.5) <= 1.5 / math.sqrt(len(sample_pdf))
    shuffled_df = read_quotes(spark, data_dir).orderBy(F.rand(1))
    assert_tables_equal(estimates.sample_by_coin(shuffled_df), sample_df)


@pytest.fixture(scope="module")
def centred_returns(data_dir):
    """Return mean-centred log returns (dates by eligible coins), with NaN for missing returns."""
    returns = run_sql(data_dir, f"WITH {RETURNS_CTE} FROM returns").to_pandas()
    matrix = returns.pivot(index="date", columns="coin_name", values="log_return")
    matrix = matrix.loc[:, (matrix.count() >= 30) & (matrix.max() > matrix.min())]
    return matrix - matrix.mean()


def test_factor_loadings_match_dense_svd(spark, data_dir, centred_returns):
    matrix = (centred_returns / centred_returns.std()).fillna(0).T
    u, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    actual = (
        market.market_factor_loadings(spark, data_dir).toPandas().set_index("coin_name")
    )
    assert sorted(actual.index) == sorted(matrix.index)
    actual = actual.loc[matrix.index]
    assert list(actual.return_days) == list(centred_returns.count())
    assert np.allclose(
        actual.loading, u[:, 0] * np.sign(u[:, 0].sum()), rtol=1e-8, atol=1e-12
    )
    assert np.allclose(
        actual.explained_share,
        singular_values[0] ** 2 / (singular_values**2).sum(),
        rtol=1e-10,
    )


def test_similar_coins_approximate_exact_nearest_neighbours(
    spark, data_dir, centred_returns
):
    unit_vectors = centred_returns.fillna(0) / np.sqrt((centred_returns**2).sum())
    exact_similarity = (unit_vectors.T @ unit_vectors).mask(
        np.eye(unit_vectors.shape[1], dtype=bool), -np.inf
    )
    actual = (
        market.similar_coins(spark, data_dir)
        .toPandas()
        .sort_values(["coin_name", "position"])
    )
    assert list(actual.position) == [1, 2, 3, 4, 5] * len(exact_similarity)
    assert not actual.duplicated(["coin_name", "neighbour"]).any()
    assert actual.groupby("coin_name").similarity.is_monotonic_decreasing.all()
    pairs = zip(actual.coin_name, actual.neighbour, strict=True)
    assert np.allclose(
        actual.similarity, [exact_similarity.at[pair] for pair in pairs], atol=1e-9
    )
    assert (
        actual.similarity.mean()
        >= np.sort(exact_similarity, axis=1)[:, -5:].mean() - 0.03
    )
