"""Tests for the models' out-of-sample accuracy and for leakage of held-out data."""

import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelake.models import (
    anomalies,
    daily_range,
    delisting,
    outperformers,
    volatility,
    volume,
)
from ratelake.queries import models as queries
from ratelake.queries.models import DELISTING_AS_OF, FIRST_TEST_DAY
from ratelake.queries.shared_sql import RETURNS_CTE
from ratelake.sources.dataset import read_refined
from tests.builders import at, jan, quote, make_quotes_df, make_refined_df, refined_row
from tests.support import (
    assert_tables_equal,
    run_sql,
    run_concurrently,
    get_shared_dataset_path,
)

QUERIES = (
    queries.forecast_daily_range,
    queries.predict_outperformers,
    queries.predict_delisting,
    queries.estimate_missing_volume,
    queries.cluster_coins,
    queries.score_quote_anomalies,
    queries.fit_volatility_models,
)


class ModelResults:
    """Results of all model queries on one dataset. Accuracy is only checked on a large dataset."""

    def __init__(self, spark, data_dir, is_large):
        self.data_dir, self.is_large = data_dir, is_large

        def run_query(query):
            return query(spark, data_dir).toArrow().to_pandas()

        self._results = run_concurrently(
            {query: partial(run_query, query) for query in QUERIES}
        )

    def result(self, query):
        return self._results[query].result()

    def joined(self, query, sql):
        """Join the results of `query` and `sql`, asserting that their keys match one-to-one."""
        actual_pdf = self.result(query)
        expected_pdf = run_sql(self.data_dir, sql).to_pandas()
        join_keys = [
            name for name in ("quote_id", "coin_name", "date") if name in expected_pdf
        ]
        joined_pdf = actual_pdf.merge(
            expected_pdf, on=join_keys, suffixes=("", "_expected"), validate="1:1"
        )
        assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf) > 0
        return joined_pdf


@pytest.fixture(scope="module", params=["large", "awkward"])
def run(request, spark, awkward_dataset):
    is_large = request.param == "large"
    return ModelResults(
        spark,
        get_shared_dataset_path("sf0.1") if is_large else awkward_dataset,
        is_large,
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_range_forecasts_beat_previous_day_baseline(run):
    pdf = run.joined(
        queries.forecast_daily_range,
        f"""WITH ranges AS (
              SELECT coin_name, date, ln(highest_rate / lowest_rate) AS r
              FROM refined_rates WHERE lowest_rate > 0 AND lowest_rate <= highest_rate)
            SELECT t.coin_name, t.date, t.r AS today, y.r AS yesterday
            FROM ranges t JOIN ranges y ON y.coin_name = t.coin_name AND y.date = t.date - 1
            WHERE t.date >= '{FIRST_TEST_DAY}'""",
    )
    assert np.allclose(
        pdf[["actual_range", "previous_range"]], pdf[["today", "yesterday"]]
    )
    assert (np.isfinite(pdf.predicted_range) & (pdf.predicted_range >= 0)).all()
    if run.is_large:
        mae = pdf[["predicted_range", "yesterday"]].sub(pdf.today, axis=0).abs().mean()
        assert mae.predicted_range <= 0.95 * mae.yesterday


def test_outperformer_predictions_beat_random_baseline(run):
    pdf = run.joined(
        queries.predict_outperformers,
        f"""WITH {RETURNS_CTE}
            SELECT coin_name, date,
                   daily_return > median(daily_return) OVER (PARTITION BY date) AS won
            FROM returns
            QUALIFY date >= '{FIRST_TEST_DAY}'
              AND lag(date) OVER (PARTITION BY coin_name ORDER BY date) = date - 1""",
    )
    assert (pdf.outperformed == pdf.won).all() and pdf.probability.between(0, 1).all()
    if run.is_large:
        assert area_under_curve(pdf.probability, pdf.won) >= 0.55


def test_delisted_coins_have_higher_predicted_risk(run):
    pdf = run.joined(
        queries.predict_delisting,
        f"""SELECT coin_name, max(date) < '{FIRST_TEST_DAY}' AS gone FROM refined_rates
            GROUP BY coin_name HAVING bool_or(date = '{DELISTING_AS_OF}')""",
    )
    assert (pdf.stopped == pdf.gone).all() and pdf.risk.between(0, 1).all()
    if run.is_large:
        assert area_under_curve(pdf.risk, pdf.gone) >= 0.7


def test_volume_estimates_beat_per_coin_median_baseline(run):
    pdf = run.joined(
        queries.estimate_missing_volume,
        """SELECT coin_name, date, volume_exchanged AS truth,
             median(if(day(date) <> 15 AND volume_exchanged > 0, volume_exchanged, NULL))
               OVER (PARTITION BY coin_name) AS baseline
           FROM refined_rates QUALIFY truth IS NULL OR (day(date) = 15 AND truth > 0)""",
    )
    assert (
        pdf.actual_volume.equals(pdf.truth)
        and (pdf.held_out == pdf.truth.notna()).all()
    )
    assert (np.isfinite(pdf.estimated_volume) & (pdf.estimated_volume > 0)).all()
    if run.is_large:
        holdout_pdf = pdf.dropna()
        ratios = holdout_pdf[["estimated_volume", "baseline"]].div(
            holdout_pdf.truth, axis=0
        )
        log_mae = np.log(ratios).abs().mean()
        assert log_mae.estimated_volume <= 0.85 * log_mae.baseline


def test_clusters_are_compact(run):
    pdf = run.joined(
        queries.cluster_coins,
        """SELECT coin_name, avg(ln(market_cap)) AS a, avg(ln(volume_exchanged / market_cap)) AS b,
                  avg(ln(highest_rate / lowest_rate)) AS c
           FROM refined_rates
           WHERE market_cap > 0 AND volume_exchanged > 0 AND lowest_rate > 0
             AND highest_rate > lowest_rate GROUP BY coin_name""",
    )
    features = pdf[["a", "b", "c"]]
    assert np.allclose(pdf[["log_cap", "log_turnover", "log_range"]], features)
    assert set(pdf.cluster) == set(range(5))
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster].sum()
        <= 0.5 * scaled_features.size
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)


def test_all_quotes_are_scored_and_anomaly_rate_is_low(run):
    pdf = run.joined(
        queries.score_quote_anomalies, "SELECT DISTINCT quote_id FROM raw_rates"
    )
    assert (np.isfinite(pdf.score) & (pdf.score >= 0)).all()
    if run.is_large:
        assert 0 < pdf.is_anomaly.mean() < 0.02


def test_volatility_models_are_stationary_and_no_worse_than_constant_variance(run):
    pdf = run.result(queries.fit_volatility_models)
    horizons = pdf.groupby("coin_name").days_ahead.agg(sorted)
    assert set(horizons.map(tuple)) == {(1, 2, 3, 4, 5, 6, 7)}
    assert ((pdf.alpha >= 0) & (pdf.beta >= 0) & (pdf.alpha + pdf.beta < 1)).all()
    garch_pdf = pdf[pdf.model == "garch"]
    assert (
        (garch_pdf.volatility > 0)
        & (garch_pdf.value_at_risk < 0)
        & (garch_pdf.likelihood_gain >= 0)
    ).all()
    assert (pdf.volatility.isna() == (pdf.model == "none")).all()
    coins = run_sql(run.data_dir, "SELECT DISTINCT coin_name FROM refined_rates")
    assert set(pdf.coin_name) == set(coins["coin_name"].to_pylist())


def perturb_measures_from(refined_df, start_date):
    """Scale the rate, high and volume from `start_date` onward by a coin-dependent factor."""
    factor = F.when(F.col("date") >= start_date, 2 + F.length("coin_name")).otherwise(1)
    measure_cols = ("exchange_rate", "highest_rate", "volume_exchanged")
    return refined_df.withColumns({name: F.col(name) * factor for name in measure_cols})


def test_forecasts_do_not_leak_same_day_or_future_data(spark, lake, awkward_dataset):
    def train_and_predict(input_df, run_name):
        range_path = lake.path(run_name, "range")
        outperformer_path = lake.path(run_name, "lead")
        daily_range.train(input_df, jan(1), range_path)
        ranges_df = daily_range.forecast(input_df, jan(1), range_path)
        features_df = outperformers.build_features(input_df)
        outperformers.train(features_df, jan(1), outperformer_path)
        joined_df = ranges_df.join(
            outperformers.predict(features_df, jan(1), outperformer_path),
            ["coin_name", "date"],
        )
        first_day_df = joined_df.where(F.col("date") == jan(1))
        return first_day_df.select("coin_name", "predicted_range", "probability")

    refined_df = read_refined(spark, awkward_dataset)
    baseline = train_and_predict(refined_df, "plain").toArrow()
    perturbed_df = train_and_predict(
        perturb_measures_from(refined_df, jan(1)), "distorted"
    )
    assert len(baseline) > 5
    assert_tables_equal(
        perturbed_df.where(F.col("coin_name").isin(baseline["coin_name"].to_pylist())),
        baseline,
    )


def test_delisting_risk_does_not_depend_on_future_rows(spark):
    refined_df = read_refined(spark, get_shared_dataset_path("sf0.01"))
    as_of_df = refined_df.where(F.col("date") <= DELISTING_AS_OF)
    risks = (
        delisting.predict_delisting_risk(df, DELISTING_AS_OF, FIRST_TEST_DAY)
        for df in (refined_df, as_of_df)
    )
    assert_tables_equal(*risks)


def test_held_out_volumes_do_not_leak_into_model(spark, awkward_dataset):
    refined_df = read_refined(spark, awkward_dataset)
    is_held_out = F.dayofmonth("date") == 15
    factor = F.when(is_held_out, 99).otherwise(1)
    perturbed_df = refined_df.withColumn(
        "volume_exchanged", F.col("volume_exchanged") * factor
    )
    estimates = (
        volume.estimate_volumes(df, is_held_out) for df in (perturbed_df, refined_df)
    )
    assert_tables_equal(*(df.drop("actual_volume") for df in estimates))


def test_outliers_that_pass_validation_rules_are_flagged_as_anomalies(spark):
    rng = random.Random(1)

    def generate_measures(scale=1.0, supply=1e6, volume=1e5):
        rate = scale * math.exp(rng.gauss(0, 0.03))
        high_low = {"high": rate * 1.02, "low": rate * 0.97}
        amounts = {
            "vol": volume * math.exp(rng.gauss(0, 0.3)),
            "cap": rate * supply,
            "sup": supply,
        }
        return {"rate": rate, **high_low, **amounts}

    coins = [f"C{i}" for i in range(8)]
    history = [
        refined_row(coin, jan(day), **generate_measures())
        for coin in coins
        for day in range(-40, 1)
    ]
    quote_keys = [
        (coin, at(jan(1), hours)) for coin in coins for hours in range(6, 7 * 24, 12)
    ]
    normal_quotes = [
        quote(quote_id, *key, **generate_measures())
        for quote_id, key in enumerate(quote_keys)
    ]
    outliers = [
        quote(-1, "C1", at(jan(3), 12), **generate_measures(scale=10)),
        quote(-2, "C2", at(jan(4), 23), **generate_measures(supply=1.5e6)),
        quote(-3, "C3", at(jan(5), 12), **generate_measures(volume=1e9)),
    ]
    edge_cases = [
        quote(-4, "C4", None),
        quote(-5, "NEW", at(jan(2))),
        quote(-6, "C5", at(jan(2)), None),
    ]
    quotes_df = make_quotes_df(spark, normal_quotes + outliers + edge_cases)
    scores_df = anomalies.score_quotes(quotes_df, make_refined_df(spark, history))
    flagged = {row.quote_id: row for row in scores_df.where("is_anomaly").collect()}
    assert set(flagged) == {-1, -2, -3}
    assert not any(row.breaks_rules for row in flagged.values())
    assert flagged[-1].signal in ("rate", "cap")
    assert (flagged[-2].signal, flagged[-3].signal) == ("supply", "volume")


def simulate_garch_returns(rng, alpha, beta, num_days):
    """Return simulated GARCH returns (3% long-run standard deviation) and the next-day variance."""
    long_run_variance = variance = 0.03**2
    returns = []
    for _ in range(num_days):
        returns.append(rng.gauss(0, math.sqrt(variance)))
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * returns[-1] ** 2
            + beta * variance
        )
    return returns, variance


def test_volatility_models_recover_simulated_garch_parameters(spark):
    rng = random.Random(2)
    garch_params = {"SLOW": (0.08, 0.88), "QUICK": (0.3, 0.5), "STEADY": (0.0, 0.0)}
    rows = [refined_row("FLAT", jan(day)) for day in range(60)]
    next_variances = {}
    for coin, (alpha, beta) in garch_params.items():
        returns, next_variances[coin] = simulate_garch_returns(rng, alpha, beta, 6_000)
        rates = np.exp(np.cumsum(returns))
        rows += [
            refined_row(coin, jan(day - 6_000), rate) for day, rate in enumerate(rates)
        ]

    forecasts = (
        volatility.fit_volatility(make_refined_df(spark, rows))
        .where("days_ahead = 1")
        .collect()
    )
    expected_models = {"FLAT": "constant", **dict.fromkeys(garch_params, "garch")}
    assert {row.coin_name: row.model for row in forecasts} == expected_models
    for row in (row for row in forecasts if row.coin_name in garch_params):
        alpha, beta = garch_params[row.coin_name]
        assert row.alpha == pytest.approx(alpha, abs=0.04)
        assert alpha == 0 or row.beta == pytest.approx(beta, abs=0.06)
        true_volatility = math.sqrt(365 * next_variances[row.coin_name])
        assert row.volatility == pytest.approx(true_volatility, rel=0.1)
        assert row.date == jan(0)


def test_value_at_risk_reflects_sustained_crash_but_ignores_decimal_shift_error(spark):
    rng = random.Random(3)
    base_rates = dict(
        enumerate(np.exp(np.cumsum([rng.gauss(0, 0.01) for _ in range(100)])), 1)
    )
    histories = {
        "CALM": base_rates,
        "CRASH": base_rates | {101: base_rates[100] / 5, 102: None},
        "GAP": base_rates | {103: base_rates[100] / 5},
        "SLIP": base_rates | {50: base_rates[50] * 10},
        "SHORT": {1: 1.0, 2: math.exp(0.1)},
        "NEW": {1: 1.0},
    }
    rows = [
        refined_row(coin, jan(day), rate)
        for coin, rates_by_day in histories.items()
        for day, rate in rates_by_day.items()
    ]
    forecasts = (
        volatility.fit_volatility(make_refined_df(spark, rows))
        .where("days_ahead = 1")
        .collect()
    )
    value_at_risk = {row.coin_name: row.value_at_risk for row in forecasts}
    assert (
        max(value_at_risk["CRASH"], value_at_risk["GAP"])
        < -0.1
        < -0.03
        < value_at_risk["CALM"]
    )
    assert value_at_risk["SLIP"] == pytest.approx(value_at_risk["CALM"], rel=0.1)
    assert (
        value_at_risk["SHORT"] == pytest.approx(math.expm1(-0.16448536))
        and value_at_risk["NEW"] is None
    )
    assert {row.coin_name: (row.model, row.date) for row in forecasts} == {
        "CALM": ("garch", jan(101)),
        "CRASH": ("garch", jan(102)),
        "GAP": ("garch", jan(104)),
        "SLIP": ("garch", jan(101)),
        "SHORT": ("constant", jan(3)),
        "NEW": ("none", jan(2)),
    }
