import numpy as np
import pytest

from ratelake.llm import quality, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)
from tests.support import get_shared_dataset_path

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(doc_id):
    """Generate clean prose, deliberately corrupting every fourth document in one of three
    ways."""
    text = generate_prose(doc_id, 40 + 7 * (doc_id % 50))
    corrupted = (text.replace(" ", "### "), text.upper(), text[:20] + " buy" * 150)
    return text if doc_id % 4 else corrupted[doc_id % 3]


ROWS = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)]
    labels += [labels[0], (None, 1), (151, None), (152, 7), (5_000, 0)]
    return quality.fit(make_df(spark, ROWS), make_df(spark, labels, LABELS_SCHEMA))


def test_scores_match_regularized_gaussian_posterior(spark, model):
    x = np.array([quality.statistics(text.encode()) for _, text in ROWS])
    classes = [x[:150][(np.arange(150) % 4 > 0) == label] for label in (0, 1)]
    class_covs = [np.cov(rows.T, bias=True) for rows in classes]
    pooled_cov = (
        sum(len(rows) * covariance for rows, covariance in zip(classes, class_covs))
        / 150
    )
    log_densities = []
    for rows, covariance in zip(classes, class_covs):
        shrunk_cov = 0.9 * (0.9 * covariance + 0.1 * pooled_cov) + np.diag(
            0.1 * x[:150].var(axis=0) + 1e-4
        )
        centered = x - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        log_densities.append(
            np.log(len(rows)) - (np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        )
    scores = dict(quality.score(make_df(spark, ROWS), model).collect())
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert [scores[doc_id] for doc_id in range(200)] == pytest.approx(
        expected, rel=1e-6
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 4 > 0) for doc_id in range(150, 200)
    )


def test_scores_all_edge_case_rows_and_rejects_blank_texts(spark, model):
    documents = make_df(spark, make_edge_case_rows())
    scores = quality.score(documents, model).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row, scored in zip(make_edge_case_rows(), scores)
        if scored.score >= 0.7
    ]
    assert len(expected) >= 5 and to_sorted_tuples(
        quality.filter_by_quality(documents, model)
    ) == to_sorted_tuples(expected)


def test_single_class_labels_warn_and_disable_filtering(spark, model):
    documents = make_df(spark, ROWS)
    with pytest.warns(quality.UnfittedModelWarning, match="0 bad and 2 good"):
        unfitted = quality.fit(
            documents, make_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
        )
    assert model.fitted and not unfitted.fitted
    assert {row.score for row in quality.score(documents, unfitted).collect()} == {1.0}
    with pytest.warns(quality.UnfittedModelWarning):
        assert quality.filter_by_quality(documents, unfitted).count() == len(ROWS)


def test_fit_extracts_features_only_for_bounded_labeled_sample(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_statistics = quality.statistics
    labeled_texts = {text.encode() for _, text in ROWS[:100]}

    def statistics_spy(data):
        if data not in labeled_texts:
            raise ValueError("a text without a label was measured")
        call_count.add(1)
        return original_statistics(data)

    # Most labels have no matching document and must not count toward the sample limit.
    labels = [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in [*range(100), *range(1_000, 5_000)]
    ]
    with monkeypatch.context() as patch:
        patch.setattr(quality, "statistics", statistics_spy)
        model = quality.fit(
            make_df(spark, ROWS), make_df(spark, labels, LABELS_SCHEMA), max_examples=30
        )
    assert call_count.value == 25 + 30
    actual = quality.filter_by_quality(make_df(spark, ROWS[100:]), model).collect()
    assert {row.doc_id for row in actual} == {
        doc_id for doc_id in range(100, 200) if doc_id % 4
    }


def test_empty_input_returns_no_scores(spark):
    empty_df = make_df(spark, [])
    with pytest.warns(quality.UnfittedModelWarning):
        model = quality.fit(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert quality.score(empty_df, model).collect() == []


def test_predicts_held_out_labels(spark):
    data_dir = get_shared_dataset_path("sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in held_out if row.quality == label
        ]
        assert sum(is_correct) > 0.95 * len(is_correct) > 0
