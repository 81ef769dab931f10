"""Text quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
towards the pooled covariance and a diagonal matrix (Friedman, "Regularized Discriminant Analysis",
1989), which keeps the fit stable with rare classes and constant features. Training extracts
features only for a bounded sample of the labelled documents. Spark aggregates their moments, and
the driver factorises each covariance matrix once.
"""

import string
import warnings
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows
from ratelake.llm.frames import repack_documents, store, unpack_documents
from ratelake.session import create_scratch_folder

STATISTICS = (
    "length",
    "symbols",
    "capitals",
    "digits",
    "repeated_neighbours",
    "repeated_words",
    "repeated_lines",
    "lone_signs",
)

# Smooth the ratios as if every text had this many extra clean words, so that a single unusual word
# does not dominate the score of a short text.
_PRIOR_WORDS = 20
_PROSE_SIGNS = ".,;:'\"()-?"
_SYMBOLS = [ord(char) for char in string.punctuation if char not in _PROSE_SIGNS]
_SIGNS = [char.encode() for char in string.punctuation]
_LEAST_VARIANCE = 1e-4


class UnfittedModelWarning(UserWarning):
    """There were too few labels to fit the model, so it cannot distinguish texts by quality."""


@dataclass(frozen=True)
class QualityModel:
    """QDA parameters for labels 0 and 1: mean, inverse Cholesky factor and peak log density.

    If `fitted` is false, the model is untrained and predicts probability 1 for every text.
    """

    means: np.ndarray
    whiteners: np.ndarray
    peaks: np.ndarray
    fitted: bool = True

    def probability(self, features: np.ndarray) -> float:
        """Return the posterior probability of label 1 from the two Gaussian log densities."""
        whitened = np.einsum("kij,kj->ki", self.whiteners, features - self.means)
        log_p_bad, log_p_good = self.peaks - 0.5 * (whitened**2).sum(axis=1)
        return float(np.exp(log_p_good - np.logaddexp(log_p_bad, log_p_good)))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels`.

    Features are extracted for at most `max_examples` ids per class, sampled by hash. Class priors
    are computed from all labelled ids present in `documents`. `pooling` is the weight of the pooled
    covariance in each class covariance, and `shrinkage` is the weight of the overall feature
    variances.

    Duplicate labels count once, and an id with both labels counts in both classes. Null ids and
    other label values are ignored. If either class has fewer than two examples, this emits an
    `UnfittedModelWarning` and returns a model with `fitted=False`.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = doc_labels.filter(F.col("label").isin(0, 1))
    rows = unpack_documents(documents, id_col, text_col)
    n_features = len(STATISTICS)
    terms = [F.lit(1.0), *(F.col("x")[index] for index in range(n_features))]
    upper_indices = np.triu_indices(n_features + 1)
    moments = np.zeros((2, n_features + 1, n_features + 1))
    with create_scratch_folder(rows.sparkSession) as scratch:
        doc_labels = store(
            doc_labels.join(rows, "doc_id", "left_semi").distinct(), scratch
        )
        class_counts = np.array(
            doc_labels.agg(*(F.count_if(F.col("label") == k) for k in (0, 1))).first()
        )
        negatives, positives = (
            _sample_class(doc_labels, label, class_counts[label], max_examples)
            for label in (0, 1)
        )
        examples = rows.join(F.broadcast(negatives.union(positives)), "doc_id")
        features = map_rows(
            examples,
            lambda data: (statistics(data),),
            ["data"],
            "x array<double>",
            keep=["label"],
        )
        moment_sums = F.array(
            *(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices))
        )
        for label, values in features.groupBy("label").agg(moment_sums).collect():
            moments[label][upper_indices] = moments[label].T[upper_indices] = values
    if moments[:, 0, 0].min() < 2:
        count_summary = f"{class_counts[0]} bad and {class_counts[1]} good documents"
        warnings.warn(
            f"{count_summary} are too few; every text will pass.",
            UnfittedModelWarning,
            2,
        )
        peaks = np.array([-np.inf, 0])
        return QualityModel(
            np.zeros((2, n_features)),
            np.zeros((2, n_features, n_features)),
            peaks,
            fitted=False,
        )
    return _build_model_from_moments(
        moments * (class_counts / moments[:, 0, 0])[:, None, None], pooling, shrinkage
    )


def _sample_class(
    doc_labels: DataFrame, label: int, total: int, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of a class, taking those with the smallest id hashes.

    A prefilter limits the sort to about twice that many rows.
    """
    hash_fraction = F.pmod(F.xxhash64("doc_id"), 1 << 53) / (1 << 53)
    candidates = doc_labels.filter(
        (F.col("label") == label)
        & (hash_fraction * int(total) < 2 * max_examples + 100)
    )
    return candidates.orderBy(hash_fraction).limit(max_examples)


def _build_model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from the per-class sums of the outer products of (1, features)."""
    class_counts = moments[:, 0, 0]
    n_features = moments.shape[1] - 1

    def compute_covariance(moment: np.ndarray) -> np.ndarray:
        mean = moment[0, 1:] / moment[0, 0]
        return moment[1:, 1:] / moment[0, 0] - np.outer(mean, mean)

    priors = class_counts / class_counts.sum()
    class_covs = np.stack([compute_covariance(moment) for moment in moments])
    blended_covs = (1 - pooling) * class_covs + pooling * np.tensordot(
        priors, class_covs, 1
    )
    diagonal_cov = np.diag(np.diag(compute_covariance(moments.sum(axis=0))))
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * blended_covs
        + shrinkage * diagonal_cov
        + _LEAST_VARIANCE * np.eye(n_features)
    )
    peaks = np.log(priors) - np.log(
        np.diagonal(cholesky_factors, axis1=1, axis2=2)
    ).sum(axis=1)
    return QualityModel(
        moments[:, 0, 1:] / class_counts[:, None],
        np.linalg.inv(cholesky_factors),
        peaks,
    )


def score(
    documents: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, based only on its full text.

    Null, empty and blank texts score 0. Duplicate rows and null ids are preserved, and other
    columns are ignored.
    """
    return _score_rows(unpack_documents(documents, id_col, text_col), model, ["doc_id"])


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose `score` is at least `threshold`, preserving all columns.

    With an unfitted model, this emits an `UnfittedModelWarning` and drops only blank texts.
    """
    if not model.fitted:
        warnings.warn(
            "The model is not fitted; only blank texts go.", UnfittedModelWarning, 2
        )
    scored = _score_rows(
        unpack_documents(documents, id_col, text_col), model, ["others", "data"]
    )
    return repack_documents(
        scored.filter(F.col("score") >= threshold), documents, text_col
    )


def statistics(data: bytes | None) -> np.ndarray:
    """Compute the features in `STATISTICS`: log length and square roots of the noise ratios."""
    data = data or b""
    words = data.split()
    lines = [line for line in data.splitlines() if line]
    byte_counts = np.zeros(256, np.int64)
    for start in range(0, len(data), 1 << 20):
        byte_counts += np.bincount(
            np.frombuffer(data[start : start + (1 << 20)], np.uint8), minlength=256
        )
    distinct_words = set(words)
    char_class_counts = [
        byte_counts[_SYMBOLS].sum(),
        byte_counts[ord("A") : ord("Z") + 1].sum(),
        byte_counts[ord("0") : ord("9") + 1].sum(),
    ]
    n_bytes = len(data) + 6 * _PRIOR_WORDS
    n_words = len(words) + _PRIOR_WORDS
    ratios = [
        *(count / n_bytes for count in char_class_counts),
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        (len(words) - len(distinct_words)) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(map(words.count, distinct_words.intersection(_SIGNS))) / n_words,
    ]
    return np.r_[np.log(n_words), np.sqrt(ratios)]


def _score_rows(rows: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    def score_text(data: bytes | None) -> tuple[float]:
        return (
            model.probability(statistics(data)) if data and not data.isspace() else 0.0,
        )

    return map_rows(rows, score_text, ["data"], "score double", keep=keep)
