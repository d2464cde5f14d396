"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit linear.
Each partition computes partial sums of the normal equations, and Spark aggregates them. Isotonic regression
then maps ridge scores to probabilities. Training uses every labelled row, and the amount of data collected
to the driver depends only on the number of features.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake import files
from vacancylake.llm.id_sets import IdSet
from vacancylake.llm.text_statistics import STATISTICS, text_statistics
from vacancylake.llm.texts import select_id_and_text, make_rowwise_udf, utf8
from vacancylake.operators.staging import stage

log = logging.getLogger(__name__)

# Minimum quality probability for a document to be accepted.
ACCEPTANCE_THRESHOLD = 0.7

# Ridge targets are 0 and 1. For calibration, scores are clipped to this range and binned at this width.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)

# Standard deviation floor, so scaling does not amplify statistics that are nearly constant in the training data.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with per-statistic standard deviations ``bandwidths``."""
        rng = np.random.RandomState(seed)
        frequencies = (
            rng.standard_normal((len(centre), num_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (np.atleast_2d(statistics) - self.centre) @ self.frequencies + self.phases
        )
        return np.hstack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones((len(cosines), 1))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over Fourier features, with an isotonic curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null and wordless texts all score the same."""

        def predict_probability(content: bytes) -> float:
            ridge_score = (
                self.features(np.array(text_statistics(content)))[0] @ self.weights
            )
            return np.interp(ridge_score, self.ridge_scores, self.probabilities)

        return make_rowwise_udf(predict_probability, "double")(utf8(text))

    def keep_good(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns. Requires no shuffle.

        The score depends only on the full text, so duplicate rows are all kept or all dropped, with or without an id.
        """
        return documents.filter(self.score() >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    kernel_width: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents with a ``quality`` of 0 or 1 in ``labels``, using only their text as input.

    ``kernel_width`` is in standard deviations of each statistic. Other label values, and labels with no matching
    document, are ignored. Duplicate rows count once per occurrence. If no document is labelled, the model
    scores every text as 1.
    """
    examples = stage(_build_training_examples(documents, labels))
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    num_examples, means, stddevs = examples.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in columns
            )
        ),
    ).first()
    fourier = FourierFeatures.draw(
        np.array(means), kernel_width * np.array(stddevs), num_features, seed
    )
    if not num_examples:
        log.warning("no document has a quality label, so the model rejects nothing")
        return QualityModel(
            fourier, np.zeros(num_features + 1), np.zeros(1), np.ones(1)
        )

    gram, moments = _compute_normal_equations(examples, fourier)
    # Avoid LU decomposition: its threaded OpenBLAS routine can hang after a process forks, which PySpark does.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments
    return QualityModel(
        fourier,
        weights,
        *fit_isotonic_curve(
            _compute_leave_one_out_scores(examples, fourier, weights, inverse)
        ),
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new file, so that other corpora can be scored without retraining."""
    buffer = BytesIO()
    np.savez(
        buffer,
        *astuple(model.features),
        model.weights,
        model.ridge_scores,
        model.probabilities,
    )
    files.publish(spark, path, [buffer.getvalue()])


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    *features, weights, ridge_scores, probabilities = np.load(
        BytesIO(files.read_bytes(spark, path))
    ).values()
    return QualityModel(
        FourierFeatures(*features), weights, ridge_scores, probabilities
    )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic fit to ``(score, positives, total)`` bins, using pool adjacent violators."""
    blocks: list[tuple[float, float, float, float]] = []
    for score, positives, total in sorted(bins):
        lower = score
        while blocks and blocks[-1][2] * total >= positives * blocks[-1][3]:
            lower, _, prev_positives, prev_total = blocks.pop()
            positives, total = positives + prev_positives, total + prev_total
        blocks.append((lower, score, positives, total))
    knots = {
        bound: positives / total
        for lower, upper, positives, total in blocks
        for bound in (lower, upper)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics`` and ``label`` columns. Statistics are computed before the join to avoid shuffling text."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    texts = select_id_and_text(documents)
    labelled_ids = IdSet(valid_labels)
    if labelled_ids.needs_no_shuffle:
        texts = labelled_ids.keep(texts)
    statistics = make_rowwise_udf(text_statistics, "array<double>")(utf8("text"))
    return (
        texts.select("doc_id", statistics.alias("statistics"))
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )


def _build_design_matrix(
    batch: pa.RecordBatch, fourier: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fourier(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, fourier: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the moment vector ``X.T @ y`` for features X and labels y."""
    num_weights = len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights, num_weights + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, fourier)
            sums += design.T @ np.column_stack([design, labels])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "share": sums.ravel()[nonzero_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, share double")
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("share").alias("total")).toArrow()
    )
    totals = np.zeros((num_weights, num_weights + 1))
    totals.flat[aggregated["cell"].to_numpy()] = aggregated["total"].to_numpy()
    return totals[:, :num_weights], totals[:, num_weights]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    fourier: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return ``(score, positives, total)`` for each bin of leave-one-out ridge scores.

    Ridge regression gives leave-one-out predictions in closed form. Calibrating on them avoids in-sample bias
    without requiring a holdout set.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, fourier)
            leverage = ((design @ inverse) * design).sum(axis=1)
            loo_scores = np.clip(
                labels - (labels - design @ weights) / (1 - leverage), *_SCORE_RANGE
            )
            yield pa.record_batch(
                {
                    "step": np.rint(loo_scores / _SCORE_STEP).astype(np.int64),
                    "label": labels,
                }
            )

    bins = examples.mapInArrow(score_partition, "step long, label double").groupBy(
        "step"
    )
    return [
        (index * _SCORE_STEP, positives, total)
        for index, positives, total in bins.agg(F.sum("label"), F.count("*")).collect()
    ]
