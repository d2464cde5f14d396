import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose
from tests.results import collect_unordered, collect_by_key, collect_ordered
from vacancylake.llm import queries
from vacancylake.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    load_quality_model,
    save_quality_model,
)
from vacancylake.llm.text_statistics import STATISTICS, text_statistics
from vacancylake.session import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    """Generate synthetic low-quality text with symbol noise or repeated words."""
    words = prose(seed, 40 + seed)
    return [f"{word}###" for word in words] if seed % 2 else words[:3] * 30


def test_held_out_recall_is_at_least_90_percent_per_class(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_distributed_fit_solves_normal_equations_and_scores_edge_cases(
    spark_without_broadcasts, tmp_path
):
    spark = spark_without_broadcasts
    texts = {
        seed: prose(seed, 40 + 9 * seed) if seed % 3 else make_low_quality_text(seed)
        for seed in range(90)
    }
    valid_labels = [(seed, int(seed % 3 > 0)) for seed in texts]
    labels = create_literal_df(
        spark, [*valid_labels, (1, None), (2, 7), (None, 1), (999, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        make_documents_df(spark, texts).repartition(5), labels, ridge=0.5
    )

    design_matrix = model.features(
        np.array([text_statistics(" ".join(text).encode()) for text in texts.values()])
    )
    gram_matrix = design_matrix.T @ design_matrix + 0.5 * np.eye(design_matrix.shape[1])
    assert gram_matrix @ model.weights == pytest.approx(
        design_matrix.T @ [label for _, label in valid_labels], abs=1e-6
    )

    save_quality_model(spark, model, str(tmp_path / "model.npz"))
    model = load_quality_model(spark, str(tmp_path / "model.npz"))
    good_text = prose(500, 300)
    edge_cases_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, prose(9, 100_000)),
            (5, make_low_quality_text(101)),
            (6, good_text),
        ],
    )
    scores = collect_by_key(
        edge_cases_df.select("doc_id", model.score().alias("score")), "doc_id", "score"
    )
    assert scores[1] == scores[2] == scores[3] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = model.keep_good(
        make_documents_df(
            spark,
            [
                (5, make_low_quality_text(101)),
                (6, good_text),
                (6, good_text),
                (None, good_text),
            ],
        )
    )
    assert collect_unordered(filtered_df, "doc_id", *CONFLICTING_COLUMNS) == {
        (6, *CONFLICTING_COLUMNS): 2,
        (None, *CONFLICTING_COLUMNS): 1,
    }


def test_model_fitted_without_labels_accepts_all_documents(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_ordered(
        make_documents_df(spark, {1: "any text"}).select(model.score(F.col("text")))
    ) == [1]
    assert model.keep_good(make_documents_df(spark, [])).count() == 0


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 3, 4), (0.3, 1, 4), (0.4, 5, 5)]
    )
    assert np.interp([0, 0.2, 0.3, 0.35, 1], scores, probabilities) == pytest.approx(
        [0, 0.5, 0.5, 0.75, 1]
    )


@pytest.mark.parametrize("text", [b"", b"a", b"|||", b"a a", b"\xff\x00\n\n1"])
def test_text_statistics_are_finite(text):
    assert np.isfinite(text_statistics(text)).sum() == len(STATISTICS)
