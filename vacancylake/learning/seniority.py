"""Classify seniority from posting text using logistic regression trained on LLM-generated labels."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.rules import truncate_description
from vacancylake.functions.text import null_to_empty
from vacancylake.learning.features import (
    MAX_ITERATIONS,
    TEST,
    TRAIN,
    data_split,
    add_hashed_features,
    in_split,
    train_rows,
    warn_if_not_converged,
)
from vacancylake.learning.phrases import word_vector
from vacancylake.operators.staging import materialize, repartition_if_small
from vacancylake.plans.postings import with_latest_extraction
from vacancylake.schemas import SENIORITIES
from vacancylake.session import create_literal_df

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**14


def examples(
    postings: DataFrame,
    extractions: DataFrame,
    train_before: date,
    max_description_length: int | None = None,
) -> DataFrame:
    """Return each posting's ``id``, ``data_split``, ``label`` and ``features``. Text is hashed before the join."""
    features = word_vector(
        [null_to_empty("title"), truncate_description(max_description_length)],
        _NUM_FEATURES,
    )
    features_df = repartition_if_small(postings).select(
        "id", "scraped_at", features.alias("features")
    )
    return materialize(
        with_latest_extraction(features_df, extractions, "seniority", how="left")
        .withColumn(
            "label", F.when(F.col("seniority").isin(*SENIORITIES), F.col("seniority"))
        )
        .select(
            "id",
            data_split("label", train_before).alias("data_split"),
            "label",
            "features",
        )
    )


def train(df: DataFrame, model_dir: str) -> None:
    """Fit on the training split and save the model to a new directory.

    One synthetic all-zero example per seniority level ensures the model includes every class,
    even those absent from the training data.
    """
    label_index = F.array_position(F.lit(list(SENIORITIES)), F.col("label")) - 1
    priors_df = create_literal_df(df.sparkSession, zip(SENIORITIES), "label string")
    train_df = train_rows(df, in_split(TRAIN), "seniority labels").select(
        "label", "features"
    )
    train_df = train_df.unionByName(
        add_hashed_features(priors_df, F.array().cast("array<string>"), _NUM_FEATURES)
    )
    classifier = LogisticRegression(
        regParam=0.02, elasticNetParam=0.5, maxIter=MAX_ITERATIONS, tol=0.01
    )
    model = classifier.setLabelCol("level").fit(
        train_df.withColumn("level", label_index)
    )
    warn_if_not_converged(model.summary.totalIterations, "seniority labels")
    model.save(model_dir)


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``predicted`` level and its probability as ``confidence``."""
    predictions = LogisticRegressionModel.load(model_dir).transform(df)
    return predictions.select(
        *df.drop("features").columns,
        F.get(F.lit(list(SENIORITIES)), F.col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the per-class accuracy (recall) on the test split."""
    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    metrics = dict(
        predictions.filter(in_split(TEST))
        .groupBy("label")
        .agg(accuracy)
        .take(len(SENIORITIES))
    )
    log.info("seniority labels: test accuracy per level %s", metrics)
    return metrics
