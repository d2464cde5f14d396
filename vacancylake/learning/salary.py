"""Estimate annual salary using lasso regression on log salary, so feature effects are multiplicative."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vacancylake.functions.numbers import YEARLY_PAY, salary_midpoint
from vacancylake.functions.rules import fold_case
from vacancylake.functions.text import normalize_name, normalize_skills
from vacancylake.learning.features import (
    MAX_ITERATIONS,
    TEST,
    TRAIN,
    data_split,
    add_hashed_features,
    in_split,
    prefix_features,
    train_rows,
    warn_if_not_converged,
    tokenize,
)
from vacancylake.operators.staging import materialize
from vacancylake.plans.postings import with_latest_extraction
from vacancylake.session import create_literal_df

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**15
_EXTRACTION_COLUMNS = ("seniority", "work_mode", "contract_type", "experience_years")
_POSTING_COLUMNS = ("location", "on_sponsor_register")


def build_examples(
    postings: DataFrame, extractions: DataFrame, train_before: date
) -> DataFrame:
    """Return ``id``, ``data_split``, ``stated_salary`` and ``features`` for each posting with an extraction.

    The salary field and description are excluded from the features to prevent target leakage.
    """
    midpoint = salary_midpoint()
    jobs = with_latest_extraction(
        postings,
        extractions,
        "skills",
        "salary_min",
        "salary_max",
        *_EXTRACTION_COLUMNS,
    )
    jobs = jobs.withColumn(
        "stated_salary", F.when(midpoint.between(*YEARLY_PAY), midpoint)
    )
    terms = F.concat(
        *(
            prefix_features(name, F.array(normalize_name(F.col(name).cast("string"))))
            for name in (*_EXTRACTION_COLUMNS, *_POSTING_COLUMNS)
        ),
        prefix_features("title", tokenize(fold_case("title"))),
        prefix_features("skill", normalize_skills("skills")),
    )
    split = data_split("stated_salary", train_before).alias("data_split")
    return materialize(
        add_hashed_features(jobs, terms, _NUM_FEATURES).select(
            "id", split, "stated_salary", "features"
        )
    )


def train(df: DataFrame, model_dir: str) -> None:
    """Fit on the training split and save the model to a new directory.

    A synthetic example with near-zero weight, at the midpoint of the log salary range, allows
    fitting even when the training split is empty.
    """
    log_midpoint = sum(map(math.log, YEARLY_PAY)) / 2
    prior_df = create_literal_df(
        df.sparkSession, [(log_midpoint, 1e-6)], "label double, weight double"
    )
    label = F.log("stated_salary").alias("label")
    train_df = train_rows(df, in_split(TRAIN), "salary estimates").select(
        label, F.lit(1.0).alias("weight"), "features"
    )
    regression = LinearRegression(
        regParam=0.004, elasticNetParam=1.0, maxIter=MAX_ITERATIONS, tol=0.01
    )
    train_df = train_df.unionByName(
        add_hashed_features(prior_df, F.array().cast("array<string>"), _NUM_FEATURES)
    )
    model = regression.setWeightCol("weight").fit(train_df)
    warn_if_not_converged(model.summary.totalIterations, "salary estimates")
    model.save(model_dir)


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``predicted_salary``, clipped to the ``YEARLY_PAY`` range."""
    lower_bound, upper_bound = (F.lit(float(bound)) for bound in YEARLY_PAY)
    estimate = F.greatest(lower_bound, F.least(upper_bound, F.exp("prediction")))
    predictions = LinearRegressionModel.load(model_dir).transform(df)
    return predictions.withColumn("predicted_salary", estimate).drop(
        "features", "prediction"
    )


def evaluate(predictions: DataFrame) -> Row:
    """Return the test mean absolute error of the model (``error``) and the training median (``baseline``)."""
    actual = F.col("stated_salary")
    median = (
        predictions.filter(in_split(TRAIN))
        .agg(F.percentile_approx(actual, 0.5))
        .scalar()
    )
    metrics = (
        predictions.filter(in_split(TEST))
        .select(
            F.abs(actual - F.col("predicted_salary")).alias("error"),
            F.abs(actual - median).alias("baseline"),
        )
        .agg(F.avg("error").alias("error"), F.avg("baseline").alias("baseline"))
        .first()
    )
    log.info("salary estimates: test error %s, baseline %s", *metrics)
    return metrics
