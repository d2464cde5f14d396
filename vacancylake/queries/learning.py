"""Queries that train, save, reload and apply an ML model in a single call. Each logs its holdout score."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylake.learning import forecast, roles, salary, seniority, suggestions, tagger
from vacancylake.queries import inputs
from vacancylake.session import make_temp_path

# Default train/test split: train on rows before this date and evaluate on the rest.
TRAIN_CUTOFF_DATE = date(2026, 10, 1)


def salary_estimator(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict the annual salary for every extracted posting, including those with no stated salary."""
    examples_df = salary.build_examples(
        *inputs.read_postings_and_extractions(spark, data_dir), train_before
    )
    model_dir = make_temp_path(spark, "salary-model")
    salary.train(examples_df, model_dir)
    predictions_df = salary.predict(examples_df, model_dir)
    salary.evaluate(predictions_df)
    return predictions_df


def seniority_classifier(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict seniority for every posting using a classifier trained on LLM-generated labels."""
    examples_df = seniority.examples(
        *inputs.read_postings_and_extractions(spark, data_dir),
        train_before,
        inputs.READ_PREFIX_LENGTH,
    )
    model_dir = make_temp_path(spark, "seniority-model")
    seniority.train(examples_df, model_dir)
    predictions_df = seniority.predict(examples_df, model_dir)
    seniority.evaluate(predictions_df)
    return predictions_df


def skill_tagger(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict skills for every posting using a tagger trained on past extractions."""
    tables = inputs.read_postings_and_extractions(spark, data_dir)
    examples_df = tagger.examples(
        *tables,
        inputs.vocabulary(spark, data_dir),
        train_before,
        inputs.READ_PREFIX_LENGTH,
    )
    model_dir = make_temp_path(spark, "tagger-model")
    tagger.train(examples_df, model_dir)
    predictions_df = tagger.predict(examples_df, model_dir)
    tagger.evaluate(predictions_df)
    return predictions_df


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into eight role clusters based on skills rather than titles."""
    model_dir = make_temp_path(spark, "roles-model")
    return roles.role_clusters(
        inputs.extractions(spark, data_dir),
        inputs.vocabulary(spark, data_dir),
        model_dir,
    )


def skill_suggestions(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Suggest five additional skills for each holdout job, alongside the skill masked from the model."""
    extractions_df = inputs.extractions(spark, data_dir)
    model_dir = make_temp_path(spark, "suggestions-model")
    suggestions.train(extractions_df, model_dir, train_before)
    predictions_df = suggestions.predict(
        suggestions.held_out(extractions_df, train_before), model_dir
    )
    suggestions.evaluate(predictions_df)
    return predictions_df.select("id", "hidden_skill", "suggestions")


def job_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily posting volume four weeks ahead, with a backtest on the last four weeks."""
    forecast_df = forecast.forecast_volume(inputs.postings(spark, data_dir))
    forecast.evaluate(forecast_df)
    return forecast_df.drop("baseline")
