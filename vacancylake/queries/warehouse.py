"""Warehouse initialization, daily runs and data quality checks.

Where a query takes ``limit``, new descriptions are truncated to that many characters. None disables truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.jobs import cleanup, daily, setup
from vacancylake.plans import quality
from vacancylake.queries import inputs
from vacancylake.queries.inputs import STORED_PREFIX_LENGTH
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.warehouse import Warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables into a new warehouse twice to exercise idempotency, then profile every column."""
    warehouse = Warehouse.empty_trial(spark)
    setup.init_warehouse(warehouse, load_from=data_dir)
    setup.init_warehouse(warehouse, load_from=data_dir)
    return setup.profile_columns(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, limit: int | None = STORED_PREFIX_LENGTH
) -> DataFrame:
    """Run the full daily pipeline on all landed data and return the sponsor jobs."""
    warehouse = Warehouse.trial(spark, data_dir)
    daily.daily_run(LandingZone(spark, data_dir), warehouse, storage_limit=limit)
    return warehouse.analytics("sponsor_jobs").read()


def daily_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return each job's stored counts of records found, written and skipped."""
    warehouse = Warehouse.trial(spark, data_dir)
    daily.daily_run(LandingZone(spark, data_dir), warehouse)
    return daily.run_metrics_table(warehouse).read().drop("started_at", "completed")


def clean_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate extractions to the latest per posting and return each extraction's outcome."""
    warehouse = Warehouse.trial(spark, data_dir, ["raw_jobs", "processed_jobs"])
    cleanup.clean_extractions(warehouse)
    return cleanup.extraction_outcomes(warehouse)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that should be unique."""
    return quality.check_unique(inputs.read_base_tables(spark, data_dir)).violations


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with nulls in columns required by the analytics tables."""
    return quality.check_not_null(inputs.read_base_tables(spark, data_dir)).violations


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan extractions that reference a missing posting."""
    extractions = inputs.extractions(spark, data_dir).select(
        "id", "raw_job_id", "processed_at"
    )
    return quality.check_references(
        extractions, "raw_job_id", inputs.postings(spark, data_dir), "id"
    ).violations


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid category values and the extraction count for each."""
    return quality.check_categories(inputs.extractions(spark, data_dir)).violations
