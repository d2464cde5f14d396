"""Queries for the data marts and the dashboard metrics derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.jobs.incremental_bands import apply_increment, current_bands
from vacancylake.jobs.models import Analytics, build_daily_models, verify_daily_models
from vacancylake.plans import dashboard, marts
from vacancylake.queries import inputs
from vacancylake.sources.warehouse import Warehouse


def build_analytics_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four data marts and return counts read back from storage."""
    warehouse = _create_trial_warehouse(spark, data_dir)
    build_daily_models(warehouse)
    return verify_daily_models(warehouse)


def jobs_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join extractions to their postings as a denormalized table for spreadsheet or BI export."""
    return inputs.jobs(spark, data_dir)


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count for each skill, highest first."""
    return _build_analytics(spark, data_dir, "skill_demand").serve("skill_demand")


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary by seniority and location, highest first."""
    return _build_analytics(spark, data_dir, "salary_bands").serve("salary_bands")


def sponsor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs at registered sponsors or with a visa mention, newest first."""
    return _build_analytics(spark, data_dir, "sponsor_jobs").serve("sponsor_jobs")


def job_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of postings ingested per day, latest day first."""
    return _build_analytics(spark, data_dir, "job_volume").serve("job_volume")


def sponsor_evidence_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per remote job and sponsorship evidence type, using a view over the stored evidence."""
    view_name = "remote_sponsor_evidence"
    _build_analytics(spark, data_dir, view_name).expose(view_name)
    return spark.table(view_name)


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2026, 11, 1)
) -> DataFrame:
    """Build salary bands from extractions before ``since``, then apply the rest twice to exercise idempotency."""
    warehouse = _create_trial_warehouse(spark, data_dir)
    extractions_df = warehouse.processed_jobs.read()
    is_new = F.col("processed_at") >= F.lit(since).cast("timestamp_ntz")
    apply_increment(warehouse, f"before {since}", extractions_df.filter(~is_new))
    apply_increment(warehouse, f"since {since}", extractions_df.filter(is_new))
    apply_increment(warehouse, f"since {since}", extractions_df.filter(is_new))
    return current_bands(warehouse)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total jobs, jobs at registered sponsors, contract roles and visa mentions."""
    return dashboard.headline_kpis(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mentioned skills."""
    return dashboard.top_skills(marts.skill_demand(inputs.extractions(spark, data_dir)))


def top_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 combinations of seniority and location with the highest mean salary."""
    return dashboard.top_salary_bands(marts.salary_bands(inputs.jobs(spark, data_dir)))


def salary_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the salary band averages for each seniority level."""
    return dashboard.salary_by_seniority(
        marts.salary_bands(inputs.jobs(spark, data_dir))
    )


def sponsor_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sponsor jobs with display labels, newest first. The build logs the row count."""
    return dashboard.sponsor_listing(
        _build_analytics(spark, data_dir, "sponsor_jobs").read("sponsor_jobs")
    )


def _create_trial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.trial(spark, data_dir, ["raw_jobs", "processed_jobs"])


def _build_analytics(spark: SparkSession, data_dir: str, model: str) -> Analytics:
    analytics = Analytics(_create_trial_warehouse(spark, data_dir))
    analytics.build(model)
    return analytics
