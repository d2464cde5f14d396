"""Deduplicate extractions to at most one per posting, so that the analytics tables do not double-count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake import schemas
from vacancylake.jobs.models import build_daily_models
from vacancylake.jobs.outcome import JobResult
from vacancylake.jobs.setup import add_missing_columns
from vacancylake.operators.joins import lookup
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.plans.postings import with_latest_extraction
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse


def extraction_quarantine(warehouse: Warehouse) -> Table:
    """Return the quarantine table: full extraction rows plus a ``reason`` and the retained extraction's id."""
    return warehouse.table(
        "extraction_quarantine",
        f"{schemas.PROCESSED_JOBS}, reason string, kept_id bigint",
        ["id"],
    )


def clean_extractions(warehouse: Warehouse) -> JobResult:
    """Keep each posting's latest extraction, quarantine the rest, and rebuild the daily models.

    The reason is 'unlinked' if ``raw_job_id`` is null, 'orphan' if it matches no posting, and otherwise 'superseded'.
    The quarantine is written first, so an interrupted run loses no data and a rerun completes the cleanup.
    """
    add_missing_columns(warehouse, "processed_jobs")
    extractions = warehouse.processed_jobs.read()
    quarantine = extraction_quarantine(warehouse)
    latest = with_latest_extraction(warehouse.raw_jobs.read().select("id"), extractions)
    latest = latest.select(
        F.col("id").alias("raw_job_id"), F.col("extraction_id").alias("kept_id")
    )
    kept_id = F.col("kept_id")
    reason = (
        F.when(F.col("raw_job_id").isNull(), "unlinked")
        .when(kept_id.isNull(), "orphan")
        .otherwise("superseded")
    )
    to_quarantine = materialize_with_metrics(
        lookup(extractions, latest, ["raw_job_id"], ["id"], "left")
        .filter(~kept_id.eqNullSafe(F.col("id")))
        .withColumn("reason", reason)
    )
    write_result = quarantine.insert_new(to_quarantine.rows)
    warehouse.processed_jobs.remove(to_quarantine.rows)
    build_daily_models(warehouse)
    return JobResult(
        "clean_extractions", write_result.rows, to_quarantine.count, write_result.count
    ).reported()


def extraction_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every retained or quarantined extraction with its ``outcome`` and its posting's ``kept_id``."""
    columns = ["id", "raw_job_id", "processed_at"]
    retained = warehouse.processed_jobs.read().select(
        *columns, F.lit("kept").alias("outcome"), F.col("id").alias("kept_id")
    )
    return retained.union(
        extraction_quarantine(warehouse).read().select(*columns, "reason", "kept_id")
    )
