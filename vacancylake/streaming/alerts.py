"""Streaming alerts for new jobs that match saved searches and for postings with overdue extractions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.joins import fetch_by_id, in_key_range, key_range_metrics
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.plans.postings import enriched_jobs, has_description
from vacancylake.plans.saved_searches import match_saved_searches
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming.drain import process_available_batches
from vacancylake.streaming.feeding import FEED_POSTINGS_SCHEMA

SEARCH_OUTBOX_SCHEMA = "request_id bigint, raw_job_id bigint, url string, title string"
DEADLINES_SCHEMA = (
    "id bigint, url string, due_at timestamp_ntz, resolved_at timestamp_ntz"
)
OVERDUE_ALERTS_SCHEMA = f"{DEADLINES_SCHEMA}, withdrawn boolean"

# Maximum time allowed between scraping a posting and its extraction.
EXTRACTION_SLA = timedelta(hours=24)

_EXTRACTED_FACETS = ("seniority", "work_mode", "contract_type", "sponsors_visa")


def stream_search_alerts(
    landing: LandingZone, warehouse: Warehouse, checkpoint_dir: str, requests: DataFrame
) -> DataFrame:
    """Write saved search alerts for new extractions of existing postings, and return the full outbox.

    Each search gets at most one alert per posting, and only for postings loaded since it was saved.
    """

    def process_batch(extractions: DataFrame, _batch_id: int) -> None:
        _alert_saved_searches(warehouse, extractions, requests)

    process_available_batches(
        landing.stream("processed_jobs").select("id", "raw_job_id", *_EXTRACTED_FACETS),
        checkpoint_dir,
        process_batch,
    )
    return _get_outbox_table(warehouse).read()


def stream_change_alerts(
    landing: LandingZone, warehouse: Warehouse, checkpoint_dir: str, requests: DataFrame
) -> DataFrame:
    """Like ``stream_search_alerts``, but for updated postings (e.g. a new flag), using their stored extractions."""

    def process_batch(changed_ids: DataFrame, _batch_id: int) -> None:
        if not changed_ids.isEmpty():
            extractions = fetch_by_id(
                warehouse.processed_jobs.read(), changed_ids, "raw_job_id"
            )
            _alert_saved_searches(warehouse, extractions, requests)

    postings = landing.stream("raw_jobs", schema=FEED_POSTINGS_SCHEMA)
    process_available_batches(
        postings.filter(F.col("replaces").isNotNull()).select(
            F.col("id").alias("raw_job_id")
        ),
        checkpoint_dir,
        process_batch,
    )
    return _get_outbox_table(warehouse).read()


def _get_outbox_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "search_outbox", SEARCH_OUTBOX_SCHEMA, key=["request_id", "raw_job_id"]
    )


def _alert_saved_searches(
    warehouse: Warehouse, extractions: DataFrame, requests: DataFrame
) -> None:
    postings = fetch_by_id(
        warehouse.raw_jobs.read(), extractions.select(F.col("raw_job_id").alias("id"))
    )
    jobs = enriched_jobs(postings, extractions)
    outbox = _get_outbox_table(warehouse)
    matches = match_saved_searches(
        jobs, requests, ["raw_job_id", "url", "title", "scraped_at"]
    )
    outbox.insert_new(
        matches.filter(F.col("scraped_at") >= F.col("saved_at")).select(*outbox.columns)
    )


def stream_overdue_extractions(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    allowed: timedelta = EXTRACTION_SLA,
) -> DataFrame:
    """Check new postings and extractions for SLA breaches, and return all alerts that are not withdrawn.

    Only event time is used, and the watermark is the latest event time seen. An alert is resolved by an
    extraction completed after the deadline, and withdrawn by one that completed on time but arrived late.
    """
    postings = landing.stream("raw_jobs").select(
        "id",
        "url",
        F.when(has_description(), F.col("scraped_at") + F.lit(allowed)).alias("due_at"),
        F.col("scraped_at").alias("time"),
    )
    extractions = landing.stream("processed_jobs").select(
        F.col("raw_job_id").alias("id"),
        F.col("processed_at").alias("resolved_at"),
        F.col("processed_at").alias("time"),
    )
    events = postings.unionByName(extractions, allowMissingColumns=True)
    process_available_batches(
        events, checkpoint_dir, lambda batch, _: update_overdue_alerts(warehouse, batch)
    )
    return (
        _get_overdue_alerts_table(warehouse)
        .read()
        .filter(~F.col("withdrawn"))
        .drop("withdrawn")
    )


def _get_overdue_alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("overdue_alerts", OVERDUE_ALERTS_SCHEMA, key=["id"])


def update_overdue_alerts(warehouse: Warehouse, events: DataFrame) -> None:
    """Re-evaluate alerts for the postings in a micro-batch and for those whose deadline has just passed.

    Both are selected with range filters, on id and on due time, so files with older deadlines are skipped.
    The watermark is committed with the alerts, so it advances only once they are written.
    """
    aggregations = {
        "url": F.max("url"),
        "due_at": F.max("due_at"),
        "resolved_at": F.min("resolved_at"),
    }
    deadline_updates = materialize_with_metrics(
        events.groupBy("id").agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.max("time").alias("time"),
        ),
        latest=F.max("time").cast("string"),
        **key_range_metrics("id"),
    )
    if not deadline_updates.count:
        return
    deadlines = warehouse.table("extraction_deadlines", DEADLINES_SCHEMA, key=["id"])
    alerts = _get_overdue_alerts_table(warehouse)
    deadlines.merge(deadline_updates.rows.drop("time"), aggregations)

    previous_watermark = datetime.fromisoformat(
        alerts.notes.get("clock", datetime.min.isoformat())
    )
    watermark = max(
        previous_watermark, datetime.fromisoformat(deadline_updates.metrics["latest"])
    )
    due_at = F.col("due_at")
    is_in_id_range = in_key_range("id", deadline_updates.metrics)
    alert_updates = (
        deadlines.read()
        .filter(
            (due_at < _to_timestamp_literal(watermark))
            & (is_in_id_range | (due_at >= _to_timestamp_literal(previous_watermark)))
        )
        .join(
            deadline_updates.only("id")
            .select("id", F.lit(True).alias("touched"))
            .join_side(),
            "id",
            "left",
        )
        .filter(
            F.col("touched") | (due_at >= _to_timestamp_literal(previous_watermark))
        )
        .withColumn("withdrawn", (F.col("resolved_at") <= due_at).eqNullSafe(True))
        .join(
            alerts.read()
            .filter(is_in_id_range)
            .select("id", F.lit(True).alias("raised")),
            "id",
            "left",
        )
        .filter(F.col("raised") | ~F.col("withdrawn"))
    )
    alerts.upsert(alert_updates.select(*alerts.columns), clock=watermark.isoformat())


def _to_timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
