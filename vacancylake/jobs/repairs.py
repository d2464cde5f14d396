"""Backfill stored postings from later job board responses, rewriting only the affected files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import exceeds_length, truncate
from vacancylake.jobs.outcome import JobResult
from vacancylake.operators.joins import prefilter_for_join
from vacancylake.operators.staging import MeasuredFrame, materialize_with_metrics
from vacancylake.plans.listings import (
    get_earliest_board_dates,
    get_earliest_descriptions,
)
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.responses import (
    POSTING_URL_PREFIX,
    extract_hits,
    build_posting_url,
)
from vacancylake.sources.warehouse import Warehouse


def repair_descriptions(
    landing: LandingZone,
    warehouse: Warehouse,
    url_prefix: str = POSTING_URL_PREFIX,
    storage_limit: int | None = None,
) -> JobResult:
    """Backfill missing descriptions from later detail calls, which adds those postings to the backlog.

    Returns the repaired postings with the source ``call_id`` of each description.
    """
    postings = warehouse.raw_jobs.read()
    incomplete = materialize_with_metrics(
        postings.filter(
            F.col("description").isNull() | (F.col("description") == "")
        ).select("id", "url")
    )
    responses = landing.read("detail_responses").withColumn(
        "url", build_posting_url("job_ref", url_prefix)
    )
    descriptions = get_earliest_descriptions(
        prefilter_for_join(responses, incomplete, ["url"]), url_prefix
    )
    untruncated = materialize_with_metrics(
        incomplete.rows.join(descriptions, "url").select(
            "id", F.col("offer").alias("description"), "call_id"
        ),
        shortened=F.count_if(exceeds_length("description", storage_limit)),
    )
    updates = untruncated.select(
        "id",
        truncate(F.col("description"), storage_limit).alias("description"),
        "call_id",
    )
    return _apply_column_updates(
        "repair_descriptions", warehouse, postings, updates, "description"
    )


def backfill_posted_dates(
    landing: LandingZone, warehouse: Warehouse, url_prefix: str = POSTING_URL_PREFIX
) -> JobResult:
    """Replace load dates with the job board's dates and return the updated postings with their ``old_date``."""
    postings = warehouse.raw_jobs.read()
    updates = (
        postings.join(
            get_earliest_board_dates(
                extract_hits(landing.read("search_responses")), url_prefix
            ),
            "url",
        )
        .filter(~F.col("date_posted").eqNullSafe(F.col("board_date")))
        .select(
            "id",
            F.col("board_date").alias("date_posted"),
            F.col("date_posted").alias("old_date"),
        )
    )
    return _apply_column_updates(
        "backfill_posted_dates",
        warehouse,
        postings,
        materialize_with_metrics(updates),
        "date_posted",
    )


def _apply_column_updates(
    job: str,
    warehouse: Warehouse,
    postings: DataFrame,
    updates: MeasuredFrame,
    column: str,
) -> JobResult:
    """Upsert new values for ``column`` and return the written rows joined to the other columns of ``updates``."""
    affected = prefilter_for_join(postings.drop(column), updates, ["id"])
    corrected = affected.join(updates.only("id", column).join_side(), "id")
    written = warehouse.raw_jobs.upsert(corrected)
    enriched = written.rows.join(
        updates.only(*updates.rows.drop(column).columns).join_side(), "id"
    )
    truncated_count = updates.metrics.get("shortened", 0)
    return JobResult(
        job, enriched, updates.count, written.count, shortened=truncated_count
    ).reported()
