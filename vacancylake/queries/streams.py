"""Backfill the streaming jobs from stored tables.

Each table is replayed, complete and unmodified, in several batches. After each batch lands, the job
resumes from its checkpoint, processes the new files and stops.

Where a query takes ``limit``, new descriptions are truncated to that many characters. None disables truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from vacancylake.jobs.repairs import repair_descriptions
from vacancylake.jobs.sponsors import flag_sponsors
from vacancylake.queries.inputs import STORED_PREFIX_LENGTH
from vacancylake.session import run_concurrently, make_temp_path
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.warehouse import Warehouse, read_table
from vacancylake.streaming import alerts, counts, loading, pairing
from vacancylake.streaming.feeding import split_into_batches
from vacancylake.streaming.watching import summarize_outputs_by_day, watch_warehouse

Result = TypeVar("Result")

NUM_BATCHES = 3

# Event-time column for each table.
_EVENT_TIME_COLUMNS = {
    "search_responses": "fetched_at",
    "raw_jobs": "scraped_at",
    "processed_jobs": "processed_at",
}


def stream_ingest_postings(
    spark: SparkSession, data_dir: str, limit: int | None = STORED_PREFIX_LENGTH
) -> DataFrame:
    """Ingest a stream of search responses and return the newly inserted postings."""
    warehouse = Warehouse.trial(spark, data_dir, ["raw_jobs"])
    existing_postings = warehouse.raw_jobs.read()
    _backfill(
        partial(loading.stream_ingest_postings, storage_limit=limit),
        warehouse,
        data_dir,
        "search_responses",
    )
    new_postings = warehouse.raw_jobs.read().join(
        existing_postings.select("id"), "id", "left_anti"
    )
    return new_postings.select(
        "url", "title", "company", "location", "description", "scraped_at"
    )


def stream_daily_run(
    spark: SparkSession, data_dir: str, limit: int | None = STORED_PREFIX_LENGTH
) -> DataFrame:
    """Stream search responses through the full daily pipeline and return skill demand."""
    warehouse = Warehouse.trial(spark, data_dir)
    _backfill(
        partial(loading.stream_daily_run, storage_limit=limit),
        warehouse,
        data_dir,
        "search_responses",
    )
    return warehouse.analytics("skill_demand").read()


def stream_job_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day from a stream."""
    return _backfill(
        counts.stream_job_volume, Warehouse.empty_trial(spark), data_dir, "raw_jobs"
    )


def stream_skill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skill mentions from a stream in sliding four-week windows."""
    return _backfill(
        counts.stream_skill_windows,
        Warehouse.empty_trial(spark),
        data_dir,
        "processed_jobs",
    )


def stream_sponsor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the posting and extraction streams and return the published sponsor jobs."""
    warehouse = Warehouse.empty_trial(spark)
    return _backfill(
        pairing.stream_sponsor_jobs, warehouse, data_dir, "raw_jobs", "processed_jobs"
    )


def stream_overdue_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that had no extraction within 24 hours of loading."""
    warehouse = Warehouse.empty_trial(spark)
    return _backfill(
        alerts.stream_overdue_extractions,
        warehouse,
        data_dir,
        "raw_jobs",
        "processed_jobs",
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and matching new posting."""
    job = partial(
        alerts.stream_search_alerts,
        requests=read_table(spark, data_dir, "search_requests"),
    )
    return _backfill(
        job, Warehouse.trial(spark, data_dir, ["raw_jobs"]), data_dir, "processed_jobs"
    )


def stream_warehouse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stream output counts after repairing and flagging already processed postings."""
    warehouse = Warehouse.trial(spark, data_dir, ["sponsor_register"])
    streams = ["job_volume", "sponsor_jobs", "overdue_extractions"]
    run_streams = partial(
        watch_warehouse, warehouse, make_temp_path(spark, "watch"), streams
    )
    for batch in _build_batches(spark, data_dir, ["raw_jobs", "processed_jobs"]):
        run_concurrently(
            spark,
            [
                partial(warehouse.base_table(name).append, df)
                for name, df in batch.items()
            ],
        )
        run_streams()
    repair_descriptions(LandingZone(spark, data_dir), warehouse)
    flag_sponsors(warehouse)
    return summarize_outputs_by_day(run_streams())


def _build_batches(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[dict[str, DataFrame]]:
    table_batches = (
        split_into_batches(
            read_table(spark, data_dir, name), _EVENT_TIME_COLUMNS[name], NUM_BATCHES
        )
        for name in names
    )
    return [dict(zip(names, batch_dfs)) for batch_dfs in zip(*table_batches)]


def _backfill(
    job: Callable[[LandingZone, Warehouse, str], Result],
    warehouse: Warehouse,
    data_dir: str,
    *streamed_tables: str,
) -> Result:
    """Run the job once per batch and return its last result. Non-streamed tables are read from ``data_dir``."""
    spark = warehouse.spark
    stream_dir = make_temp_path(spark, "stream")
    landing = LandingZone(
        spark, data_dir, **{name: f"{stream_dir}/{name}" for name in streamed_tables}
    )
    for batch in _build_batches(spark, data_dir, streamed_tables):
        run_concurrently(
            spark, [partial(landing.add, name, df) for name, df in batch.items()]
        )
        result = job(landing, warehouse, f"{stream_dir}/checkpoint")
    return result
