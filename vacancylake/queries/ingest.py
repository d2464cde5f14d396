"""Queries that ingest and analyze job board API responses.

Where a query takes a ``limit``, new descriptions are truncated to that many characters. None stores the full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.jobs import ingest, repairs
from vacancylake.jobs.current_listings import current_listings, merge_listings
from vacancylake.operators.staging import collect_bounded, stage
from vacancylake.plans import listings
from vacancylake.queries import inputs
from vacancylake.queries.inputs import STORED_PREFIX_LENGTH
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.responses import extract_hits, deduplicate_responses
from vacancylake.sources.warehouse import Warehouse, get_parquet_path, read_table

_MAX_DAYS = 20_000


def ingest_postings(
    spark: SparkSession, data_dir: str, limit: int | None = STORED_PREFIX_LENGTH
) -> DataFrame:
    """Ingest responses from the landing zone and return the newly inserted postings."""
    return ingest.ingest_postings(
        LandingZone(spark, data_dir),
        _create_trial_warehouse(spark, data_dir),
        storage_limit=limit,
    ).rows


def add_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest manual or externally exported entries and return the newly inserted postings."""
    return ingest.add_entries(
        _create_trial_warehouse(spark, data_dir),
        get_parquet_path(data_dir, "manual_postings"),
    ).rows


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid search responses into one typed row per hit."""
    return ingest.store_search_hits(
        LandingZone(spark, data_dir), Warehouse.empty_trial(spark)
    ).rows


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls, failures, and existing, inserted and duplicate hits per day and keyword."""
    return listings.compute_load_metrics(
        _read_responses(spark, data_dir), inputs.postings(spark, data_dir)
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs returned by each search keyword, and the new jobs unique to that keyword."""
    return listings.keyword_yield(
        extract_hits(_read_responses(spark, data_dir)), inputs.postings(spark, data_dir)
    )


def repair_descriptions(
    spark: SparkSession, data_dir: str, limit: int | None = STORED_PREFIX_LENGTH
) -> DataFrame:
    """Backfill missing descriptions from later detail responses and return the updated postings."""
    warehouse = _create_trial_warehouse(spark, data_dir)
    result = repairs.repair_descriptions(
        LandingZone(spark, data_dir), warehouse, storage_limit=limit
    )
    return result.rows.select("id", "url", "description", "call_id")


def backfill_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace load dates with the job board's posting dates and return the updated postings."""
    result = repairs.backfill_posted_dates(
        LandingZone(spark, data_dir), _create_trial_warehouse(spark, data_dir)
    )
    return result.rows.select("id", "url", "old_date", "date_posted")


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hits in daily batches, replay the first batch, and return each listing's latest title and salary."""
    hits_df = stage(
        extract_hits(_read_responses(spark, data_dir)).withColumn(
            "day", F.to_date("fetched_at")
        ),
        "day",
    )
    days = sorted(
        row.day
        for row in collect_bounded(
            hits_df.select("day").distinct(), _MAX_DAYS, "days of searches"
        )
    )
    warehouse = Warehouse.empty_trial(spark)
    for day in [*days, *days[:1]]:
        merge_listings(warehouse, hits_df.filter(F.col("day") == day))
    return current_listings(warehouse)


def listing_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary changes between consecutive search hits for the same listing."""
    return listings.salary_changes(
        extract_hits(deduplicate_responses(_read_responses(spark, data_dir)))
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def _create_trial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.trial(spark, data_dir, ["raw_jobs"])
