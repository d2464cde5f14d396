"""Streaming aggregations, kept in Spark's state store and upserted into a table whenever they change.

There is no watermark, so late rows are always counted. State size grows with the number of distinct dates
and skill spellings, not with row count. Each upsert writes totals, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.sources.landing import LandingZone
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming.drain import process_available_batches
from vacancylake.streaming.feeding import FEED_POSTINGS_SCHEMA

DAILY_VOLUME_SCHEMA = (
    "date date, jobs_posted bigint, sponsoring_jobs bigint, non_sponsoring_jobs bigint"
)
SKILL_WINDOWS_SCHEMA = (
    "window_start date, skill string, mentions bigint, visa_mentions bigint"
)

# Rows are partially aggregated by date before the shuffle, so a few state partitions suffice for any input size.
_DAY_PARTITIONS = 16

# Spark aligns windows to 1970-01-01, a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def stream_job_volume(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    state_partitions: int | None = _DAY_PARTITIONS,
) -> DataFrame:
    """Aggregate newly landed postings by date and return the running totals.

    An updated posting adds its new version to the counts and retracts the previous one.
    """
    addition = F.struct("scraped_at", "on_sponsor_register", F.lit(1).alias("sign"))
    retraction = F.col("replaces").withField("sign", F.lit(-1))
    on_register = F.col("on_sponsor_register")
    sign = F.col("sign")
    volume = (
        landing.stream("raw_jobs", state_partitions, FEED_POSTINGS_SCHEMA)
        .select(F.inline(F.array_compact(F.array(addition, retraction))))
        .groupBy(F.to_date("scraped_at").alias("date"))
        .agg(
            F.sum(sign).alias("jobs_posted"),
            F.sum(F.when(on_register, sign).otherwise(0)).alias("sponsoring_jobs"),
            F.sum(F.when(~on_register, sign).otherwise(0)).alias("non_sponsoring_jobs"),
        )
    )
    table = warehouse.table("live_job_volume", DAILY_VOLUME_SCHEMA, key=["date"])
    return _stream_counts_to_table(table, volume, checkpoint_dir).filter(
        F.col("jobs_posted") > 0
    )


def aggregate_skill_windows(extractions: DataFrame, weeks: int = 4) -> DataFrame:
    """Count mentions of each skill in sliding windows of ``weeks`` weeks, starting every Monday."""
    window = F.window(
        "processed_at", f"{7 * weeks} days", "7 days", _MONDAY_WINDOW_OFFSET
    )
    return (
        extractions.select(
            "processed_at", "sponsors_visa", F.explode("skills").alias("skill")
        )
        .filter(F.col("skill").isNotNull())
        .groupBy(window, "skill")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("sponsors_visa").alias("visa_mentions"),
        )
        .select(
            F.to_date("window.start").alias("window_start"),
            "skill",
            "mentions",
            "visa_mentions",
        )
    )


def stream_skill_windows(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate newly landed extractions into skill windows and return the running totals.

    Uses one state store per shuffle partition, unless ``state_partitions`` is lower.
    """
    table = warehouse.table(
        "skill_windows", SKILL_WINDOWS_SCHEMA, key=["window_start", "skill"]
    )
    return _stream_counts_to_table(
        table,
        aggregate_skill_windows(landing.stream("processed_jobs", state_partitions)),
        checkpoint_dir,
    )


def _stream_counts_to_table(
    table: Table, counts: DataFrame, checkpoint_dir: str
) -> DataFrame:
    process_available_batches(
        counts, checkpoint_dir, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table.read()
