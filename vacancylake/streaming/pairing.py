"""Publish sponsoring jobs as soon as both a posting and its extraction have arrived.

Either side may arrive first, with unbounded delay. A stream-stream join would have to keep both tables in
executor state indefinitely, with all rows of a hot key in one task. State is instead stored in two narrow
append-only staging tables, and each batch reads only the ID range it affects. An updated posting is
joined to its extractions again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.joins import (
    in_key_range,
    key_range_metrics,
    lookup,
    prefilter_for_join,
)
from vacancylake.operators.ranking import last_per_key
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.session import run_concurrently
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming.drain import process_available_batches
from vacancylake.streaming.feeding import FEED_POSTINGS_SCHEMA

STAGED_POSTINGS_SCHEMA = """
    raw_job_id bigint, url string, title string, company string, scraped_at timestamp_ntz,
    on_sponsor_register boolean, revision bigint, batch bigint
"""
STAGED_EXTRACTIONS_SCHEMA = """
    extraction_id bigint, raw_job_id bigint, seniority string, sponsors_visa boolean,
    processed_at timestamp_ntz, batch bigint
"""
PUBLISHED_JOBS_SCHEMA = """
    extraction_id bigint, url string, title string, company string, scraped_at timestamp_ntz,
    on_sponsor_register boolean, seniority string, sponsors_visa boolean, processed_at timestamp_ntz
"""


def stream_sponsor_jobs(
    landing: LandingZone, warehouse: Warehouse, checkpoint_dir: str
) -> DataFrame:
    """Join newly landed postings and extractions, and return every job published so far."""
    posting_cols = [
        "url",
        "title",
        "company",
        "scraped_at",
        "on_sponsor_register",
        "revision",
        "replaces",
    ]
    postings = landing.stream("raw_jobs", schema=FEED_POSTINGS_SCHEMA).select(
        F.col("id").alias("raw_job_id"), *posting_cols
    )
    extractions = landing.stream("processed_jobs").select(
        F.col("id").alias("extraction_id"),
        "raw_job_id",
        "seniority",
        "sponsors_visa",
        "processed_at",
    )
    arrivals = postings.unionByName(extractions, allowMissingColumns=True).filter(
        F.col("raw_job_id").isNotNull()
    )
    process_available_batches(
        arrivals, checkpoint_dir, partial(publish_pairs, warehouse)
    )
    return _get_published_table(warehouse).read()


def _get_published_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "published_sponsor_jobs", PUBLISHED_JOBS_SCHEMA, key=["extraction_id"]
    )


def publish_pairs(warehouse: Warehouse, arrivals: DataFrame, batch: int) -> None:
    """Stage a micro-batch, then publish the sponsoring jobs whose posting or extraction arrived in it.

    Each table records its last committed batch ID, so a replayed batch is not written twice.
    """
    postings = warehouse.table("arrived_postings", STAGED_POSTINGS_SCHEMA)
    extractions = warehouse.table("arrived_extractions", STAGED_EXTRACTIONS_SCHEMA)
    published = _get_published_table(warehouse)
    if _is_batch_committed(published, batch):
        return

    def stage_rows(table: Table, condition: Column) -> None:
        if not _is_batch_committed(table, batch):
            rows = arrivals.filter(condition).withColumn(
                "batch", F.lit(batch).cast("bigint")
            )
            table.append(rows.select(*table.columns), batch=batch)

    change_counts = arrivals.groupBy("raw_job_id").agg(
        F.count("replaces").alias("changes")
    )
    affected_keys, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize_with_metrics(
                change_counts,
                changes=F.sum("changes"),
                **key_range_metrics("raw_job_id"),
            ),
            lambda: stage_rows(postings, F.col("extraction_id").isNull()),
            lambda: stage_rows(extractions, F.col("extraction_id").isNotNull()),
        ],
    )

    def read_affected_rows(table: Table) -> DataFrame:
        return prefilter_for_join(
            table.read().filter(in_key_range("raw_job_id", affected_keys.metrics)),
            affected_keys,
            ["raw_job_id"],
        )

    latest_postings = last_per_key(
        read_affected_rows(postings), ["raw_job_id"], ["revision", "batch"]
    )
    latest_postings = latest_postings.withColumnRenamed("batch", "posted")
    pairs = lookup(
        read_affected_rows(extractions),
        latest_postings,
        ["raw_job_id"],
        ["extraction_id"],
    )
    pairs = pairs.filter(F.greatest("batch", "posted") == batch).select(
        *published.columns
    )
    is_sponsoring = (F.col("on_sponsor_register") | F.col("sponsors_visa")).eqNullSafe(
        True
    )
    if affected_keys.metrics["changes"]:
        pairs = materialize(pairs)
        published.remove(pairs.filter(~is_sponsoring))
        published.upsert(pairs.filter(is_sponsoring), batch=batch)
    else:
        published.append(pairs.filter(is_sponsoring), batch=batch)


def _is_batch_committed(table: Table, batch: int) -> bool:
    last_batch = table.notes.get("batch", -1)
    if last_batch > batch:
        raise ValueError(
            f"{table.root} is ahead of the stream's checkpoint; the two must be kept or dropped together"
        )
    return last_batch == batch
