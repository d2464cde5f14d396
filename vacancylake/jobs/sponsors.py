"""Refresh the sponsor register and flag postings from registered employers."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from vacancylake.jobs.outcome import JobResult
from vacancylake.jobs.setup import add_missing_columns
from vacancylake.operators.joins import fetch_by_id
from vacancylake.plans.sponsors import get_newly_matched_postings
from vacancylake.session import run_concurrently
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import (
    COLUMN_HEADERS,
    lookup_fetched_at,
    get_latest_download,
    read_entries,
)
from vacancylake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_register(landing: LandingZone, warehouse: Warehouse) -> JobResult:
    """Overwrite the register with the latest successful download and return the full register.

    The table is unchanged if no download succeeded or that download is already loaded. The result counts the
    records downloaded, written and skipped for a missing name, and includes a warning if the latest attempt failed.
    """
    table = warehouse.sponsor_register
    table.create()
    snapshot, warning = get_latest_download(landing.read("register_downloads"))
    if snapshot is None or table.notes.get("download_id") == snapshot.download_id:
        return JobResult(
            "register",
            table.read(),
            0,
            0,
            failed=int(snapshot is None),
            warning=warning,
        ).reported()

    records = landing.read("register_records").filter(
        F.col("download_id") == snapshot.download_id
    )
    entries = read_entries(records, [snapshot]).select(
        (F.monotonically_increasing_id() + 1).alias("id"),
        *COLUMN_HEADERS,
        lookup_fetched_at(F.col("snapshot_no"), [snapshot]).alias("updated_at"),
    )
    source_count, written = run_concurrently(
        warehouse.spark,
        [
            records.count,
            lambda: table.replace(entries, download_id=snapshot.download_id),
        ],
    )
    return JobResult(
        "register",
        written.rows,
        source_count,
        written.count,
        source_count - written.count,
        warning=warning,
    ).reported()


def flag_sponsors(warehouse: Warehouse) -> JobResult:
    """Flag postings whose employer is on the stored register and return the updated rows.

    Flags are never cleared. Names are matched before the full rows are fetched. While the register is unchanged,
    matching is incremental and only processes postings written since the last run.
    """
    add_missing_columns(warehouse, "raw_jobs")
    table = warehouse.raw_jobs
    register = warehouse.sponsor_register
    checkpoint = warehouse.progress("flags")
    processed_versions = checkpoint.notes
    register_version = register.version
    since_version = (
        processed_versions["postings"]
        if processed_versions.get("register") == register_version
        else 0
    )
    postings = table.written_since(since_version)
    matched = fetch_by_id(
        postings, get_newly_matched_postings(postings, register.read())
    )
    written = table.upsert(matched.withColumn("on_sponsor_register", F.lit(True)))
    checkpoint.note(register=register_version, postings=table.version)

    flag = F.col("on_sponsor_register")
    matched_count, unmatched_count = (
        table.written_since(since_version)
        .agg(F.count_if(flag), F.count_if(~flag))
        .first()
    )
    log.info(
        "of the postings looked at, %d are on the register and %d are not",
        matched_count,
        unmatched_count,
    )
    return JobResult("flags", written.rows, written.count, written.count).reported()


def sync_sponsor_flags(landing: LandingZone, warehouse: Warehouse) -> list[JobResult]:
    """Refresh the register, then match postings against it. Matching runs even if the download failed."""
    return [refresh_register(landing, warehouse), flag_sponsors(warehouse)]
