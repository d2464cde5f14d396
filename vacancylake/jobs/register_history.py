"""Maintain an SCD Type 2 history of when each organisation was on the sponsor register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.plans.sponsors import listed_licences
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import Snapshot, list_snapshots, lookup_fetched_at
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse

HISTORY_SCHEMA = "organisation_key string, period_no int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def history_table(warehouse: Warehouse) -> Table:
    """Return the history table, with one row per organisation and period. Open periods have a null ``valid_to``."""
    return warehouse.table(
        "register_history", HISTORY_SCHEMA, key=["organisation_key", "period_no"]
    )


def update_register_history(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Merge pending snapshots in chronological order and return the full history.

    A late-arriving snapshot (older than one already applied) affects past periods, so it triggers
    a full rebuild from all snapshots in the landing zone.
    """
    table = history_table(warehouse)
    metadata = table.notes
    applied_ids = set(metadata.get("applied", []))
    snapshots = list_snapshots(landing.read("register_downloads"))
    pending = [
        snapshot for snapshot in snapshots if snapshot.download_id not in applied_ids
    ]
    if not pending:
        return table.read()

    records = landing.read("register_records")
    checkpoint = {
        "applied": sorted(applied_ids | {snapshot.download_id for snapshot in pending}),
        "reached": _snapshot_watermark(snapshots[-1]),
    }
    if _snapshot_watermark(pending[0]) > metadata.get("reached", []):
        table.upsert(
            compute_changed_periods(table.read(), records, pending), **checkpoint
        )
    elif applied_ids <= {snapshot.download_id for snapshot in snapshots}:
        table.replace(
            compute_changed_periods(table.read().limit(0), records, snapshots),
            **checkpoint,
        )
    else:
        raise ValueError(
            "a late snapshot needs a rebuild, but applied snapshots have left the landing folder"
        )
    return table.read()


def _snapshot_watermark(snapshot: Snapshot) -> list[str | int]:
    return [
        snapshot.fetched_at.isoformat(timespec="microseconds"),
        snapshot.download_id,
    ]


def compute_changed_periods(
    history: DataFrame, records: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the periods opened or closed by a sequence of consecutive new snapshots.

    Uses gaps-and-islands to merge any number of snapshots in one pass: an open period counts as an
    appearance in snapshot 0, and each run of consecutive appearances forms a period. Appearances
    are deduplicated to one row per organisation and snapshot.
    """
    key = "organisation_key"
    snapshot_no = F.col("snapshot_no")
    first = F.col("first")
    last = F.col("last")
    open_since = F.col("open_since")
    is_open = F.col("valid_to").isNull()
    history_summary = history.groupBy(key).agg(
        F.count("valid_to").alias("closed_periods"),
        F.max(F.when(is_open, F.col("valid_from"))).alias("open_since"),
    )
    appearances = (
        listed_licences(records, snapshots)
        .select(key, snapshot_no)
        .unionByName(history.filter(is_open).select(key, F.lit(0).alias("snapshot_no")))
        .distinct()
    )
    return (
        appearances.withColumn(
            "run",
            snapshot_no
            - F.row_number().over(Window.partitionBy(key).orderBy(snapshot_no)),
        )
        .groupBy(key, "run")
        .agg(F.min(snapshot_no).alias("first"), F.max(snapshot_no).alias("last"))
        .withColumn(
            "run_no", F.row_number().over(Window.partitionBy(key).orderBy(first))
        )
        .filter((first > 0) | (last < len(snapshots)))
        .join(history_summary, key, "left")
        .select(
            key,
            (F.zeroifnull("closed_periods") + F.col("run_no"))
            .cast("int")
            .alias("period_no"),
            F.when(first == 0, open_since)
            .otherwise(lookup_fetched_at(first, snapshots))
            .alias("valid_from"),
            lookup_fetched_at(last + 1, snapshots).alias("valid_to"),
        )
    )
