"""Incrementally update salary bands from new extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.plans.marts import BAND_KEYS, band_means, band_totals
from vacancylake.plans.postings import enriched_jobs
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse

# Store exact sums and round only on read, so incremental results match a full rebuild.
BAND_STATE_SCHEMA = """
    seniority string, location string,
    min_total decimal(28,0), max_total decimal(28,0), midpoint_total decimal(28,0), job_count bigint,
    last_added bigint, last_increment int
"""


def _state_table(warehouse: Warehouse) -> Table:
    return warehouse.table("salary_band_totals", BAND_STATE_SCHEMA, key=BAND_KEYS)


def apply_increment(
    warehouse: Warehouse, increment_name: str, extractions: DataFrame
) -> bool:
    """Merge extractions into the band totals, or return False if ``increment_name`` was already applied."""
    table = _state_table(warehouse)
    applied = table.notes.get("applied", [])
    if increment_name in applied:
        return False
    totals = band_totals(enriched_jobs(warehouse.raw_jobs.read(), extractions))
    increment = totals.withColumns(
        {"last_added": F.col("job_count"), "last_increment": F.lit(len(applied) + 1)}
    )
    aggregations = {
        column: F.sum(column) for column in totals.columns if column not in BAND_KEYS
    }
    aggregations |= {
        "last_added": F.max_by("last_added", "last_increment"),
        "last_increment": F.max("last_increment"),
    }
    table.merge(increment, aggregations, applied=[*applied, increment_name])
    return True


def current_bands(warehouse: Warehouse) -> DataFrame:
    """Return the salary bands, with the number of jobs added by the latest increment as ``added_count``."""
    table = _state_table(warehouse)
    latest_increment = len(table.notes.get("applied", []))
    added_count = F.when(
        F.col("last_increment") == latest_increment, F.col("last_added")
    ).otherwise(0)
    return band_means(
        table.read().withColumn("added_count", added_count), "added_count"
    )
