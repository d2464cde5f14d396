"""Track each listing's latest title and salary, which first-write-wins ingestion does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.sources.responses import HIT_ORDER
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse

_LISTING_COLUMNS = ("title", "company", "salary_min", "salary_max")

# Each listing stores the ordering columns of its latest hit and the dates it was seen on.
# This makes merges idempotent and safe for out-of-order data.
LISTING_STATE_SCHEMA = """
    job_id bigint,
    last_hit struct<fetched_at timestamp_ntz, response_id bigint, hit_position int,
                    title string, company string, salary_min double, salary_max double>,
    first_seen timestamp_ntz,
    days array<date>
"""


def _state_table(warehouse: Warehouse) -> Table:
    return warehouse.table("current_listings", LISTING_STATE_SCHEMA, key=["job_id"])


def merge_listings(warehouse: Warehouse, hits: DataFrame) -> None:
    """Upsert listings from a batch of search hits, keyed by ``job_id``."""
    updates = (
        hits.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.max(F.struct(*HIT_ORDER, *_LISTING_COLUMNS)).alias("last_hit"),
            F.min("fetched_at").alias("first_seen"),
            F.collect_set(F.to_date("fetched_at")).alias("days"),
        )
    )
    # Each listing has at most two rows (existing and incoming), so min and max cover both.
    all_days = F.array_union(F.min("days"), F.max("days"))
    _state_table(warehouse).merge(
        updates,
        {
            "last_hit": F.max("last_hit"),
            "first_seen": F.min("first_seen"),
            "days": all_days,
        },
    )


def current_listings(warehouse: Warehouse) -> DataFrame:
    """Return each listing's latest state, when it was first and last seen, and the number of days seen."""
    state = _state_table(warehouse).read()
    return state.select(
        "job_id",
        *(f"last_hit.{name}" for name in _LISTING_COLUMNS),
        "first_seen",
        F.col("last_hit.fetched_at").alias("last_seen"),
        F.array_size("days").alias("days_seen"),
    )
