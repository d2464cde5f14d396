"""Run the streams on a warehouse's change feed, covering both inserts and updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.session import run_concurrently
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming import alerts, counts, pairing
from vacancylake.streaming.feeding import ChangeFeed

STREAMS = {
    "job_volume": counts.stream_job_volume,
    "skill_windows": counts.stream_skill_windows,
    "sponsor_jobs": pairing.stream_sponsor_jobs,
    "overdue_extractions": alerts.stream_overdue_extractions,
}


def watch_warehouse(
    warehouse: Warehouse,
    state_dir: str,
    names: Sequence[str] = tuple(STREAMS),
    requests: DataFrame | None = None,
    batch_bytes: int | None = None,
) -> dict[str, DataFrame]:
    """Run the streams on rows inserted or updated since the last call, and return their stored outputs by name.

    ``state_dir`` holds the change feed and checkpoints. Passing saved ``requests`` adds a ``search_alerts`` output.
    """
    feed = ChangeFeed(warehouse.spark, f"{state_dir}/feed", batch_bytes)
    feed.catch_up(warehouse)
    tasks = [
        partial(STREAMS[name], feed, warehouse, f"{state_dir}/{name}") for name in names
    ]
    outputs = dict(zip(names, run_concurrently(warehouse.spark, tasks)))
    if requests is not None:
        alerts.stream_search_alerts(
            feed, warehouse, f"{state_dir}/search_alerts", requests
        )
        outputs["search_alerts"] = alerts.stream_change_alerts(
            feed, warehouse, f"{state_dir}/change_alerts", requests
        )
    return outputs


def summarize_outputs_by_day(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the live job volume per load date, with ``published_jobs`` and ``overdue_jobs`` counts."""
    published = outputs["sponsor_jobs"].groupBy(F.to_date("scraped_at").alias("date"))
    loaded_at = F.col("due_at") - F.lit(alerts.EXTRACTION_SLA)
    overdue = outputs["overdue_extractions"].groupBy(F.to_date(loaded_at).alias("date"))
    return (
        outputs["job_volume"]
        .join(published.agg(F.count("*").alias("published_jobs")), "date", "left")
        .join(overdue.agg(F.count("*").alias("overdue_jobs")), "date", "left")
        .fillna(0)
    )
