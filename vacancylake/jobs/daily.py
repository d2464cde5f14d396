"""Daily pipeline: ingest, extract, match sponsors and rebuild the analytics tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from vacancylake.jobs.extract import Extractor, ModelExtractor, extract_backlog
from vacancylake.jobs.ingest import ingest_postings
from vacancylake.jobs.models import build_daily_models
from vacancylake.jobs.outcome import JobResult
from vacancylake.jobs.setup import init_warehouse
from vacancylake.jobs.sponsors import sync_sponsor_flags
from vacancylake.session import create_literal_df
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.language_model import RecordedModelClient
from vacancylake.sources.responses import POSTING_URL_PREFIX
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse

RUN_METRICS_SCHEMA = """
    started_at timestamp_ntz, stage string, job string, completed boolean,
    found bigint, written bigint, failed bigint, shortened bigint, warning string
"""


def run_metrics_table(warehouse: Warehouse) -> Table:
    """Return the run metrics table: one row per job per run, plus one for the failed stage, if any."""
    return warehouse.table("run_tallies", RUN_METRICS_SCHEMA)


def daily_run(
    landing: LandingZone,
    warehouse: Warehouse,
    extractor: Extractor | None = None,
    responses: DataFrame | None = None,
    url_prefix: str = POSTING_URL_PREFIX,
    storage_limit: int | None = None,
    update_models: Callable[[Warehouse], list[JobResult]] = build_daily_models,
) -> list[JobResult]:
    """Run the four stages in order. A stage failure aborts the run and propagates the exception.

    Each stage derives its pending work from stored state, so recovering from any failure only takes
    a rerun. By default, ``extractor`` uses the model replies in the landing zone, and
    ``responses`` is the landed search responses that have not been loaded yet.
    """
    extractor = extractor or ModelExtractor(
        RecordedModelClient(landing.read("model_replies"))
    )
    stages = {
        "ingest": lambda: [
            ingest_postings(landing, warehouse, responses, url_prefix, storage_limit)
        ],
        "extract": lambda: [extract_backlog(warehouse, extractor)],
        "sponsors": lambda: sync_sponsor_flags(landing, warehouse),
        "models": lambda: update_models(warehouse),
    }
    init_warehouse(warehouse)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    results_by_stage: dict[str, list[JobResult]] = {}
    try:
        for stage, run_stage in stages.items():
            results_by_stage[stage] = run_stage()
    finally:
        failed_stage = next(
            (stage for stage in stages if stage not in results_by_stage), None
        )
        _write_run_metrics(warehouse, started_at, results_by_stage, failed_stage)
    return [result for results in results_by_stage.values() for result in results]


def _write_run_metrics(
    warehouse: Warehouse,
    started_at: datetime,
    results_by_stage: dict[str, list[JobResult]],
    failed_stage: str | None,
) -> None:
    rows = [
        (
            started_at,
            stage,
            result.job,
            True,
            result.found,
            result.written,
            result.failed,
            result.shortened,
            result.warning,
        )
        for stage, results in results_by_stage.items()
        for result in results
    ]
    if failed_stage:
        rows.append(
            (started_at, failed_stage, None, False, None, None, None, None, None)
        )
    run_metrics_table(warehouse).append(
        create_literal_df(warehouse.spark, rows, RUN_METRICS_SCHEMA).coalesce(1)
    )
