"""Ingest job board responses into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vacancylake.functions.text import exceeds_length, truncate
from vacancylake.jobs.outcome import JobResult
from vacancylake.jobs.setup import add_missing_columns
from vacancylake.operators.joins import filter_new_rows, anti_join
from vacancylake.operators.ranking import first_per_key, with_new_ids
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.plans.listings import get_first_hits, build_new_postings
from vacancylake.schemas import MANUAL_POSTINGS
from vacancylake.session import create_literal_df, run_concurrently
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.responses import (
    POSTING_URL_PREFIX,
    deduplicate_responses,
    to_typed_hits,
    explode_responses,
)
from vacancylake.sources.table import Table
from vacancylake.sources.warehouse import Warehouse

_FILES_SCHEMA = "path string"


def ingest_postings(
    landing: LandingZone,
    warehouse: Warehouse,
    responses: DataFrame | None = None,
    url_prefix: str = POSTING_URL_PREFIX,
    storage_limit: int | None = None,
) -> JobResult:
    """Append a posting for each URL that is not already stored (first write wins).

    Loads ``responses`` if given, otherwise the search response files not loaded yet. The result counts
    hits found, postings written, failed or unparseable responses skipped, and descriptions
    truncated to ``storage_limit`` characters. Without a limit, descriptions are stored in full.
    """
    loaded_files = warehouse.table("loaded_files", _FILES_SCHEMA)
    unloaded_paths = []
    if responses is None:
        unloaded_paths = _find_unloaded_paths(
            loaded_files, landing.files("search_responses")
        )
        responses = landing.read_files("search_responses", unloaded_paths)

    add_missing_columns(warehouse, "raw_jobs")
    existing = warehouse.raw_jobs.read()
    observation = Observation()
    first_hits = get_first_hits(responses, url_prefix)
    postings = (
        build_new_postings(first_hits, landing.read("detail_responses"), existing)
        .observe(
            observation,
            F.count_if(exceeds_length("description", storage_limit)).alias("shortened"),
        )
        .withColumn("description", truncate(F.col("description"), storage_limit))
    )
    write_result = warehouse.raw_jobs.append(with_new_ids(postings, existing))
    if unloaded_paths:
        loaded_files.append(
            create_literal_df(
                warehouse.spark, zip(unloaded_paths), _FILES_SCHEMA
            ).coalesce(1)
        )
    hit_count = first_hits.metrics["hits"]
    failed_count = first_hits.metrics["failed"]
    return JobResult(
        "ingest",
        write_result.rows,
        hit_count,
        write_result.count,
        failed_count,
        observation.get["shortened"],
    ).reported()


def _find_unloaded_paths(loaded_files: Table, paths: list[str]) -> list[str]:
    if not loaded_files.exists():
        return paths
    unloaded = anti_join(
        create_literal_df(loaded_files.spark, zip(paths), _FILES_SCHEMA),
        loaded_files.read(),
        ["path"],
    )
    return [row.path for row in unloaded.collect()]


def add_postings(warehouse: Warehouse, postings: DataFrame) -> JobResult:
    """Append postings from sources other than the job board, such as exports or manual entries.

    ``postings`` requires ``url`` and may include any other ``raw_jobs`` column. Missing columns default to null, except
    ``scraped_at`` (now) and ``on_sponsor_register`` (false). As in ingestion, existing URLs are skipped and the earliest
    row per new URL is kept. Input ids only break ties and are then reassigned. Rows with a null URL are not deduplicated.
    """
    add_missing_columns(warehouse, "raw_jobs")
    existing = warehouse.raw_jobs.read()
    defaults = {"scraped_at": F.localtimestamp(), "on_sponsor_register": F.lit(False)}
    aligned = existing.limit(0).unionByName(postings, allowMissingColumns=True)
    incoming = materialize_with_metrics(
        aligned.withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
    )

    has_url = F.col("url").isNotNull()
    tiebreakers = [
        name for name in aligned.columns if name not in ("url", "scraped_at")
    ]
    deduplicated = materialize_with_metrics(
        first_per_key(
            incoming.rows.filter(has_url), ["url"], ["scraped_at", *tiebreakers]
        )
    )
    new_postings = filter_new_rows(deduplicated, existing, ["url"]).unionByName(
        incoming.rows.filter(~has_url)
    )
    write_result = warehouse.raw_jobs.append(with_new_ids(new_postings, existing))
    return JobResult(
        "add_postings", write_result.rows, incoming.count, write_result.count
    ).reported()


def add_entries(warehouse: Warehouse, path: str) -> JobResult:
    """Read Parquet entries from ``path`` with the ``manual_postings`` schema and append them via ``add_postings``."""
    entries = warehouse.spark.read.schema(MANUAL_POSTINGS).parquet(path)
    return add_postings(
        warehouse,
        entries.withColumnsRenamed({"entry_id": "id", "entered_at": "scraped_at"}),
    )


def store_search_hits(landing: LandingZone, warehouse: Warehouse) -> JobResult:
    """Rebuild ``search_hits`` with one typed row per hit, and write invalid responses to ``response_quarantine``."""
    exploded = materialize(
        explode_responses(deduplicate_responses(landing.read("search_responses")))
    )
    invalid_responses = exploded.filter(F.col("reason").isNotNull()).drop(
        "hit_count", "hit_position", "hit"
    )
    hits_result, quarantine_result = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table("search_hits").replace(to_typed_hits(exploded)),
            lambda: warehouse.table("response_quarantine").replace(invalid_responses),
        ],
    )
    return JobResult(
        "search_hits",
        hits_result.rows,
        hits_result.count,
        hits_result.count,
        quarantine_result.count,
    ).reported()
