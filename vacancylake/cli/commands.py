"""Subcommand handlers. Each handler's docstring is its help text, and it may return an exit status."""

from __future__ import annotations

import argparse
import os
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vacancylake.cli.options import BOARD_KEY_ENV_VAR, MODEL_KEY_ENV_VAR
from vacancylake.jobs import (
    cleanup,
    daily,
    extract,
    harvest,
    ingest,
    models,
    repairs,
    setup,
    sponsors,
)
from vacancylake.jobs.current_listings import merge_listings
from vacancylake.jobs.register_history import update_register_history
from vacancylake.plans import quality, search
from vacancylake.plans.vocabulary import Vocabulary
from vacancylake.queries import catalog, inputs
from vacancylake.schemas import RAW_JOBS, SEARCH_REQUESTS
from vacancylake.sources import board, language_model
from vacancylake.sources.http import HttpClient
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register_files import check_register_files
from vacancylake.sources.responses import extract_hits
from vacancylake.sources.warehouse import BASE_TABLES, Warehouse
from vacancylake.streaming import loading
from vacancylake.streaming.watching import watch_warehouse


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing base tables."""
    setup.init_warehouse(Warehouse(spark, args.warehouse), args.load_from)


def harvest_board(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the job board, fetch details for new jobs and write the responses to the landing zone."""
    http_client = HttpClient(
        board.build_basic_auth_header(_key(BOARD_KEY_ENV_VAR)), args.concurrency
    )
    searches = harvest.build_searches(spark, args.keywords, args.locations)
    board_client = board.HttpJobBoardClient(
        args.api_url, http_client, args.hits, args.all_pages
    )
    harvest.harvest_board(
        board_client, searches, *_open_storage(spark, args), args.url_prefix
    )


def fetch_register(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy the sponsor register CSV from a URL or path to the landing zone; exit with status 1 on failure."""
    landing = LandingZone(spark, args.landing)
    if args.source.startswith(("http://", "https://")):
        return 0 if harvest.download_register(landing, args.source, HttpClient()) else 1
    harvest.land_register_file(
        landing, args.source, datetime.now(UTC).replace(tzinfo=None)
    )
    return 0


def check_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarize each downloaded register file, including what a load would skip and which file is current."""
    _write_or_show(
        check_register_files(LandingZone(spark, args.landing)), args.show, args.output
    )


def ingest_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest postings from the responses in the landing zone."""
    if args.checkpoint:
        loading.stream_ingest_postings(
            *_open_storage(spark, args), args.checkpoint, **_get_ingest_settings(args)
        )
    else:
        ingest.ingest_postings(
            *_open_storage(spark, args), **_get_ingest_settings(args)
        )


def add_postings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append manually entered or exported postings from a .parquet table of entries or from JSON Lines."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.source.rstrip("/").endswith(".parquet"):
        ingest.add_entries(warehouse, args.source)
    else:
        ingest.add_postings(
            warehouse, spark.read.schema(RAW_JOBS).json(args.source, mode="FAILFAST")
        )


def extract_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract fields from all pending postings."""
    landing, warehouse = _open_storage(spark, args)
    extract.extract_backlog(warehouse, _build_extractor(landing, args))


def sync_sponsors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the sponsor register and flag postings from registered employers."""
    sponsors.sync_sponsor_flags(*_open_storage(spark, args))


def build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the selected models. By default, rebuild the daily analytics tables and show their row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.only:
        models.Analytics(warehouse).build(*args.only)
    else:
        models.build_daily_models(warehouse)
        models.verify_daily_models(warehouse).show()


def daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, extract, match sponsors and rebuild the analytics tables."""
    landing, warehouse = _open_storage(spark, args)
    extractor = _build_extractor(landing, args)
    if args.checkpoint:
        loading.stream_daily_run(
            landing, warehouse, args.checkpoint, extractor, **_get_ingest_settings(args)
        )
    else:
        daily.daily_run(landing, warehouse, extractor, **_get_ingest_settings(args))


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill missing descriptions and correct posting dates from later responses."""
    repairs.repair_descriptions(
        *_open_storage(spark, args), **_get_ingest_settings(args)
    )
    repairs.backfill_posted_dates(*_open_storage(spark, args), args.url_prefix)


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the latest extraction per posting, archive the rest and rebuild the analytics tables."""
    cleanup.clean_extractions(Warehouse(spark, args.warehouse))


def update_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the register history and each listing's latest state from the landing zone."""
    landing, warehouse = _open_storage(spark, args)
    update_register_history(landing, warehouse)
    merge_listings(warehouse, extract_hits(landing.read("search_responses")))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the live counts and alerts from rows inserted or updated since the last run."""
    requests_df = (
        spark.read.schema(SEARCH_REQUESTS).parquet(args.saved_searches)
        if args.saved_searches
        else None
    )
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show_all(
        watch_warehouse(
            warehouse, args.state, requests=requests_df, batch_bytes=args.batch_bytes
        ),
        args,
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the base tables into evenly sized files and list their unused folders."""
    for name in BASE_TABLES:
        table = Warehouse(spark, args.warehouse).base_table(name)
        table.compact()
        print(*table.unused_folders(), sep="\n")


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all data quality checks; exit with status 1 if any fail."""
    results = quality.check_all(inputs.read_base_tables(spark, args.data))
    return 0 if all(result.passed for result in results) else 1


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show summary metrics and dashboard panels from the stored analytics tables."""
    _write_or_show_all(models.dashboard_panels(Warehouse(spark, args.warehouse)), args)


def find_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search jobs by term, sponsorship and facets; show the count and matches, newest first, with apply labels."""
    criteria = search.JobSearch(
        args.term,
        args.sponsorship,
        args.seniority,
        args.work_mode,
        args.contract_type,
        args.literal,
    )
    page_df, match_count = search.search_page(inputs.jobs(spark, args.data), criteria)
    print(f"{match_count} jobs found")
    _write_or_show(page_df, args.show, args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(
        catalog.all_queries()[args.name](spark, args.data), args.show, args.output
    )


def _open_storage(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[LandingZone, Warehouse]:
    return LandingZone(
        spark, args.landing, getattr(args, "batch_bytes", None)
    ), Warehouse(spark, args.warehouse)


def _get_ingest_settings(args: argparse.Namespace) -> dict[str, Any]:
    return {"url_prefix": args.url_prefix, "storage_limit": args.storage_limit}


def _key(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"set {env_var} to the service's API key")
    return os.environ[env_var]


def _build_extractor(
    landing: LandingZone, args: argparse.Namespace
) -> extract.Extractor:
    reading_limit = args.reading_limit
    if args.rules:
        return extract.RuleExtractor(
            Vocabulary(landing.spark.read.parquet(args.rules)), reading_limit
        )
    if args.hosted:
        http_client = HttpClient(
            language_model.build_bearer_auth_header(_key(MODEL_KEY_ENV_VAR)),
            args.concurrency,
        )
        return extract.ModelExtractor(
            language_model.HostedModelClient(*args.hosted, http_client, landing),
            reading_limit,
        )
    return extract.ModelExtractor(
        language_model.RecordedModelClient(landing.read("model_replies")), reading_limit
    )


def _write_or_show(df: DataFrame, num_rows: int, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=60)


def _write_or_show_all(
    results: Mapping[str, DataFrame], args: argparse.Namespace
) -> None:
    for name, df in results.items():
        print(name)
        _write_or_show(df, args.show, args.output and f"{args.output}/{name}")
