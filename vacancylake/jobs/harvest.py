"""Fetch data from external services into the landing zone. Every response is stored with its HTTP status."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import product
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake import files, schemas
from vacancylake.jobs.outcome import JobResult
from vacancylake.operators.joins import filter_new_rows
from vacancylake.operators.ranking import with_new_ids
from vacancylake.operators.staging import MeasuredFrame, materialize_with_metrics
from vacancylake.schemas import HTTP_OK
from vacancylake.session import create_literal_df
from vacancylake.sources.board import KEYWORDS, SEARCH_LOCATION, JobBoardClient
from vacancylake.sources.http import HttpClient, iter_chunks
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import read_header_and_records
from vacancylake.sources.register_files import save_download
from vacancylake.sources.responses import (
    POSTING_URL_PREFIX,
    extract_hits,
    build_posting_url,
)
from vacancylake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_searches(
    spark: SparkSession,
    keywords: Sequence[str] = KEYWORDS,
    locations: Sequence[str] = (SEARCH_LOCATION,),
) -> DataFrame:
    """Build one search per combination of keyword and location."""
    return create_literal_df(
        spark, product(keywords, locations), "keyword string, search_location string"
    )


def harvest_board(
    board: JobBoardClient,
    searches: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    url_prefix: str = POSTING_URL_PREFIX,
) -> JobResult:
    """Run the searches, fetch details for jobs not yet stored, and write all responses to the landing zone.

    Details are written first, so a concurrent load never sees a hit without its description. The
    result holds the call log and counts of new jobs, responses written, failed calls, and searches
    that ended on a full page and so may have more hits.
    """
    landing.create()
    raw_responses = board.search(searches)
    responses = _assign_ids_and_measure(
        raw_responses,
        landing.read("search_responses"),
        "response_id",
        cut=F.count_if("incomplete"),
    )
    jobs = materialize_with_metrics(
        extract_hits(responses.rows)
        .filter(F.col("job_id").isNotNull())
        .select(
            F.col("job_id").cast("string").alias("job_ref"),
            build_posting_url("job_id", url_prefix).alias("url"),
        )
        .distinct()
    )
    new_jobs = filter_new_rows(jobs, warehouse.raw_jobs.read(), ["url"]).select(
        "job_ref"
    )
    details = _assign_ids_and_measure(
        board.details(new_jobs), landing.read("detail_responses"), "call_id"
    )
    landing.add("detail_responses", details.rows)
    landing.add("search_responses", responses.rows.drop("incomplete"))

    call_log = _build_call_log(responses, "search", "keyword").unionByName(
        _build_call_log(details, "detail", "job_ref")
    )
    failed_count = responses.metrics["failed"] + details.metrics["failed"]
    written_count = responses.count + details.count
    return JobResult(
        "harvest",
        call_log,
        details.count,
        written_count,
        failed_count,
        responses.metrics["cut"],
    ).reported()


def _assign_ids_and_measure(
    responses: DataFrame, existing: DataFrame, id_column: str, **metrics: Column
) -> MeasuredFrame:
    failed_count = F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK))
    return materialize_with_metrics(
        with_new_ids(responses, existing, id_column), failed=failed_count, **metrics
    )


def _build_call_log(
    responses: MeasuredFrame, kind: str, request_column: str
) -> DataFrame:
    return responses.rows.select(
        F.lit(kind).alias("kind"),
        F.col(request_column).alias("asked_for"),
        "fetched_at",
        "http_status",
        F.length("body").alias("body_length"),
    )


def download_register(landing: LandingZone, url: str, http: HttpClient) -> bool:
    """Stream the register CSV to the landing zone, log the attempt even if it fails, and return whether it succeeded."""
    landing.create()
    download_id = _next_download_id(landing)

    def save_body(body: BinaryIO) -> str:
        return save_download(landing, download_id, iter_chunks(body))

    response = http.call(url, keep=save_body)
    if response.http_status == HTTP_OK:
        _land_records(landing, download_id, response.body, response.fetched_at)
        return True
    log.warning(
        "the register was not downloaded: %s",
        response.failure or f"HTTP {response.http_status}",
    )
    _log_download(landing, download_id, response.fetched_at, response.http_status, None)
    return False


def land_register_file(landing: LandingZone, path: str, fetched_at: datetime) -> int:
    """Import a register CSV into the landing zone as a successful download, and return the download id."""
    landing.create()
    download_id = _next_download_id(landing)
    saved_path = save_download(
        landing, download_id, files.read_chunks(landing.spark, path)
    )
    _land_records(landing, download_id, saved_path, fetched_at)
    return download_id


def _land_records(
    landing: LandingZone, download_id: int, path: str, fetched_at: datetime
) -> None:
    """Write the register records, then log the download, so that readers never see a partial download."""
    header, records = read_header_and_records(landing.spark, path)
    records = records.withColumn("download_id", F.lit(download_id).cast("bigint"))
    landing.add(
        "register_records",
        with_new_ids(records, landing.read("register_records"), "record_id"),
    )
    _log_download(landing, download_id, fetched_at, HTTP_OK, header)


def _next_download_id(landing: LandingZone) -> int:
    """Return the next download id, skipping ids used by orphaned records from interrupted downloads."""
    ids_in_log, ids_in_records = (
        landing.read(name).select("download_id")
        for name in ("register_downloads", "register_records")
    )
    return (
        ids_in_log.union(ids_in_records)
        .agg(F.zeroifnull(F.max("download_id")) + 1)
        .first()[0]
    )


def _log_download(
    landing: LandingZone,
    download_id: int,
    fetched_at: datetime,
    status: int | None,
    header: str | None,
) -> None:
    rows = [(download_id, fetched_at, status, header)]
    landing.add(
        "register_downloads",
        create_literal_df(landing.spark, rows, schemas.REGISTER_DOWNLOADS),
    )
