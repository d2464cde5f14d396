"""Incrementally refresh the daily analytics tables from rows added since the last build."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.models import base_versions
from vacancylake.jobs.outcome import JobResult
from vacancylake.operators.joins import fetch_by_id, anti_join
from vacancylake.operators.staging import materialize
from vacancylake.plans import marts
from vacancylake.plans.postings import enriched_jobs
from vacancylake.session import run_concurrently
from vacancylake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class _RefreshInput:
    """Source rows for a refresh: a full snapshot if ``is_whole``, otherwise only rows added since the last build."""

    postings: DataFrame
    extractions: DataFrame
    jobs: DataFrame
    is_whole: bool


def refresh_daily_models(warehouse: Warehouse) -> list[JobResult]:
    """Refresh the four daily tables to match a full rebuild, and report the number of rows written.

    If postings and extractions have only been appended, their counts and sums are merged into the stored totals
    and new sponsor jobs are appended. Any change to an existing row triggers a full rebuild.
    """
    metadata = {"built_from": base_versions(warehouse)}
    read_input_since = cache(partial(_read_incremental_input, warehouse))
    table_names = ("skill_demand", "band_totals", "sponsor_jobs", "job_volume")
    tables = {
        name: warehouse.analytics(name) for name in (*table_names, "salary_bands")
    }
    inputs = {
        name: read_input_since(*tables[name].notes.get("built_from", (0, 0)))
        for name in table_names
    }

    def merge_totals(name: str, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        if inputs[name].is_whole:
            return totals
        sums = (
            F.sum(column).cast(dtype).alias(column)
            for column, dtype in totals.dtypes
            if column not in keys
        )
        return (
            tables[name]
            .read()
            .select(*totals.columns)
            .union(totals)
            .groupBy(*keys)
            .agg(*sums)
        )

    def write_table(name: str, df: DataFrame, append: bool = False) -> JobResult:
        write_result = (
            tables[name].append(df, **metadata)
            if append
            else tables[name].replace(df, **metadata)
        )
        return JobResult(
            name, write_result.rows, write_result.count, write_result.count
        ).reported()

    skill_counts = merge_totals(
        "skill_demand",
        marts.skill_counts(inputs["skill_demand"].extractions),
        ["skill"],
    )
    band_totals = merge_totals(
        "band_totals", marts.band_totals(inputs["band_totals"].jobs), marts.BAND_KEYS
    )
    daily_volume = merge_totals(
        "job_volume", marts.job_volume(inputs["job_volume"].postings), ["date"]
    )
    sponsor_input = inputs["sponsor_jobs"]
    return run_concurrently(
        warehouse.spark,
        [
            lambda: write_table("skill_demand", marts.with_percentage(skill_counts)),
            lambda: write_table(
                "salary_bands",
                marts.band_means(write_table("band_totals", band_totals).rows),
            ),
            lambda: write_table(
                "sponsor_jobs",
                marts.sponsor_jobs(sponsor_input.jobs),
                append=not sponsor_input.is_whole,
            ),
            lambda: write_table("job_volume", daily_volume),
        ],
    )


def _read_incremental_input(
    warehouse: Warehouse, postings_version: int, extractions_version: int
) -> _RefreshInput:
    versions_by_table = {
        warehouse.raw_jobs: postings_version,
        warehouse.processed_jobs: extractions_version,
    }
    postings, extractions = (table.read() for table in versions_by_table)
    if not all(
        version and table.has_only_grown_since(version)
        for table, version in versions_by_table.items()
    ):
        return _RefreshInput(
            postings, extractions, enriched_jobs(postings, extractions), is_whole=True
        )

    new_postings, new_extractions = (
        table.written_since(version) for table, version in versions_by_table.items()
    )
    matched_postings = fetch_by_id(
        postings, new_extractions.select(F.col("raw_job_id").alias("id"))
    )
    matched_extractions = fetch_by_id(
        extractions, new_postings.select(F.col("id").alias("raw_job_id")), "raw_job_id"
    )
    resolved_orphans = anti_join(matched_extractions, new_extractions, ["id"])
    jobs = enriched_jobs(matched_postings, new_extractions).unionByName(
        enriched_jobs(new_postings, resolved_orphans)
    )
    return _RefreshInput(
        new_postings,
        new_extractions,
        materialize(marts.flat_jobs(jobs)),
        is_whole=False,
    )
