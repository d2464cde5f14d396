"""Common joins and filters on postings and extractions, shared by most analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.numbers import annualize_pay, salary_midpoint
from vacancylake.operators.joins import fetch_by_id
from vacancylake.operators.ranking import last_per_key
from vacancylake.schemas import UNKNOWN


def has_description() -> Column:
    """Return a predicate for non-empty descriptions. Whitespace-only text counts as non-empty."""
    return F.col("description") != ""


def enriched_jobs(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Inner join extractions to postings, renaming their IDs to ``extraction_id`` and ``raw_job_id``.

    A posting appears once per extraction, and unmatched rows are dropped. Both join inputs are
    plain shuffles, which lets adaptive query execution (AQE) split skewed partitions.
    """
    return extractions.withColumnRenamed("id", "extraction_id").join(
        postings.withColumnRenamed("id", "raw_job_id"), "raw_job_id"
    )


def with_latest_extraction(
    postings: DataFrame, extractions: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join each posting to its latest extraction, adding ``extraction_id``, ``processed_at`` and ``columns``."""
    candidates = extractions.filter(F.col("raw_job_id").isNotNull()).select(
        F.col("raw_job_id").alias("id"),
        F.col("id").alias("extraction_id"),
        "processed_at",
        *columns,
    )
    return postings.join(
        last_per_key(candidates, ["id"], ["processed_at", "extraction_id"]), "id", how
    )


def aggregate_per_posting(extractions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate extractions per posting, keyed by the posting's ``id``."""
    return (
        extractions.groupBy("raw_job_id")
        .agg(*aggregates)
        .withColumnRenamed("raw_job_id", "id")
    )


def get_pending_postings(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return postings that have a description but no extraction yet.

    The anti join between the two large tables uses only IDs. Descriptions are fetched afterwards, and
    are not shuffled as long as the pending IDs can be broadcast.
    """
    extracted_ids = extractions.select(F.col("raw_job_id").alias("id")).distinct()
    return fetch_by_id(
        postings.filter(has_description()),
        postings.join(extracted_ids, "id", "left_anti"),
    )


def with_stated_pay(extractions: DataFrame) -> DataFrame:
    """Filter to rows with both salary bounds and a known seniority, and add the salary ``midpoint``."""
    has_salary_bounds = (
        F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    )
    has_seniority = F.col("seniority") != UNKNOWN
    return extractions.filter(has_salary_bounds & has_seniority).withColumn(
        "midpoint", salary_midpoint()
    )


def with_yearly_pay(
    postings: DataFrame, extractions: DataFrame, *columns: str
) -> DataFrame:
    """Return postings whose latest extraction has a plausible ``amount``, annualized as ``yearly_pay``.

    The amount is the midpoint of the salary bounds, or the only non-null bound.
    """
    return (
        with_latest_extraction(
            postings, extractions, "salary_min", "salary_max", *columns
        )
        .withColumn("amount", F.coalesce(salary_midpoint(), "salary_min", "salary_max"))
        .withColumn("yearly_pay", annualize_pay(F.col("amount")))
        .filter(F.col("yearly_pay").isNotNull())
    )
