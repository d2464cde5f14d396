"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.jobs.models import Analytics
from vacancylake.plans.marts import flat_jobs
from vacancylake.plans.postings import enriched_jobs
from vacancylake.plans.vocabulary import Vocabulary
from vacancylake.sources.warehouse import BASE_TABLES, Warehouse, read_table

# The library stores and reads full text unless given a limit. Built-in queries defined on a description prefix
# pass these character limits: the length stored at ingestion, and how much of that an extractor reads.
STORED_PREFIX_LENGTH = 5_000
READ_PREFIX_LENGTH = 3_000


def read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in BASE_TABLES}


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_jobs")


def extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_jobs")


def read_postings_and_extractions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return postings(spark, data_dir), extractions(spark, data_dir)


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join extractions to their postings, reusing the materialized join in ``data_dir`` if it is up to date."""
    analytics = Analytics(Warehouse(spark, data_dir))
    if analytics.is_current("flat_jobs"):
        return analytics.read("flat_jobs")
    return flat_jobs(enriched_jobs(*read_postings_and_extractions(spark, data_dir)))


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary(read_table(spark, data_dir, "skill_terms"))
