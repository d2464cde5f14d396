"""Job search queries."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.plans import search
from vacancylake.plans.saved_searches import saved_search_results
from vacancylake.plans.search import DEFAULT_SEARCH, LISTED_COLUMNS, JobSearch
from vacancylake.queries import inputs
from vacancylake.sources.warehouse import read_table

log = logging.getLogger(__name__)

SPONSORED_DATA_ROLES = JobSearch(term="data.*engineer|élv", sponsorship="either")
VISA_MENTIONS = JobSearch(sponsorship="visa")
ENTRY_LEVEL_ROLES = replace(DEFAULT_SEARCH, term="engineer|analyst")


def find_jobs(
    spark: SparkSession, data_dir: str, settings: JobSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return jobs matching the search settings, most recently ingested first."""
    return search.find_jobs(inputs.jobs(spark, data_dir), settings)


def jobs_report(
    spark: SparkSession, data_dir: str, settings: JobSearch = SPONSORED_DATA_ROLES
) -> DataFrame:
    """Return matching jobs with column names and flags formatted for display, and log the match count."""
    matches = materialize_with_metrics(
        search.filter_jobs(inputs.jobs(spark, data_dir), settings).select(
            "scraped_at", *LISTED_COLUMNS
        )
    )
    log.info("%d jobs found", matches.count)
    return search.format_report(search.find_jobs(matches.rows, JobSearch()))


def search_page(
    spark: SparkSession, data_dir: str, settings: JobSearch = ENTRY_LEVEL_ROLES
) -> DataFrame:
    """Return all matching jobs, ranked and formatted for the search page, with the total count and apply links."""
    page_df, match_count = search.search_page(inputs.jobs(spark, data_dir), settings)
    log.info("%d jobs found", match_count)
    return page_df


def apply_listing(
    spark: SparkSession, data_dir: str, settings: JobSearch = VISA_MENTIONS
) -> DataFrame:
    """Return a display label and an apply link for each matching job."""
    return search.apply_listing(inputs.jobs(spark, data_dir), settings)


def search_request_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the 20 newest matches for each saved search."""
    return saved_search_results(
        inputs.jobs(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs matching each combination of facets and sponsorship mode."""
    return search.facet_counts(inputs.jobs(spark, data_dir))
