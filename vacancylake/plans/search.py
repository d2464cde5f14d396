"""Faceted job search for a single user."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.labels import apply_label, apply_link, flag_label
from vacancylake.operators.ordered import running_total
from vacancylake.operators.ranking import descending_order, sort_globally
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.schemas import UNKNOWN, WORK_MODES

SPONSORSHIP_MODES = ("all", "register", "visa", "either")

LISTED_COLUMNS = (
    "title",
    "company",
    "location",
    "salary_raw",
    "seniority",
    "work_mode",
    "contract_type",
    "sponsors_visa",
    "on_sponsor_register",
    "url",
)


@dataclass(frozen=True)
class JobSearch:
    """Job search criteria. An empty term or list applies no filter.

    ``term`` is matched case-insensitively against title and company. It is treated as a regular
    expression unless ``literal`` is set, which is required for terms such as 'C++'.
    """

    term: str = ""
    sponsorship: str = "all"
    seniorities: Sequence[str] = ()
    work_modes: Sequence[str] = ()
    contract_types: Sequence[str] = ()
    literal: bool = False

    def __post_init__(self) -> None:
        if self.sponsorship not in SPONSORSHIP_MODES:
            raise ValueError(
                f"sponsorship must be one of {SPONSORSHIP_MODES}, not {self.sponsorship!r}"
            )


# Default filters for the search page: entry-level roles that are not temporary.
DEFAULT_SEARCH = JobSearch(
    seniorities=("junior", UNKNOWN),
    work_modes=(*WORK_MODES, UNKNOWN),
    contract_types=("permanent", "contract", UNKNOWN),
)


def filter_jobs(jobs: DataFrame, search: JobSearch) -> DataFrame:
    """Return jobs that match all search criteria. A null seniority passes the seniority filter."""
    conditions = [sponsorship_filter(F.lit(search.sponsorship))]
    if search.term:
        conditions.append(_term_filter(jobs.sparkSession, search))
    if search.seniorities:
        conditions.append(
            F.col("seniority").isin(*search.seniorities) | F.col("seniority").isNull()
        )
    if search.work_modes:
        conditions.append(F.col("work_mode").isin(*search.work_modes))
    if search.contract_types:
        conditions.append(F.col("contract_type").isin(*search.contract_types))
    return jobs.filter(reduce(and_, conditions))


def find_jobs(jobs: DataFrame, search: JobSearch = DEFAULT_SEARCH) -> DataFrame:
    """Return matching jobs, most recently scraped first."""
    sorted_jobs = sort_globally(
        filter_jobs(jobs, search), descending_order("scraped_at", "url")
    )
    return sorted_jobs.select(*LISTED_COLUMNS)


def format_report(results: DataFrame) -> DataFrame:
    """Format ``find_jobs`` results with short column names and display labels for boolean flags."""
    return results.select(*_display_columns())


def search_page(
    jobs: DataFrame, search: JobSearch = DEFAULT_SEARCH
) -> tuple[DataFrame, int]:
    """Return all matching jobs formatted with apply labels and links, newest first, and the total count."""
    matches = filter_jobs(jobs, search).select(
        "extraction_id", "scraped_at", *LISTED_COLUMNS
    )
    materialized = materialize_with_metrics(matches.withColumn("result_rank", F.lit(1)))
    ranked = running_total(
        materialized.rows,
        [],
        descending_order("scraped_at", "extraction_id"),
        "result_rank",
    )
    page = ranked.orderBy("result_rank").select(
        "result_rank",
        "extraction_id",
        *_display_columns(),
        apply_label().alias("label"),
        apply_link().alias("apply_link"),
        F.lit(materialized.count).cast("bigint").alias("jobs_found"),
    )
    return page, materialized.count


def _display_columns() -> list[Column | str]:
    return [
        "title",
        "company",
        "location",
        F.col("salary_raw").alias("salary"),
        "seniority",
        "work_mode",
        F.col("contract_type").alias("contract"),
        flag_label("sponsors_visa").alias("mentions_visa"),
        flag_label("on_sponsor_register").alias("on_register"),
    ]


def apply_listing(jobs: DataFrame, search: JobSearch) -> DataFrame:
    """Return a display label and an apply link for each matching job."""
    return filter_jobs(jobs, search).select(
        "extraction_id", apply_label().alias("label"), apply_link().alias("apply_link")
    )


def facet_counts(jobs: DataFrame) -> DataFrame:
    """Count jobs by sponsorship mode for every combination of facets, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 for seniority, 2 for work mode and 1 for contract type.
    Jobs are pre-aggregated so that the cube expands only the counts, not the individual rows.
    """
    facets = ["seniority", "work_mode", "contract_type"]
    counts = {
        f"{mode}_jobs": F.count_if(sponsorship_filter(F.lit(mode)))
        for mode in SPONSORSHIP_MODES
    }
    return (
        jobs.groupBy(*facets)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .cube(*facets)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select("rolled_up", *facets, *counts)
    )


def sponsorship_filter(mode: Column) -> Column:
    on_register = F.col("on_sponsor_register")
    mentions_visa = F.col("sponsors_visa")
    return (
        F.when(mode == "register", on_register)
        .when(mode == "visa", mentions_visa)
        .when(mode == "either", on_register | mentions_visa)
        .otherwise(True)
    )


def _term_filter(spark: SparkSession, search: JobSearch) -> Column:
    if search.literal:
        term = F.lower(F.lit(search.term))
        return F.lower("title").contains(term) | F.lower("company").contains(term)
    pattern = f"(?iu){search.term}"
    try:
        spark.sql("VALUES ('') AS probe(text)").select(
            F.col("text").rlike(pattern)
        ).first()
    except PySparkException as error:
        raise ValueError(
            f"{search.term!r} is not a valid regular expression"
        ) from error
    return F.col("title").rlike(pattern) | F.col("company").rlike(pattern)
