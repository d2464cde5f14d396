"""Analytics data marts. ``jobs`` is always the output of ``enriched_jobs``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.numbers import percentage, rounded_ratio, decimal_sum
from vacancylake.plans.postings import with_stated_pay

BAND_KEYS = ("seniority", "location")

# Views are defined in SQL so they can reference their source tables by name.
JOBS_SQL = """
SELECT e.raw_job_id, e.id AS extraction_id, e.* EXCEPT (id, raw_job_id), p.* EXCEPT (id)
FROM {processed_jobs} AS e JOIN {raw_jobs} AS p ON p.id = e.raw_job_id
"""
REMOTE_EVIDENCE_SQL = (
    "SELECT * EXCEPT (work_mode) FROM {sponsor_evidence} WHERE work_mode = 'remote'"
)


def flat_jobs(jobs: DataFrame) -> DataFrame:
    """Return denormalized jobs without descriptions. Storing them lets searches and analytics skip the join."""
    return jobs.drop("description")


def skill_demand(extractions: DataFrame) -> DataFrame:
    """Return each skill's mention count and percentage of all mentions, without normalizing spelling."""
    return with_percentage(skill_counts(extractions))


def skill_counts(extractions: DataFrame) -> DataFrame:
    mentions = extractions.select(F.explode("skills").alias("skill"))
    return mentions.groupBy("skill").agg(F.count("*").alias("job_count"))


def with_percentage(counts: DataFrame) -> DataFrame:
    total_mentions = counts.agg(F.sum("job_count")).scalar()
    return counts.withColumn(
        "percentage", percentage(F.col("job_count"), total_mentions)
    )


def band_totals(jobs: DataFrame) -> DataFrame:
    """Compute salary sums and job counts per seniority and location. Unlike means, these are additive."""
    return (
        with_stated_pay(jobs)
        .groupBy(*BAND_KEYS)
        .agg(
            decimal_sum("salary_min").alias("min_total"),
            decimal_sum("salary_max").alias("max_total"),
            decimal_sum("midpoint").alias("midpoint_total"),
            F.count("*").alias("job_count"),
        )
    )


def band_means(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute rounded mean salaries from the output of ``band_totals``."""
    job_count = F.col("job_count")
    return totals.select(
        *BAND_KEYS,
        rounded_ratio(F.col("min_total"), job_count).alias("avg_salary_min"),
        rounded_ratio(F.col("max_total"), job_count).alias("avg_salary_max"),
        rounded_ratio(F.col("midpoint_total"), job_count).alias("avg_salary"),
        job_count,
        *passthrough_cols,
    )


def salary_bands(jobs: DataFrame) -> DataFrame:
    """Compute mean salaries per seniority and location. Day rates and implausible values are included as is."""
    return band_means(band_totals(jobs))


def sponsor_jobs(jobs: DataFrame) -> DataFrame:
    """Return jobs whose employer is on the sponsor register or whose text mentions a visa."""
    return jobs.filter(F.col("on_sponsor_register") | F.col("sponsors_visa")).select(
        "title",
        "company",
        "location",
        "salary_raw",
        "url",
        "date_posted",
        "on_sponsor_register",
        "seniority",
        "work_mode",
        "contract_type",
        "sponsors_visa",
        "skills",
    )


def job_volume(postings: DataFrame, *further: Column) -> DataFrame:
    """Count postings per load date, split by sponsor flag, with any extra aggregates in ``further``.

    A null flag counts as neither sponsoring nor non-sponsoring.
    """
    is_sponsor = F.col("on_sponsor_register")
    return postings.groupBy(F.to_date("scraped_at").alias("date")).agg(
        F.count("*").alias("jobs_posted"),
        F.count_if(is_sponsor).alias("sponsoring_jobs"),
        F.count_if(~is_sponsor).alias("non_sponsoring_jobs"),
        *further,
    )


def sponsor_evidence(jobs: DataFrame) -> DataFrame:
    """Return one row per job and sponsorship evidence type ('register' or 'visa'). A job can have both."""
    evidence_types = F.array(
        F.when(F.col("on_sponsor_register"), "register"),
        F.when(F.col("sponsors_visa"), "visa"),
    )
    evidence = F.explode(F.array_compact(evidence_types)).alias("evidence")
    return jobs.select(
        "extraction_id", evidence, "url", "title", "company", "work_mode"
    )
