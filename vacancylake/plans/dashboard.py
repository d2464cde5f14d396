"""KPIs, rankings and listings for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.labels import leading_skills, listing_label
from vacancylake.functions.numbers import rounded_ratio, decimal_sum
from vacancylake.operators.ranking import descending_order, sort_globally, top_n
from vacancylake.plans.marts import BAND_KEYS
from vacancylake.plans.search import LISTED_COLUMNS


def headline_kpis(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return one row of counts: all postings, postings at registered sponsors, contract roles and visa mentions."""
    combined = postings.select("id", "on_sponsor_register").unionByName(
        extractions.select("contract_type", "sponsors_visa"), allowMissingColumns=True
    )
    return combined.agg(
        F.count("id").alias("total_jobs"),
        F.count_if("on_sponsor_register").alias("register_jobs"),
        F.count_if(F.col("contract_type") == "contract").alias("contract_roles"),
        F.count_if("sponsors_visa").alias("visa_mentions"),
    )


def extraction_summary(extractions: DataFrame) -> DataFrame:
    """Return one row of extraction counts: with and without a visa mention, contract and permanent."""
    return extractions.agg(
        F.count_if("sponsors_visa").alias("sponsoring"),
        F.count_if(~F.col("sponsors_visa")).alias("not_sponsoring"),
        F.count_if(F.col("contract_type") == "contract").alias("contracts"),
        F.count_if(F.col("contract_type") == "permanent").alias("permanent"),
    )


def skills_preview(extractions: DataFrame, max_skills: int = 3) -> DataFrame:
    """Return each extraction's flags and first ``max_skills`` skills for a quick review."""
    preview = leading_skills(max_skills).alias("preview")
    return extractions.select(
        "id", "raw_job_id", "sponsors_visa", "contract_type", preview
    )


def top_skills(skill_demand: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most mentioned skills with their rank. Percentages remain relative to all mentions."""
    return top_n(skill_demand, descending_order("job_count", "skill"), n, "skill_rank")


def top_salary_bands(salary_bands: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-paying bands with their rank, regardless of job count."""
    return top_n(
        salary_bands, descending_order("avg_salary", *BAND_KEYS), n, "band_rank"
    )


def salary_by_seniority(salary_bands: DataFrame) -> DataFrame:
    """Return the unweighted mean of band salaries per seniority. Small and large locations count equally."""
    mean = rounded_ratio(decimal_sum("avg_salary"), F.count("*"))
    by_seniority = salary_bands.groupBy("seniority").agg(mean.alias("avg_salary"))
    return by_seniority.orderBy(descending_order("avg_salary", "seniority"))


def sponsor_listing(sponsor_jobs: DataFrame) -> DataFrame:
    """Return sponsor jobs with a one-line label each, most recently posted first."""
    sorted_jobs = sort_globally(sponsor_jobs, descending_order("date_posted", "url"))
    return sorted_jobs.select(*LISTED_COLUMNS, listing_label().alias("label"))
