"""Skill demand by month, location and salary. Skills are compared after applying ``normalize_name``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.numbers import YEARLY_PAY
from vacancylake.functions.text import normalize_name, normalize_skills
from vacancylake.operators.joins import lookup
from vacancylake.operators.ranking import descending_order, top_n_per_key
from vacancylake.operators.similarity import join_within_one_edit
from vacancylake.operators.staging import materialize
from vacancylake.plans.marts import BAND_KEYS
from vacancylake.plans.postings import with_stated_pay

# 2 ** 13 registers give a standard error of about 1.2 percent in at most 8 KiB.
_SKETCH_BITS = 13


def _month_start() -> Column:
    return F.trunc(F.to_date("scraped_at"), "month").alias("month_start")


def _aggregate_by_skill_and_overall(
    jobs: DataFrame, group: Column, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute per-skill aggregates and overall totals for each group in a single pass.

    A null sentinel is appended to each job's skills, so the null-skill rows hold the group totals.
    """
    skill = F.explode(
        F.array_append(normalize_skills("skills"), F.lit(None).cast("string"))
    )
    aggregated = materialize(
        jobs.withColumn("skill", skill).groupBy(group, "skill").agg(*aggregates)
    )
    return aggregated.filter(F.col("skill").isNotNull()), aggregated.filter(
        F.col("skill").isNull()
    )


def canonical_skill_demand(extractions: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return the count and share of distinct postings per skill, mapping known terms to canonical skills."""
    linked_extractions = extractions.filter(F.col("raw_job_id").isNotNull())
    mentions = linked_extractions.select(
        "id", "raw_job_id", F.explode(normalize_skills("skills")).alias("term")
    )
    total_postings = linked_extractions.agg(F.count_distinct("raw_job_id")).scalar()
    return (
        lookup(mentions, skill_terms, ["term"], ["id"], "left")
        .groupBy(F.coalesce("skill", "term").alias("skill"))
        .agg(F.count_distinct("raw_job_id").alias("postings"))
        .withColumn("share", F.col("postings") / total_postings)
    )


def vocabulary_gaps(
    extractions: DataFrame, skill_terms: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return out-of-vocabulary terms extracted by the model, with the extraction count for each.

    ``likely_skill`` comes from a term within edit distance 1, if any. Short terms are too ambiguous to fuzzy-match.
    """
    unknown_terms = materialize(
        extractions.select(F.explode(normalize_skills("skills")).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count("*").alias("job_count"))
        .join(skill_terms, F.col("spelling") == F.col("term"), "left_anti")
    )
    suggestions = (
        join_within_one_edit(
            unknown_terms.filter(F.length("spelling") >= min_length),
            skill_terms,
            "spelling",
            "term",
        )
        .groupBy("spelling")
        .agg(F.min("skill").alias("likely_skill"))
    )
    return unknown_terms.join(suggestions, "spelling", "left")


def skill_trends(jobs: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of jobs and its ratio to the previous month's share."""
    skill_counts, month_totals = _aggregate_by_skill_and_overall(
        jobs, _month_start(), F.count("*").alias("job_count")
    )
    jobs_per_month = month_totals.select(
        "month_start", F.col("job_count").alias("month_jobs")
    )
    skill_window = Window.partitionBy("skill").orderBy("month_start")
    has_previous_month = F.lag("month_start").over(skill_window) == F.add_months(
        "month_start", -1
    )
    return (
        lookup(skill_counts, jobs_per_month, ["month_start"], ["skill"])
        .select(
            "skill",
            "month_start",
            "job_count",
            (F.col("job_count") / F.col("month_jobs")).alias("share"),
        )
        .withColumns(
            {
                "previous_count": F.when(
                    has_previous_month, F.lag("job_count").over(skill_window)
                ).otherwise(0),
                "growth": F.when(
                    has_previous_month,
                    F.col("share") / F.lag("share").over(skill_window),
                ),
            }
        )
    )


def top_skills_by_location(jobs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top skills per location. ``concentration`` is the ratio of local share to overall share."""
    location_key = normalize_name("location")
    job_count = F.col("job_count")
    counts, location_totals = _aggregate_by_skill_and_overall(
        jobs.filter(location_key != ""),
        location_key.alias("location_key"),
        F.count("*").alias("job_count"),
    )
    total_jobs = location_totals.agg(F.sum(job_count)).scalar()
    skill_totals = counts.groupBy("skill").agg(F.sum(job_count).alias("skill_jobs"))
    top_skills = top_n_per_key(
        counts,
        ["location_key"],
        descending_order("job_count", "skill"),
        top_n,
        "skill_rank",
    )
    joined = top_skills.join(
        location_totals.select("location_key", job_count.alias("local_jobs")),
        "location_key",
    )
    concentration = (job_count / F.col("local_jobs")) / (
        F.col("skill_jobs") / total_jobs
    )
    return lookup(joined, skill_totals, ["skill"], ["location_key"]).select(
        "location_key",
        "skill_rank",
        "skill",
        job_count,
        concentration.alias("concentration"),
    )


def skill_salary_premium(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Compute each skill's mean yearly salary and the mean ratio of its jobs' salaries to their band means."""
    total_pay = F.col("pay")
    job_count = F.col("job_count")
    skill_totals, band_totals = _aggregate_by_skill_and_overall(
        with_stated_pay(jobs).filter(F.col("midpoint").between(*YEARLY_PAY)),
        F.struct(*BAND_KEYS).alias("band"),
        F.count("*").alias("job_count"),
        F.sum("midpoint").alias("pay"),
    )
    return (
        lookup(
            skill_totals,
            band_totals.select("band", (total_pay / job_count).alias("band_mean")),
            ["band"],
            ["skill"],
        )
        .groupBy("skill")
        .agg(
            F.sum(job_count).alias("job_count"),
            (F.sum(total_pay) / F.sum(job_count)).alias("mean_salary"),
            (F.sum(total_pay / F.col("band_mean")) / F.sum(job_count)).alias("premium"),
        )
        .filter(job_count >= min_jobs)
    )


def employer_sketches(jobs: DataFrame) -> DataFrame:
    """Return the job count and a HyperLogLog sketch of employers per skill and month."""
    employer = normalize_name("company")
    return (
        jobs.filter(employer != "")
        .select(
            F.explode(normalize_skills("skills")).alias("skill"),
            _month_start(),
            employer.alias("employer"),
        )
        .groupBy("skill", "month_start")
        .agg(
            F.count("*").alias("job_count"),
            F.hll_sketch_agg("employer", _SKETCH_BITS).alias("sketch"),
        )
    )


def employers_per_skill(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employers per skill and month. Rows with a null month hold the all-time totals."""
    all_time = sketches.groupBy("skill").agg(
        F.sum("job_count").alias("job_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("job_count"))
    return sketches.unionByName(all_time, allowMissingColumns=True).select(
        "skill", "month_start", "job_count", estimate.alias("employers")
    )
