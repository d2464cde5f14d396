"""Salary distribution analytics: outliers, sponsor pay gaps, quantiles and annualized bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.numbers import rounded_ratio, decimal_sum
from vacancylake.functions.text import normalize_name
from vacancylake.operators.joins import lookup
from vacancylake.operators.quantiles import exact_quantiles
from vacancylake.plans.marts import BAND_KEYS
from vacancylake.plans.postings import with_stated_pay, with_yearly_pay
from vacancylake.schemas import SENIORITIES


def salary_outliers(extractions: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return extractions whose midpoint is more than ``iqr_multiplier`` IQRs outside their seniority's quartiles."""
    salaries = with_stated_pay(extractions).select(
        "id", "raw_job_id", "seniority", "midpoint"
    )
    quartiles = exact_quantiles(
        salaries, ["seniority"], "midpoint", {"q1": 0.25, "q3": 0.75}
    )
    midpoint = F.col("midpoint")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    outlier_side = F.when(midpoint < q1 - margin, "low").when(
        midpoint > q3 + margin, "high"
    )
    return (
        lookup(salaries, quartiles, ["seniority"], ["id"])
        .select(*salaries.columns, q1, q3, outlier_side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def sponsor_pay_gap(jobs: DataFrame) -> DataFrame:
    """Compute exact median salaries for registered sponsors and other employers, and their ratio, per band."""
    salaries = with_stated_pay(jobs).withColumn(
        "sponsor", F.col("on_sponsor_register").eqNullSafe(True)
    )
    groups = {"sponsor": F.col("sponsor"), "other": ~F.col("sponsor")}
    counts = [
        F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(f"{name}_count")
        for name, cond in groups.items()
    ]
    medians = [
        F.max(F.when(cond, F.col("median"))).alias(f"{name}_median")
        for name, cond in groups.items()
    ]
    return (
        exact_quantiles(salaries, [*BAND_KEYS, "sponsor"], "midpoint", {"median": 0.5})
        .groupBy(*BAND_KEYS)
        .agg(*counts, *medians)
        .withColumn("pay_ratio", F.try_divide("sponsor_median", "other_median"))
    )


def approx_salary_quantiles(
    jobs: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate salary percentiles per band, per seniority and overall, using sketches merged across tasks."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "midpoint", list(quantiles.values()), round(1 / relative_error)
    )
    grain = (
        F.when(F.grouping_id() == 0, "band")
        .when(F.grouping_id() == 1, "seniority")
        .otherwise("all")
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        with_stated_pay(jobs)
        .rollup(*BAND_KEYS)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("job_count"),
            estimates.alias("estimates"),
        )
        .select("grain", *BAND_KEYS, "job_count", *quantile_cols)
    )


def yearly_salary_bands(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Compute mean annual pay per seniority and location, correcting the distortions in ``salary_bands``.

    Each posting counts once, rates are annualized, implausible amounts are dropped and names are normalized.
    ``converted_count`` is the number of postings whose rate was annualized.
    """
    seniority = normalize_name("seniority")
    location_key = normalize_name("location")
    return (
        with_yearly_pay(postings, extractions, "seniority")
        .filter(seniority.isin(*SENIORITIES) & (location_key != ""))
        .groupBy(seniority.alias("seniority"), location_key.alias("location_key"))
        .agg(
            rounded_ratio(decimal_sum("yearly_pay"), F.count("*")).alias(
                "avg_yearly_pay"
            ),
            F.count("*").alias("job_count"),
            F.count_if(F.col("yearly_pay") != F.col("amount")).alias("converted_count"),
        )
    )
