"""Job market queries on salaries, posting volume and employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.plans import employers, salaries, volume
from vacancylake.queries import inputs
from vacancylake.sources.responses import extract_hits
from vacancylake.sources.warehouse import read_table


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in extracted salaries, such as day rates and typos, that distort the salary bands."""
    return salaries.salary_outliers(inputs.extractions(spark, data_dir))


def sponsor_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median salaries at registered sponsors and other employers by seniority and location."""
    return salaries.sponsor_pay_gap(inputs.jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles per band, per seniority and overall."""
    return salaries.approx_salary_quantiles(inputs.jobs(spark, data_dir))


def yearly_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean annual salary by seniority and location, annualizing daily and hourly rates."""
    return salaries.yearly_salary_bands(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )


def job_volume_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily posting counts, with rolling seven-day totals to show trends and missed runs."""
    return volume.job_volume_rolling(inputs.postings(spark, data_dir))


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings pending extraction at the end of each day."""
    return volume.backlog_by_day(*inputs.read_postings_and_extractions(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's posting volume, location count, sponsorship evidence and most requested skill."""
    return employers.employer_profiles(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer names into connected components linked by shared job board accounts."""
    return employers.employer_groups(
        extract_hits(read_table(spark, data_dir, "search_responses"))
    )


def approx_heavy_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers with a large share of postings (approximate heavy hitters)."""
    return employers.heavy_advertisers(inputs.postings(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link jobs reposted under new URLs so that vacancy counts can be deduplicated."""
    return employers.repost_chains(inputs.postings(spark, data_dir))
