"""Daily metrics for posting volume, extraction backlog and extraction progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.days import fill_missing_dates, trailing_sum
from vacancylake.plans.marts import job_volume
from vacancylake.plans.postings import has_description, aggregate_per_posting


def job_volume_rolling(postings: DataFrame) -> DataFrame:
    """Return daily, rolling seven-day and cumulative posting counts for every calendar day."""
    jobs_7d = trailing_sum("jobs_posted", days=7)
    return fill_missing_dates(job_volume(postings)).select(
        "date",
        "jobs_posted",
        jobs_7d.alias("jobs_7d"),
        F.try_divide(trailing_sum("sponsoring_jobs", days=7), jobs_7d).alias(
            "sponsor_share_7d"
        ),
        trailing_sum("jobs_posted").alias("jobs_to_date"),
    )


def backlog_by_day(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return daily counts of ingested and extracted postings, with the end-of-day backlog."""
    first_extracted = aggregate_per_posting(
        extractions, F.to_date(F.min("processed_at")).alias("extracted_on")
    )
    completion_date = F.when(
        F.col("extracted_on").isNotNull(), F.greatest("arrived_on", "extracted_on")
    )
    is_arrival = F.col("event") == 0
    daily_counts = (
        postings.filter(has_description())
        .select("id", F.to_date("scraped_at").alias("arrived_on"))
        .join(first_extracted, "id", "left")
        .select(
            F.posexplode(F.array("arrived_on", completion_date)).alias("event", "date")
        )
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(is_arrival).alias("arrived"),
            F.count_if(~is_arrival).alias("done"),
        )
    )
    return fill_missing_dates(daily_counts).withColumn(
        "waiting", trailing_sum(F.col("arrived") - F.col("done"))
    )


def progress_by_day(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Count postings, their extractions to date and pending postings for each load date."""
    joined = postings.select(
        "id", "scraped_at", "on_sponsor_register", has_description().alias("described")
    ).join(
        aggregate_per_posting(extractions, F.count("*").alias("extractions")),
        "id",
        "left",
    )
    return job_volume(
        joined,
        F.zeroifnull(F.sum("extractions")).alias("extractions"),
        F.count_if(F.col("described") & F.col("extractions").isNull()).alias(
            "waiting_jobs"
        ),
    )
