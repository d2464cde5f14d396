"""Employer analytics: profiles, entity resolution, heavy hitters and repost detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import normalize_name, normalize_skills
from vacancylake.operators.graph import connected_components
from vacancylake.operators.joins import lookup
from vacancylake.operators.ordered import sessionize
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.plans.postings import enriched_jobs, aggregate_per_posting


def with_employer_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank company and add the normalized name as ``employer_key``."""
    return df.filter(F.trim("company") != "").withColumn(
        "employer_key", normalize_name("company")
    )


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def employer_profiles(postings: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return each employer's most common name, posting and location counts, sponsorship evidence and top skill."""
    keyed_postings = with_employer_key(postings)
    visa_flags = aggregate_per_posting(
        extractions.filter("sponsors_visa"), F.lit(True).alias("mentions_visa")
    )
    posting_stats = (
        keyed_postings.join(visa_flags, "id", "left")
        .groupBy("employer_key", "company")
        .agg(
            F.count("*").alias("postings"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count_if("on_sponsor_register").alias("register_postings"),
            F.count("mentions_visa").alias("visa_postings"),
        )
        .groupBy("employer_key")
        .agg(
            _most_frequent("company", "postings").alias("display_name"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(
                F.sum(name).alias(name)
                for name in ("postings", "register_postings", "visa_postings")
            ),
        )
    )
    location_counts = keyed_postings.groupBy("employer_key").agg(
        F.count_distinct("location").alias("locations")
    )
    top_skills = (
        enriched_jobs(keyed_postings, extractions)
        .withColumn("skill", F.explode(normalize_skills("skills")))
        .groupBy("employer_key", "skill")
        .agg(F.count_distinct("raw_job_id").alias("postings"))
        .groupBy("employer_key")
        .agg(_most_frequent("skill", "postings").alias("top_skill"))
    )
    return (
        posting_stats.join(location_counts, "employer_key")
        .join(top_skills, "employer_key", "left")
        .select(
            "employer_key",
            "display_name",
            "postings",
            "locations",
            "first_seen",
            "last_seen",
            "register_postings",
            "visa_postings",
            "top_skill",
        )
    )


def employer_groups(hits: DataFrame) -> DataFrame:
    """Group employer names that are transitively connected through shared job board accounts."""
    employer_jobs = materialize(
        with_employer_key(hits)
        .select("employer_key", "employer_id", "job_id")
        .distinct()
    )

    # An edge from each name to its account's smallest name gives the same components as all pairwise edges.
    accounts = employer_jobs.select("employer_key", "employer_id").dropna().distinct()
    min_keys = accounts.groupBy("employer_id").agg(F.min("employer_key").alias("other"))
    edges = lookup(accounts, min_keys, ["employer_id"], ["employer_key"])
    components = connected_components(
        edges.select(F.col("employer_key").alias("node"), "other")
    )

    members = materialize_with_metrics(
        employer_jobs.select("employer_key")
        .distinct()
        .join(
            components.withColumnRenamed("node", "employer_key"), "employer_key", "left"
        )
        .select(
            "employer_key", F.coalesce("component", "employer_key").alias("group_key")
        )
    )
    group_stats = (
        lookup(employer_jobs, members, ["employer_key"], ["job_id", "employer_id"])
        .groupBy("group_key")
        .agg(
            F.count_distinct("employer_key").alias("group_size"),
            F.count_distinct("job_id").alias("group_jobs"),
        )
    )
    return lookup(members.rows, group_stats, ["group_key"], ["employer_key"]).select(
        "employer_key", "group_key", "group_size", "group_jobs"
    )


def heavy_advertisers(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the employers that account for at least ``min_share`` of the postings.

    A frequent-items sketch with ``2 / min_share`` counters, merged across tasks, has no false
    negatives. Only its candidates are counted exactly, so the long tail is never shuffled.
    """
    keys = with_employer_key(postings).select("employer_key")
    sketch = keys.freqItems(["employer_key"], min_share / 2)
    candidates = sketch.select(
        F.explode("employer_key_freqItems").alias("employer_key")
    )
    return (
        keys.join(F.broadcast(candidates), "employer_key", "left_semi")
        .groupBy("employer_key")
        .agg(F.count("*").alias("postings"))
        .withColumn("total_postings", keys.agg(F.count("*")).scalar())
        .filter(F.col("postings") / F.col("total_postings") >= min_share)
    )


def repost_chains(
    postings: DataFrame, max_gap: timedelta = timedelta(hours=720)
) -> DataFrame:
    """Sessionize postings by employer, title and location, starting a new chain when a gap exceeds ``max_gap``."""
    key_cols = ["company", "title", "location"]
    normalized = postings.select(
        "id", "scraped_at", *(normalize_name(name).alias(name) for name in key_cols)
    )
    has_full_key = (
        (F.col("company") != "") & (F.col("title") != "") & (F.col("location") != "")
    )
    singleton_key = F.when(has_full_key, None).otherwise(F.col("id"))
    return sessionize(
        normalized.withColumn("alone", singleton_key),
        [*key_cols, "alone"],
        "scraped_at",
        max_gap,
    )
