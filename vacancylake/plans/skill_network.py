"""Skill co-occurrence analysis: pairs, frequent itemsets, centrality, communities and job similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import normalize_skills
from vacancylake.operators import graph
from vacancylake.operators.itemsets import find_frequent_itemsets
from vacancylake.operators.joins import lookup
from vacancylake.operators.similarity import find_top_matches
from vacancylake.operators.staging import (
    materialize,
    materialize_with_metrics,
    repartition_if_small,
)
from vacancylake.plans.postings import with_latest_extraction
from vacancylake.session import get_shuffle_partitions

# Pair counting for skill lists longer than this is split across tasks to avoid skew.
LONG_LIST_THRESHOLD = 128


def co_occurrences(
    extractions: DataFrame, long_list_threshold: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Count the rows containing both ``skill_a`` and ``skill_b``, where ``skill_a <= skill_b``.

    A self-pair gives the number of rows containing that skill. Pairs are generated within each
    row's list and aggregated map-side, so only partial counts are shuffled.
    """
    is_long = F.array_size("skills") > long_list_threshold
    sorted_skills = F.sort_array(normalize_skills("skills")).alias("members")
    short_lists = (
        repartition_if_small(extractions).filter(~is_long).select(sorted_skills)
    )

    size = F.array_size("members")
    start = F.col("start")
    long_list_suffixes = (
        extractions.filter(is_long)
        .select("id", sorted_skills)
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1), F.greatest(size, F.lit(1)), F.lit(long_list_threshold)
                )
            ),
        )
        .repartition(get_shuffle_partitions(extractions.sparkSession), "id", "start")
        .select(F.slice("members", start, size).alias("members"))
    )
    return (
        short_lists.unionByName(long_list_suffixes)
        .select(
            "members",
            F.posexplode(F.slice("members", 1, long_list_threshold)).alias(
                "start", "skill_a"
            ),
        )
        .select(
            "skill_a", F.explode(F.slice("members", start + 1, size)).alias("skill_b")
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.count("*").alias("pair_count"))
    )


def skill_pairs(extractions: DataFrame, min_count: int = 5) -> DataFrame:
    """Return skill pairs with their ``lift``: observed co-occurrence over that expected under independence."""
    skill_a = F.col("skill_a")
    skill_b = F.col("skill_b")
    pair_count = F.col("pair_count")
    counts = materialize(co_occurrences(extractions).filter(pair_count >= min_count))
    skill_counts = materialize_with_metrics(counts.filter(skill_a == skill_b))
    pairs = counts.filter(skill_a != skill_b)
    pairs = lookup(
        pairs,
        skill_counts.select(skill_a, pair_count.alias("count_a")),
        ["skill_a"],
        ["skill_b"],
    )
    pairs = lookup(
        pairs,
        skill_counts.select(skill_b, pair_count.alias("count_b")),
        ["skill_b"],
        ["skill_a"],
    )
    basket_count = extractions.agg(
        F.count_if(F.exists("skills", lambda skill: F.trim(skill) != ""))
    ).scalar()
    lift = (
        pair_count.cast("double")
        * basket_count
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pairs.select(
        skill_a, skill_b, pair_count, "count_a", "count_b", lift.alias("lift")
    )


def frequent_skill_sets(
    extractions: DataFrame, min_support: Fraction = Fraction(1, 100), min_jobs: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more skills. Identical lists are merged into one weighted basket."""
    skill_sets = repartition_if_small(extractions).select(
        F.sort_array(normalize_skills("skills")).alias("items")
    )
    baskets = materialize_with_metrics(
        skill_sets.groupBy("items").agg(F.count("*").alias("copies")),
        non_empty=F.zeroifnull(
            F.sum(F.when(F.array_size("items") > 0, F.col("copies")))
        ),
    )
    basket_count = baskets.metrics["non_empty"]
    itemsets = find_frequent_itemsets(
        baskets.rows, max(math.ceil(basket_count * min_support), min_jobs)
    )
    return itemsets.filter(F.array_size("itemset") > 1).select(
        F.col("itemset").alias("skill_set"),
        F.array_size("itemset").alias("set_size"),
        F.col("count").alias("job_count"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )


def _build_skill_edges(extractions: DataFrame) -> DataFrame:
    pairs = co_occurrences(extractions).filter(F.col("skill_a") != F.col("skill_b"))
    return pairs.toDF("node", "other", "weight")


def skill_centrality(extractions: DataFrame) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` of each connected skill."""
    return graph.page_rank(_build_skill_edges(extractions)).withColumnRenamed(
        "node", "skill"
    )


def skill_communities(extractions: DataFrame) -> DataFrame:
    """Return each connected skill's community, named after the member that sorts first, and its size."""
    labels = graph.communities(_build_skill_edges(extractions)).toDF("skill", "label")
    communities = labels.groupBy("label").agg(
        F.min("skill").alias("community"), F.count("*").alias("community_size")
    )
    return lookup(labels, communities, ["label"], ["skill"]).drop("label")


def similar_sponsor_jobs(
    postings: DataFrame, extractions: DataFrame, top_n: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Match each job at an unregistered employer to the top jobs at registered sponsors by skill similarity."""
    job_skills = with_latest_extraction(postings, extractions, "skills").select(
        "id",
        F.col("on_sponsor_register").eqNullSafe(True).alias("is_target"),
        F.sort_array(normalize_skills("skills")).alias("items"),
    )
    matches = find_top_matches(
        materialize(job_skills).filter(F.array_size("items") > 0), top_n, threshold
    )
    return matches.withColumnsRenamed(
        {"id": "raw_job_id", "target_id": "sponsor_job_id"}
    )
