"""Lossless prefix filtering for set-similarity joins across components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.operators.joins import salted_join
from vacancylake.operators.staging import stage


def find_cross_component_candidates(
    sets_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return a superset of the cross-component pairs whose Jaccard similarity is at least ``threshold_percent``.

    ``sets_df`` has ``node``, ``component`` and distinct ``tokens``. The result has ``node``, ``component``,
    ``other`` and ``other_component``.

    Uses prefix and positional filtering (Xiao et al., 2008): with tokens sorted by ascending frequency, similar
    sets must share a prefix token that is followed by enough tokens in both. For each token, sets in its largest
    component are indexed but never probe, so pairs within a large component cost nothing. Every join on a token
    is salted to handle skew, since one token may occur in most of the sets.
    """
    prefix_index = stage(_build_prefix_index(sets_df, threshold_percent))
    component_counts = prefix_index.groupBy("token", "component").count()
    largest_component = F.max_by("component", F.struct("count", "component"))
    token_stats = stage(
        component_counts.groupBy("token").agg(
            largest_component.alias("host"), F.sum("count").alias("holders")
        )
    )
    joined = salted_join(
        prefix_index,
        token_stats.drop("holders"),
        ["token"],
        ["node"],
        counts=token_stats.drop("host"),
    )
    probes = stage(joined.filter(F.col("component") != F.col("host")))

    # Apply the size filter once per (token, size, room) group, before joining to individual sets.
    index_side = prefix_index.toDF(
        "other", "other_component", "token", "other_size", "other_room"
    )
    join_keys = ["token", "other_size", "other_room"]
    key_counts = stage(index_side.groupBy(*join_keys).count())
    filtered_probes = salted_join(
        probes, key_counts.drop("count"), ["token"], ["node"]
    ).filter(
        (F.col("other_size") <= F.col("room")) & (F.col("size") <= F.col("other_room"))
    )
    return (
        salted_join(
            index_side, filtered_probes, join_keys, ["other"], counts=key_counts
        )
        .filter(F.col("component") != F.col("other_component"))
        .filter(
            (F.col("other_component") == F.col("host"))
            | (F.col("node") < F.col("other"))
        )
        .select("node", "component", "other", "other_component")
        .distinct()
    )


def _build_prefix_index(sets_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each set's prefix tokens, with ``room``: the maximum size of a similar set first matching on that token.

    Tokens that occur in only one component cannot add to an overlap, so they take up prefix positions
    but are not indexed.
    """
    tokens = sets_df.select(
        "node",
        "component",
        F.size("tokens").alias("size"),
        F.explode_outer("tokens").alias("token"),
    )
    shared_tokens = stage(
        tokens.groupBy("token")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .filter(F.col("frequency") > 1)
    )
    cross_component_tokens = shared_tokens.filter("crosses").drop("crosses")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "token")
    max_overlap = F.col("most_overlap").cast("long")
    max_other_size = F.call_function(
        "div", max_overlap * (100 + threshold_percent), F.lit(threshold_percent)
    ) - F.col("size")
    return (
        salted_join(
            tokens,
            cross_component_tokens,
            ["token"],
            ["node"],
            counts=shared_tokens.drop("crosses"),
        )
        .withColumn("most_overlap", F.row_number().over(frequency_window))
        .filter(max_overlap * 100 >= F.col("size").cast("long") * threshold_percent)
        .select("node", "component", "token", "size", max_other_size.alias("room"))
    )
