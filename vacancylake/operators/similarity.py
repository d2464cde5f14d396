"""Similarity joins that generate candidates from blocking keys instead of comparing all pairs.

Each row is exploded into its keys. Spark's size estimates ignore this fan-out, so the joins use merge hints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.joins import lookup
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.session import get_shuffle_partitions

# Sets up to this size are matched by enumerating their 2 ** size subsets.
MAX_ENUMERATED_SET_SIZE = 12

# Larger sets are matched with MinHash LSH. Within a band, each additional hash subdivides the previous buckets.
_NUM_BANDS = 24
_HASHES_PER_BAND = 5

# Floating-point tolerance, so that a product such as 0.7 * 10 is not rounded up to the next integer.
_EPSILON = 1e-9


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the distinct row pairs whose strings are within Levenshtein distance 1, with their ``distance``.

    Such strings are equal after deleting at most one code point from each, so deletion variants are the join key.
    """

    def explode_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
        text, index = F.col(text_col), F.col("_cut")
        variant = F.concat(F.left(text, index), F.substr(text, index + 2))
        return (
            df.withColumn("_cut", F.explode(F.sequence(F.lit(0), F.length(text))))
            .filter(
                (index == 0)
                | (
                    F.substr(text, index, F.lit(1))
                    != F.substr(text, index + 1, F.lit(1))
                )
            )
            .select(*df.columns, F.xxhash64(variant).alias("_variant"))
        )

    return (
        explode_deletion_variants(left, left_col)
        .join(explode_deletion_variants(right, right_col).hint("merge"), "_variant")
        .drop("_variant")
        .distinct()
        .withColumn("distance", F.levenshtein(left_col, right_col))
        .filter(F.col("distance") <= 1)
    )


def find_top_matches(
    df: DataFrame,
    k: int,
    threshold: float,
    max_enumerated: int = MAX_ENUMERATED_SET_SIZE,
) -> DataFrame:
    """Find the ``k`` most similar targets for each source, with a Jaccard similarity of at least ``threshold``.

    ``df`` has a unique ``id``, ``is_target`` and ``items``, a sorted, non-empty set. Returns ``id``,
    ``match_rank``, ``target_id`` and the exact ``similarity``. The search is exact among sets of up to
    ``max_enumerated`` items. For pairs with a larger set it is approximate, and recall rises with similarity.

    Sources with identical sets are deduplicated before matching, and only ``k`` identical targets are needed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_target = F.col("is_target")
    size = F.col("size")
    ranked = top_n_per_key(df, ["is_target", "items"], ["id"], k, "copy")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sets = materialize_with_metrics(
        ranked.filter(is_target | (F.col("copy") == 1))
        .select("id", "is_target", "items", F.array_size("items").alias("size"))
        .repartition(num_partitions, "id"),
        long_sets=F.count_if(size > max_enumerated),
    )

    candidates = _find_subset_candidates(
        sets.rows.filter(size <= max_enumerated), k, threshold, max_enumerated
    )
    if sets.metrics["long_sets"]:
        candidates = candidates.unionByName(
            find_minhash_candidates(sets.rows, k, threshold, max_enumerated)
        )
    pairs = (
        candidates.filter(F.col("similarity") >= threshold)
        .repartition(num_partitions, "source_id")
        .groupBy("source_id", "target_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = top_n_per_key(
        pairs, ["source_id"], [F.desc("similarity"), "target_id"], k, "match_rank"
    )
    matches_by_set = top_matches.join(
        sets.rows.select(F.col("id").alias("source_id"), "items"), "source_id"
    )
    matched = lookup(df.filter(~is_target), matches_by_set, ["items"], ["id"])
    return matched.select("id", "match_rank", "target_id", "similarity")


def _find_subset_candidates(
    sets: DataFrame, k: int, threshold: float, max_set_size: int
) -> DataFrame:
    """Generate candidate pairs among small sets, in time linear in the number of sets.

    Each set is indexed by every subset that could be its intersection with a match. Among the targets
    containing a subset, the smallest are the most similar to any source with that intersection, so
    pruning to ``k`` of them is lossless. A pair matched on only part of its true intersection has its
    similarity underestimated, but is then also outranked by ``k`` other targets.
    """
    mask = F.col("_mask")
    seeds = {"_signature_a": 1, "_signature_b": 2}
    item_hashes = {
        f"{name}_{index}": F.xxhash64(F.lit(seed), F.get("items", index))
        for name, seed in seeds.items()
        for index in range(max_set_size)
    }

    def build_signature(name: str) -> Column:
        masked_hashes = (
            F.col(f"{name}_{index}") * F.getbit(mask, F.lit(index))
            for index in range(max_set_size)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), masked_hashes).alias(name)

    subsets = (
        sets.withColumns(item_hashes)
        .withColumn(
            "_mask", F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size) - 1")))
        )
        .filter(F.bit_count(mask) >= _min_overlap(threshold))
        .select(
            "id",
            "is_target",
            "size",
            F.bit_count(mask).alias("shared"),
            *map(build_signature, seeds),
        )
    )
    top_targets = top_n_per_key(
        subsets.filter("is_target"), list(seeds), ["size", "id"], k, "place"
    )
    sources = _alias_join_side(
        "source", subsets.filter(~F.col("is_target")), *seeds, "shared"
    )
    return _score_pairs(
        sources.join(
            _alias_join_side("target", top_targets, *seeds).hint("merge"), list(seeds)
        ),
        F.col("shared"),
    )


def find_minhash_candidates(
    sets: DataFrame, k: int, threshold: float, max_enumerated: int
) -> DataFrame:
    """Generate scored candidate pairs with MinHash LSH where at least one set is too large to enumerate.

    Each bucket is sampled down to ``k`` targets and subdivided by the band's next hash, so as the number of
    targets grows, a source finds its best matches in deeper, more selective buckets.
    Leaf buckets are not subdivided, so they keep all their targets.
    """
    size = F.col("size")
    is_large = F.col("size") > max_enumerated
    eligible = sets.filter(size >= threshold * (max_enumerated + 1) - _EPSILON)

    def compute_minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("items", lambda item: F.xxhash64("band", F.lit(seed), item))
        )

    depths = range(1, _HASHES_PER_BAND + 1)
    prefix_hashes = F.array(
        *(F.xxhash64(F.slice("minhashes", 1, depth)) for depth in depths)
    )
    buckets = (
        eligible.withColumn("band", F.explode(F.lit(list(range(_NUM_BANDS)))))
        .withColumn("minhashes", F.array(*map(compute_minhash, depths)))
        .select("*", F.posexplode(prefix_hashes).alias("splits", "bucket"))
    )
    join_keys = ["bucket", "long_target"]
    targets = buckets.filter("is_target").select(
        "id", "size", "bucket", "splits", is_large.alias("long_target")
    )
    is_leaf = F.col("splits") == _HASHES_PER_BAND - 1
    sampled = top_n_per_key(
        targets.filter(~is_leaf),
        join_keys,
        [F.xxhash64("id", "bucket"), "id"],
        k,
        "place",
    )
    lsh_index = sampled.drop("place").unionByName(targets.filter(is_leaf))
    probes = buckets.filter(~F.col("is_target"))
    probes = probes.withColumn(
        "long_target", F.explode(F.array_distinct(F.array(F.lit(True), ~is_large)))
    )
    pairs = lookup(
        _alias_join_side("source", probes, *join_keys),
        _alias_join_side("target", lsh_index, *join_keys),
        join_keys,
        ["source_id"],
    ).filter(
        F.least("source_size", "target_size")
        >= threshold * F.greatest("source_size", "target_size") - _EPSILON
    )

    def select_items(side: str) -> DataFrame:
        return eligible.select(
            F.col("id").alias(f"{side}_id"), F.col("items").alias(f"{side}_items")
        )

    pairs_with_items = (
        pairs.drop(*join_keys)
        .distinct()
        .join(select_items("source"), "source_id")
        .join(select_items("target"), "target_id")
    )
    return _score_pairs(
        pairs_with_items,
        F.array_size(F.array_intersect("source_items", "target_items")),
    )


def _min_overlap(threshold: float) -> Column:
    return F.ceil(F.col("size") * threshold - _EPSILON)


def _alias_join_side(side: str, sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(
        F.col("id").alias(f"{side}_id"), F.col("size").alias(f"{side}_size"), *columns
    )


def _score_pairs(pairs: DataFrame, intersection_size: Column) -> DataFrame:
    similarity = intersection_size / (
        F.col("source_size") + F.col("target_size") - intersection_size
    )
    return pairs.select("source_id", "target_id", similarity.alias("similarity"))
