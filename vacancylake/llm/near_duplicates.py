"""Detect near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Tensoring (Andoni and Indyk, 2006) computes a
small set of half keys and uses each pair of them as the key of one table, so the number of minhashes
grows only with the square root of the number of tables.

Buckets are never expanded into all pairs, since a single bucket may hold a third of the corpus:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with one hub (representative) per bucket, which resolves nearly all groups.
3. Run an exact filter on buckets that still span several components to find the remaining edges.

Every edge is verified by exact comparison of the two documents' full shingle sets. Joins on a digest, key or
hub are salted to handle skew, so a large group is spread across tasks in proportion to its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.id_sets import IdSet
from vacancylake.llm.prefix_pairs import find_cross_component_candidates
from vacancylake.llm.texts import (
    split_lowercase_words,
    select_id_and_text,
    generate_odd_multipliers,
    make_rowwise_udf,
    hash_ngrams,
    utf8,
    hash_words,
)
from vacancylake.operators.graph import connected_components
from vacancylake.operators.joins import lookup, salted_join
from vacancylake.operators.staging import stage

# Number of shingles permuted per batch, which bounds memory use for very long texts.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = split_lowercase_words(text)
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, text: bytes, other_text: bytes) -> bool:
        shingles = self.shingles(text)
        other_shingles = self.shingles(other_text)
        overlap = len(shingles & other_shingles)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(shingles) + len(other_shingles) - overlap
        )


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with ``half_keys`` half keys of ``minhashes_per_half`` minhashes each, and one table per pair.

    The defaults build 496 tables from 128 minhashes instead of 3,968. The false negative rate is about one in
    a million for pairs with a similarity of exactly 0.8, and far lower above that.
    """

    half_keys: int = 32
    minhashes_per_half: int = 4

    @property
    def tables(self) -> int:
        return math.comb(self.half_keys, 2)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two documents collide in no table, i.e. at most one half key matches."""
        match_probability = similarity**self.minhashes_per_half
        return (1 - match_probability) ** (self.half_keys - 1) * (
            1 - match_probability + self.half_keys * match_probability
        )


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Texts that
    are null or have no words never match. Rows with a null id never match either, and are kept with a null
    component. Rows that share an id are one document, which can match on any of its texts. The threshold is
    inclusive. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents).withColumn("text", utf8("text"))
    signatures = stage(
        texts.select("doc_id", _signature(config, bands).alias("signed")).select(
            "doc_id", "signed.*"
        )
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    distinct_sets = stage(
        signatures.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.any_value("halves").alias("halves"),
            F.count("*").alias("copies"),
        )
    )
    hub_pairs = stage(_pair_with_bucket_hubs(_build_lsh_keys(distinct_sets)))
    candidates = IdSet(
        hub_pairs.select(F.explode(F.array("node", "hub")).alias("doc_id"))
    )
    components = _find_components(
        hub_pairs, stage(candidates.keep(texts).distinct().toDF("node", "text")), config
    )

    digest_components = distinct_sets.join(components, "node", "left")
    digest_components = digest_components.select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    digest_counts = distinct_sets.select("digest", "copies")
    return (
        salted_join(
            signatures.filter(is_eligible),
            digest_components,
            ["digest"],
            ["doc_id"],
            counts=digest_counts,
        )
        .select("doc_id", "n_shingles", F.col("component").alias("component_id"))
        .union(signatures.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return IdSet(
        near_duplicate_groups(documents, config, bands).filter(~F.col("kept"))
    ).drop(documents)


def _shingle_hashes(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    hashes = hash_words(split_lowercase_words(text))
    return np.unique(hash_ngrams(hashes, multipliers[: len(hashes)]))


def _signature(config: SimilarityConfig, bands: TensoredBands) -> Column:
    """Compute a text's distinct shingle count, shingle set digest and half keys."""
    word_multipliers = generate_odd_multipliers("word", config.shingle_words)
    permutations = generate_odd_multipliers(
        "minhash", bands.half_keys * bands.minhashes_per_half
    ).astype(np.uint32)
    # Each minhash has its own multiplier, so half keys at different positions do not collide.
    minhash_multipliers = generate_odd_multipliers("half key", len(permutations))

    def compute_signature(text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = _shingle_hashes(text, word_multipliers)
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        minhashes = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            minhashes = np.minimum(
                minhashes,
                (
                    hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                ).min(axis=0),
            )
        half_keys = (
            (minhashes * minhash_multipliers).reshape(bands.half_keys, -1).sum(axis=1)
        )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            half_keys.view(np.int64),
        )

    return make_rowwise_udf(
        compute_signature, "n_shingles long, digest binary, halves array<long>"
    )("text")


def _build_lsh_keys(distinct_sets: DataFrame) -> DataFrame:
    """Return ``node``, ``centrality`` and the bucket ``key`` for each table in which the node may collide.

    A half key that is unique to one document cannot be part of a shared key, so it is filtered out before
    half keys are paired. This leaves most documents with no keys.
    """
    half_keys = distinct_sets.select("node", F.explode("halves").alias("half"))
    shared_half_keys = stage(
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    tie_breaker = F.pmod(F.xxhash64("node"), 2**20)
    nodes = stage(
        salted_join(
            half_keys, shared_half_keys, ["half"], ["node"], counts=shared_half_keys
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            (F.shiftleft(F.sum("holders"), 20) + tie_breaker).alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )
    remaining_half_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    return (
        nodes.select("*", F.posexplode("halves").alias("place", "first"))
        .select(
            "node",
            "centrality",
            "first",
            F.explode(remaining_half_keys).alias("second"),
        )
        .select("node", "centrality", F.xxhash64("first", "second").alias("key"))
    )


def _pair_with_bucket_hubs(lsh_keys: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each of its buckets, setting ``crowded`` if any has over two members.

    The hub is the member with the most frequent half keys. In a group of edited copies this is the
    original, which is similar to most of them and is the hub in all of its tables.
    """
    buckets = lsh_keys.groupBy("key").agg(
        F.max_by("node", "centrality").alias("hub"), F.count("*").alias("members")
    )
    buckets = stage(buckets.filter(F.col("members") > 1))
    return (
        salted_join(lsh_keys, buckets, ["key"], ["node"], counts=buckets.drop("hub"))
        .filter(F.col("node") != F.col("hub"))
        .groupBy("node", "hub")
        .agg(F.bool_or(F.col("members") > 2).alias("crowded"))
    )


def _find_components(
    hub_pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every candidate ``node``."""
    hub_components = connected_components(
        _verify_candidate_pairs(
            hub_pairs.select("node", F.col("hub").alias("other")), texts, config
        )
    )
    node_components = (
        texts.select("node").distinct().join(hub_components, "node", "left")
    )
    node_components = stage(
        node_components.select(
            "node", F.coalesce("component", "node").alias("component")
        )
    )

    unresolved = stage(
        texts.join(_find_split_bucket_members(hub_pairs, node_components), "node")
    )
    word_multipliers = generate_odd_multipliers("word", config.shingle_words)
    tokens = make_rowwise_udf(
        lambda text: _shingle_hashes(text, word_multipliers).view(np.int64),
        "array<long>",
    )("text")
    pairs = find_cross_component_candidates(
        unresolved.select("node", "component", tokens.alias("tokens")), config.percent
    )
    component_edges = _verify_candidate_pairs(
        stage(pairs), unresolved.select("node", "text"), config
    )
    component_edges = component_edges.select("component", "other_component").toDF(
        "node", "other"
    )
    merged = node_components.join(
        connected_components(component_edges).toDF("component", "merged"),
        "component",
        "left",
    )
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


def _find_split_bucket_members(
    hub_pairs: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return ``node`` and ``component`` for members of a hub's ``crowded`` buckets, if they span several components."""
    hub_members = (
        hub_pairs.filter("crowded")
        .select("hub", F.explode(F.array("node", "hub")).alias("node"))
        .distinct()
    )
    split_hubs = (
        hub_members.join(node_components, "node")
        .groupBy("hub")
        .agg((F.min("component") < F.max("component")).alias("is_divided"))
        .filter("is_divided")
    )
    return node_components.join(
        lookup(hub_members, split_hubs, ["hub"], ["node"]).select("node").distinct(),
        "node",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs that meet the similarity threshold. ``pairs`` is evaluated twice."""
    other_texts = texts.toDF("other", "other_text")
    pair_counts = pairs.groupBy("other").count()
    text_pairs = salted_join(
        pairs.join(texts, "node"), other_texts, ["other"], ["node"], counts=pair_counts
    )
    return text_pairs.filter(
        make_rowwise_udf(config.links, "boolean")("text", "other_text")
    ).select(*pairs.columns)
