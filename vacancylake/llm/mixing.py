"""Sample sources to target token counts, where a document may belong to several sources.

Token counts are aggregated by membership pattern (a document's set of sources). A minimum-cost flow allocates
each pattern's tokens to the source quotas. Each additional epoch over a pattern costs more than the last, so
nothing is repeated while unused text could fill the quota, and no document counts toward two sources at once.
Whole documents are then sampled in a seeded order. The result is a small table of rank ranges in that order,
so applying a mix does not shuffle any text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.llm.flow import min_cost_max_flow
from vacancylake.llm.texts import word_count
from vacancylake.operators.staging import collect_bounded, materialize, stage
from vacancylake.session import create_literal_df, get_shuffle_partitions

Source = str | None

# The flow is solved on the driver with one row per pattern, so inputs with more patterns are rejected.
# This also bounds the broadcast range table: a few ranges per pattern, regardless of document count.
MAX_PATTERNS = 100_000

# Number of times a pattern's per-token cost increases within one epoch.
_COST_STEPS = 4


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source, weight in sorted(
        positive_weights.items(), key=lambda entry: sizes[entry[0]] / entry[1]
    ):
        target = min(
            remaining_budget * weight / remaining_weight, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - weight
    return targets


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``routed`` holds the tokens allocated per source, which may be below target if sources overlap."""

    routed: Mapping[Source, int]
    ranges: DataFrame
    pattern: Column
    rank: Column

    def with_draws(self, documents: DataFrame) -> DataFrame:
        """Add a ``drawn_for`` array with the source of each sampled copy, empty if the document is not sampled."""
        row_with_draws = F.col("row").withField("drawn_for", F.col("drawn_for"))
        return (
            self._draws(documents).select(row_with_draws.alias("row")).select("row.*")
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, preserving all columns."""
        return (
            self._draws(documents).select("row", F.explode("drawn_for")).select("row.*")
        )

    def _draws(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(
            F.struct("*").alias("row"),
            self.pattern.alias("pattern"),
            self.rank.alias("rank"),
        )
        matching_ranges = F.filter(
            "ranges",
            lambda bounds: F.col("rank").between(bounds.lowest, bounds.highest),
        )
        drawn_for = F.coalesce(matching_ranges.getField("source"), F.array()).alias(
            "drawn_for"
        )
        return rows.join(F.broadcast(self.ranges), "pattern", "left").select(
            "row", drawn_for
        )


class SourcePool:
    """The documents available for mixing, with token counts aggregated by membership pattern.

    ``sources`` is an array of names and defaults to the ``source`` column; null is a valid name, and a document
    with a null or empty array is never sampled. ``size`` is the token count and defaults to the word count of
    ``text``, or 0 for a null text. Duplicate rows all count, and are sampled or skipped together. The order depends
    only on ``seed``, ``doc_id`` and ``text``, so results are deterministic regardless of partitioning. Texts are
    never split or truncated. Other columns are ignored, and empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        source_names = (F.array("source") if sources is None else sources).cast(
            "array<string>"
        )
        token_count = F.zeroifnull(word_count("text") if size is None else size).cast(
            "long"
        )
        self._pattern = F.to_json(
            F.sort_array(F.array_distinct(F.coalesce(source_names, F.array())))
        )
        self._rank = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._sized = stage(
            documents.select(self._pattern, self._rank, token_count).toDF(
                "pattern", "rank", "size"
            )
        )
        totals = self._sized.groupBy("pattern").agg(F.sum("size"))
        self._supply = dict(
            sorted(collect_bounded(totals, MAX_PATTERNS, "membership patterns"))
        )

    @property
    def sizes(self) -> dict[Source, int]:
        """The token count per source. A document counts toward each of its sources."""
        sizes: dict[Source, int] = defaultdict(int)
        for pattern, token_count in self._supply.items():
            for source in json.loads(pattern):
                sizes[source] += token_count
        return dict(sizes)

    def mix(self, targets: Mapping[Source, float], max_epochs: int) -> Mix:
        """Build the mix closest to ``targets`` that samples each document at most ``max_epochs`` times.

        The tokens a source samples from a pattern differ from its allocation by at most one document's size.
        """
        patterns = {tuple(json.loads(pattern)): pattern for pattern in self._supply}
        supply_tiers = [
            (
                step,
                sources,
                self._supply[pattern] * (step + 1) // _COST_STEPS
                - self._supply[pattern] * step // _COST_STEPS,
            )
            for sources, pattern in patterns.items()
            for step in range(max_epochs * _COST_STEPS)
        ]
        flow = min_cost_max_flow(
            supply_tiers, {source: round(target) for source, target in targets.items()}
        )

        # Treat a pattern's documents as one token sequence, repeated per epoch, and give its sources consecutive ranges.
        token_ranges = []
        offsets = defaultdict(int)
        allocated = dict.fromkeys(targets, 0)
        for (sources, source), amount in flow.items():
            pattern = patterns[sources]
            start = offsets[pattern]
            epoch_size = self._supply[pattern]
            for epoch in range(
                start // epoch_size, (start + amount - 1) // epoch_size + 1
            ):
                token_ranges.append(
                    (
                        pattern,
                        epoch,
                        source,
                        start - epoch * epoch_size,
                        start + amount - epoch * epoch_size,
                    )
                )
            offsets[pattern] += amount
            allocated[source] += amount
        return Mix(
            allocated,
            materialize(self._rank_ranges(token_ranges)),
            self._pattern,
            self._rank,
        )

    def _rank_ranges(
        self, token_ranges: list[tuple[str, int, Source, int, int]]
    ) -> DataFrame:
        """Convert token ranges to rank ``ranges`` per pattern, assigning each document by its midpoint offset."""
        schema = "pattern string, epoch int, source string, start long, end long"
        token_ranges_df = create_literal_df(
            self._sized.sparkSession, token_ranges, schema
        )
        doubled_midpoint = F.col("doubled_middle")
        return (
            _with_midpoint_offsets(self._sized)
            .join(F.broadcast(token_ranges_df), "pattern")
            .filter(
                (doubled_midpoint >= 2 * F.col("start"))
                & (doubled_midpoint < 2 * F.col("end"))
            )
            .groupBy("pattern", "epoch", "source")
            .agg(F.min("rank").alias("lowest"), F.max("rank").alias("highest"))
            .groupBy("pattern")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("epoch", "source", "lowest", "highest"))
                ).alias("ranges")
            )
        )


def _with_midpoint_offsets(document_sizes: DataFrame) -> DataFrame:
    """Compute twice each document's midpoint token offset within its pattern, ordered by rank.

    Ranks are hashes, so their leading bits split even the largest pattern into evenly sized buckets. The offset
    combines a running total within each bucket with a running total across buckets.
    """
    bucket_bits = (4 * get_shuffle_partitions(document_sizes.sparkSession)).bit_length()
    bucketed = document_sizes.withColumn(
        "slice", F.shiftright("rank", 64 - bucket_bits)
    )
    size = F.sum("size").alias("size")
    bucket_offset = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("slice")
    ) - F.col("size")
    buckets = (
        bucketed.groupBy("pattern", "slice")
        .agg(size)
        .select("pattern", "slice", bucket_offset.alias("before"))
    )
    end_offset = F.col("before") + F.sum("size").over(
        Window.partitionBy("pattern", "slice").orderBy("rank")
    )
    return (
        bucketed.groupBy("pattern", "slice", "rank")
        .agg(size)
        .join(buckets, ["pattern", "slice"])
        .select(
            "pattern", "rank", (2 * end_offset - F.col("size")).alias("doubled_middle")
        )
    )
