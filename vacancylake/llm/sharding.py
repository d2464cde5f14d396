"""Deterministic shuffling into evenly sized shards, using a Feistel permutation of the row numbers.

Rows are numbered in key order. A seeded permutation maps each row number to a position, and positions are
assigned to shards round-robin. The permutation is stateless and invertible, so a training job can compute
which row is in any shard and slot, and changing the seed reshuffles without renumbering.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.once import evaluate_once
from vacancylake.operators.staging import materialize_with_metrics, stage

_FEISTEL_ROUNDS = 8

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, count)``.

    Each number is split into two digits in base ``ceil(sqrt(count))``. Each round adds a hash of one digit to
    the other and swaps them (Black and Rogaway, 2002). Out-of-range results are handled by cycle walking:
    the permutation is reapplied until the result is below ``count``.
    """

    count: int
    seed: int = 0

    def forward(self, number: Column) -> Column:
        def apply_round(digits: Column, round_key: Column) -> Column:
            return _make_digit_pair(
                digits.low,
                F.pmod(digits.high + self._noise(round_key, digits.low), self._side),
            )

        return self._walk(number, range(_FEISTEL_ROUNDS), apply_round)

    def backward(self, position: Column) -> Column:
        def invert_round(digits: Column, round_key: Column) -> Column:
            return _make_digit_pair(
                F.pmod(digits.low - self._noise(round_key, digits.high), self._side),
                digits.high,
            )

        return self._walk(position, range(_FEISTEL_ROUNDS)[::-1], invert_round)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.count, 1) - 1) + 1

    def _noise(self, round_key: Column, digit: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_key, digit), self._side
        )

    def _walk(
        self,
        number: Column,
        round_keys: Sequence[int],
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def permute(value: Column) -> Column:
            initial = _make_digit_pair(
                F.call_function("div", value, F.lit(self._side)), value % self._side
            )
            return F.aggregate(
                F.lit(list(round_keys)),
                initial,
                round_fn,
                lambda digits: digits.high * self._side + digits.low,
            )

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self.count, value).otherwise(permute(value))

        # Cycle walking never revisits an out-of-range value, so the number of such values bounds the iterations.
        iterations = F.array_repeat(F.lit(0), self._side**2 - self.count)
        return evaluate_once(
            permute(number.cast("long")),
            lambda value: F.when(value < self.count, value).otherwise(
                F.aggregate(iterations, value, permute_if_out_of_range)
            ),
        )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are contiguous within each shard.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on the input
    partitioning. Null keys sort first, and ties are broken by a hash of the row. Every row gets a unique position,
    regardless of its text and including duplicates. Existing ``shard`` and ``slot`` columns are overwritten and
    all others are preserved. With fewer rows than shards, including empty input, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard at least")
    numbered, row_count = _add_global_row_numbers(df, key)
    position = F.col("position")
    sharded_row = (
        F.col("row")
        .withField("shard", (position % num_shards).cast("int"))
        .withField("slot", F.call_function("div", position, F.lit(num_shards)))
    )
    positions = numbered.select(
        "row",
        FeistelPermutation(row_count, seed).forward(F.col("number")).alias("position"),
    )
    return positions.select(sharded_row.alias("row")).select("row.*")


def row_number_at(
    shard: Column, slot: Column, row_count: int, num_shards: int, seed: int = 0
) -> Column:
    """Invert ``assign_shards``: return the zero-based row number, in key order, for a shard and slot."""
    return FeistelPermutation(row_count, seed).backward(slot * num_shards + shard)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _make_digit_pair(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def _add_global_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a DataFrame of each ``row`` struct and its global ``number``, along with the total row count.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    Duplicate rows are interchangeable, so their input partition id can break ties, which reduces skew.
    """
    row_structs = df.select(F.struct("*").alias("row"))
    sort_keys = [F.col("row")[key], F.xxhash64(F.col("row").cast("string"))]
    partitioned = stage(
        row_structs.repartitionByRange(*sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("slice", F.shiftright("place", _ROW_OFFSET_BITS))
    offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    partition_offsets = materialize_with_metrics(
        partitioned.groupBy("slice").count().withColumn("before", offset),
        total=F.sum("count"),
    )
    row_number = F.col("before") + F.col("place").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
    numbered = partitioned.join(F.broadcast(partition_offsets.rows), "slice").select(
        "row", row_number.alias("number")
    )
    return numbered, partition_offsets.metrics["total"] or 0
