"""Joins that broadcast a side based on its measured size, and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.staging import (
    MeasuredFrame,
    as_measured,
    materialize_with_metrics,
)
from vacancylake.session import get_shuffle_partitions

# Bloom filter sizing: bits per key, stored in 64-bit words and capped at 16 MiB in total.
_BLOOM_BITS_PER_KEY = 32
_MAX_BLOOM_WORDS = 2**21


def lookup(
    facts: DataFrame,
    dimension: DataFrame | MeasuredFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts with a potentially skewed join key to a dimension with few rows per key.

    ``salt_columns`` names fact columns that vary within a key. ``how`` is an inner or any left join type.
    """
    measured = as_measured(dimension)
    if measured.fits_broadcast:
        return facts.join(measured.join_side(), list(on), how)
    return salted_join(facts, measured.rows, on, salt_columns, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each key in proportion to its share of the fact rows.

    A hot key exceeds one partition's share, so there are fewer hot keys than partitions and they can
    always be broadcast. The salt is a hash, so it is deterministic across task retries. Counting the facts
    takes an extra scan unless ``counts`` is provided, with the join keys followed by their row count.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    join_key = F.struct(*on)
    counts = (facts.groupBy(*on).count() if counts is None else counts).toDF(
        *on, "_rows"
    )
    # Each salt value replicates the key's dimension rows, so cap the number of salts at the key's fact count.
    num_salts = F.least(
        "_rows",
        F.ceil(F.col("_rows") * num_partitions / counts.agg(F.sum("_rows")).scalar()),
    )
    hot_keys = materialize_with_metrics(
        counts.select(join_key.alias("_hot"), num_salts.alias("_ways")).filter(
            F.col("_ways") > 1
        )
    )
    if not hot_keys.count:
        return facts.join(dimension.hint("merge"), list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys.rows), join_key == F.col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_ways")

    salt_factor = F.coalesce("_ways", F.lit(1))
    left = add_salt(facts, F.pmod(F.xxhash64(*salt_columns), salt_factor))
    right = add_salt(dimension, F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key occurs in ``right``."""
    return _filter_by_key(left, right, on, "left_semi")


def fetch_by_keys(
    table: DataFrame, lookup_keys: MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` that match ``lookup_keys``. A small batch is broadcast to avoid a shuffle."""
    return semi_join(table, lookup_keys.only(*on).join_side(), on)


def key_range_metrics(key: str) -> dict[str, Column]:
    """Return the min and max aggregates of a batch that ``in_key_range`` uses as bounds."""
    return {"lowest": F.min(key), "highest": F.max(key)}


def in_key_range(key: str, bounds: Mapping[str, Any]) -> Column:
    """Build a range predicate for file skipping that matches every key in a batch, including null."""
    return F.col(key).between(bounds["lowest"], bounds["highest"]) | F.col(key).isNull()


def fetch_by_id(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Return the rows with the given ids. Ids increase over time, so a range filter lets the scan skip older files."""
    lookup_keys = materialize_with_metrics(ids.select(key), **key_range_metrics(key))
    pruned = table.filter(
        F.col(key).between(
            lookup_keys.metrics["lowest"], lookup_keys.metrics["highest"]
        )
    )
    candidates = (
        pruned
        if lookup_keys.fits_broadcast
        else apply_bloom_filter(pruned, lookup_keys, [key])
    )
    return candidates.join(lookup_keys.join_side(), key, "left_semi")


def prefilter_for_join(
    table: DataFrame, batch: MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the rows that may match ``batch`` without shuffling it. False positives are possible."""
    return (
        fetch_by_keys(table, batch, on)
        if batch.only(*on).fits_broadcast
        else apply_bloom_filter(table, batch, on)
    )


def apply_bloom_filter(
    table: DataFrame, lookup_keys: MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` with a Bloom filter built from ``lookup_keys``, at a false positive rate of about 0.1%.

    Intended for key sets that are too large to broadcast. The filter size is capped, so the false positive
    rate rises beyond a few million keys.
    """
    num_words = min(lookup_keys.count * _BLOOM_BITS_PER_KEY // 64 + 1, _MAX_BLOOM_WORDS)
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, num_words)
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = (
        lookup_keys.rows.select(
            *(F.col(name).cast(table.schema[name].dataType) for name in on)
        )
        .select(word_index.alias("word"), mask.alias("bits"))
        .union(lookup_keys.rows.sparkSession.range(num_words).select("id", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return table.filter(
        F.get(bloom_filter.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
    )


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key does not occur in ``right``."""
    return _filter_by_key(left, right, on, "left_anti")


def filter_new_rows(
    batch: MeasuredFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key does not yet exist in the much larger ``table``."""
    return anti_join(batch.rows, prefilter_for_join(table.select(*on), batch, on), on)


def _filter_by_key(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe semi or anti join."""
    right_keys = right.select(*(F.col(name).alias(f"_other_{name}") for name in on))
    return left.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in on],
        how,
    )
