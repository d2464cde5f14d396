"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.operators.staging import materialize

_BUCKET_BITS = 16


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``keys``, ``count`` and each named quantile per group, using linear interpolation.

    ``value_col`` must hold 32-bit integers. Rows are counted per value, and the counts are summed into
    buckets by the upper 16 bits. Cumulative counts locate each quantile's bucket, and only those buckets
    are searched. No window partition exceeds 65,536 rows, regardless of group size.
    """
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .select(
            F.struct(*keys).alias("_group"),
            F.shiftright(value_col, _BUCKET_BITS).alias("_bucket"),
            F.col(value_col).alias("_value"),
            "_rows",
        )
    )
    positions = {
        name: (F.col("count") - 1) * probability
        for name, probability in quantiles.items()
    }
    bounding_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy("_group")
    quantile_buckets = (
        histogram.groupBy("_group", "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("count", F.sum("_rows").over(group_window))
        .withColumn("_end", F.sum("_rows").over(group_window.orderBy("_bucket")))
        .filter(reduce(or_, map(_covers_position, bounding_positions)))
        .select(
            "_group",
            "_bucket",
            "count",
            (F.col("_end") - F.col("_rows")).alias("_start"),
        )
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy("_value")
    return (
        histogram.join(quantile_buckets, ["_group", "_bucket"])
        .withColumn("_end", F.col("_start") + F.sum("_rows").over(bucket_window))
        .groupBy("_group", "count")
        .agg(
            *(
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            )
        )
        .select("_group.*", "count", *quantiles)
    )


def _covers_position(position: Column) -> Column:
    """Check whether a 0-based sorted position falls in the range ``[_end - _rows, _end)``."""
    return (position >= F.col("_end") - F.col("_rows")) & (position < F.col("_end"))


def _interpolate_at(position: Column) -> Column:
    lower = F.max(F.when(_covers_position(F.floor(position)), F.col("_value")))
    upper = F.max(F.when(_covers_position(F.ceil(position)), F.col("_value")))
    return lower + (upper - lower) * (position - F.floor(position))
