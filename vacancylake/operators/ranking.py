"""Deduplication, ranking and id assignment. Row selection is applied map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def descending_order(key: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``key`` descending with nulls first, then ``tiebreakers`` ascending with nulls last."""
    return [F.desc_nulls_first(key), *map(F.asc_nulls_last, tiebreakers)]


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows, breaking ties by source partition id so that equal sort keys do not all land in one task."""
    return df.orderBy(*order_by, F.spark_partition_id())


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``rank_col`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, with a 1-based rank in ``rank_col``.

    Spark pushes the rank filter below the shuffle as a window group limit, so each task shuffles
    at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_new_ids(df: DataFrame, existing: DataFrame, id_col: str = "id") -> DataFrame:
    """Assign surrogate ids greater than all existing ids, without a shuffle. The ids are not consecutive.

    The ids are nondeterministic until written, so call this immediately before the write.
    """
    max_id = existing.agg(F.max(id_col)).scalar()
    return df.withColumn(
        id_col, F.zeroifnull(max_id) + 1 + F.monotonically_increasing_id()
    )
