"""Skew-resistant window operations that never require all rows of a key in one task.

Rows are range-partitioned by key and sort order, so a hot key spans many partitions. Each partition is
processed independently. Results are then corrected across partition boundaries using one or two rows per
partition, a table whose size depends on the number of partitions rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacancylake.operators.staging import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows. Boundaries are resampled on every action, so materialize the result before reuse."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row."""
    key, values = F.struct(*keys), F.struct(*columns)
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    partitioned = materialize(
        _range_partition(df, [*keys, *order_by]).withColumn(
            "previous", F.lag(values).over(partition_window)
        )
    )

    last_row = F.max_by(
        F.struct(key.alias("key"), values.alias("values")), F.struct(*keys, *order_by)
    )
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(last_row.alias("_tail"))
        .select(
            "_slice", F.lag("_tail").over(Window.orderBy("_slice")).alias("_handed")
        )
    )
    boundary_values = F.when(F.col("_handed.key") == key, F.col("_handed.values"))
    return partitioned.join(F.broadcast(boundary_rows), "_slice").select(
        *df.columns, F.coalesce("previous", boundary_values).alias("previous")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace ``column`` with its cumulative sum per key. ``order_by`` must have no ties within a key."""
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = materialize(
        _range_partition(df, [*keys, *order_by]).withColumn(
            "_so_far", F.sum(column).over(running_window)
        )
    )
    segment_key = F.struct("_slice", *keys)
    # Only a partition's first key can have started in an earlier partition.
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(F.sum(column).alias("_total"))
        .select(
            segment_key.alias("_piece"),
            (cumulative_total - F.col("_total")).alias("_carried"),
        )
        .filter(F.col("_carried") != 0)
    )
    joined = partitioned.join(
        F.broadcast(offsets), segment_key == F.col("_piece"), "left"
    )
    return joined.withColumn(
        column, F.col("_so_far") + F.zeroifnull("_carried")
    ).select(*df.columns)


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Group each key's rows into sessions, starting a new session after a gap longer than ``max_gap``.

    Rows must have a unique ``id``, which also breaks ties in time. Returns ``id``, ``chain_id`` (the id of
    the session's first row), ``chain_position`` (1-based) and ``chain_size``.
    """
    partition_window = Window.partitionBy("_slice", *keys).orderBy(time_col, "id")
    session_window = Window.partitionBy("_slice", *keys, "_piece")
    local_sessions = materialize(
        _range_partition(df.select("id", time_col, *keys), [*keys, time_col, "id"])
        .withColumn(
            "_piece", _session_head("id", time_col, time_col, partition_window, max_gap)
        )
        .withColumns(
            {
                "_position": F.row_number().over(
                    session_window.orderBy(time_col, "id")
                ),
                "_size": F.count("*").over(session_window),
                "_from": F.min(time_col).over(session_window),
                "_to": F.max(time_col).over(session_window),
            }
        )
    )
    return local_sessions.join(
        F.broadcast(_merge_boundary_sessions(local_sessions, keys, max_gap)),
        "_piece",
        "left",
    ).select(
        "id",
        F.coalesce("_chain", "_piece").alias("chain_id"),
        (F.zeroifnull("_before") + F.col("_position")).alias("chain_position"),
        F.coalesce("_total", "_size").alias("chain_size"),
    )


def _merge_boundary_sessions(
    local_sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge sessions split by partition boundaries. Only a partition's first and last sessions can be affected."""
    segment = F.struct(*keys, "_from", "_piece", "_to", "_size")
    boundary_segments = F.array_distinct(F.array(F.min(segment), F.max(segment)))
    key_window = Window.partitionBy(*keys).orderBy("_from", "_piece")
    session_window = Window.partitionBy(*keys, "_chain")
    cumulative_size = F.sum("_size").over(session_window.orderBy("_from", "_piece"))
    return (
        local_sessions.filter(F.col("_position") == 1)
        .groupBy("_slice")
        .agg(boundary_segments.alias("_pieces"))
        .select(F.inline("_pieces"))
        .withColumn(
            "_chain", _session_head("_piece", "_from", "_to", key_window, max_gap)
        )
        .select(
            "_piece",
            "_chain",
            (cumulative_size - F.col("_size")).alias("_before"),
            F.sum("_size").over(session_window).alias("_total"),
        )
    )


def _session_head(
    id_col: str, start_col: str, end_col: str, window: WindowSpec, max_gap: timedelta
) -> Column:
    """Return the id of the session's first row. Rows within ``max_gap`` of the previous row's end share its session."""
    continues_session = F.col(start_col) <= F.lag(end_col).over(window) + F.lit(max_gap)
    session_start_id = F.when(continues_session, None).otherwise(F.col(id_col))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(session_start_id, ignorenulls=True).over(running_window)
