"""Helpers for daily time series, which have one row per calendar day regardless of source data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_dates(daily_df: DataFrame, min_days: int = 1) -> DataFrame:
    """Add the days missing between the first and last ``date``, with 0 in every other column.

    A series shorter than ``min_days`` is padded at the start to reach that length.
    """
    day = F.col("date")
    series_start = F.least(
        day, F.date_sub(F.max(day).over(Window.partitionBy()), min_days - 1)
    )
    gap_start = F.coalesce(
        F.date_add(F.lag(day).over(Window.orderBy(day)), 1), series_start
    )
    value_columns = [name for name in daily_df.columns if name != "date"]
    return (
        daily_df.withColumn("_gap_start", gap_start)
        .select(
            "*",
            F.explode(F.sequence(F.datediff("_gap_start", day), F.lit(0))).alias(
                "_offset"
            ),
        )
        .select(
            F.date_add(day, F.col("_offset")).alias("date"),
            *(
                F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in value_columns
            ),
        )
    )


def trailing_sum(value: Column | str, days: int | None = None) -> Column:
    """Return a rolling sum over ``days`` rows ending at the current one, or a cumulative sum if ``days`` is None.

    The window is row-based, so the series must have no missing dates.
    """
    frame_start = Window.unboundedPreceding if days is None else 1 - days
    return F.sum(value).over(
        Window.orderBy("date").rowsBetween(frame_start, Window.currentRow)
    )
