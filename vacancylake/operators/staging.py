"""Helpers for materializing DataFrames to reliable storage that survives executor loss."""

from __future__ import annotations

import gc
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vacancylake import files
from vacancylake.session import get_checkpoint_root, make_temp_path

# A row takes one word per field, plus one word of overhead.
_WORD_BYTES = 8

# Inputs below this size may have fewer Parquet row groups than there are cores.
_SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with the statistics and metrics observed while writing it."""

    rows: DataFrame
    count: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return _WORD_BYTES * self.count + sum(
            self.column_bytes.values()
        ) <= get_broadcast_threshold(self.rows.sparkSession)

    def only(self, *columns: str) -> MeasuredFrame:
        """Prune the data and its size statistics to ``columns``, which may make it small enough to broadcast."""
        sizes = {name: self.column_bytes[name] for name in columns}
        return replace(self, rows=self.rows.select(*columns), column_bytes=sizes)

    def select(self, *columns: Column | str) -> MeasuredFrame:
        """Project columns, keeping the size statistics. Use only to drop or rename columns, or add fixed-width ones."""
        return replace(self, rows=self.rows.select(*columns))

    def filter(self, condition: Column) -> MeasuredFrame:
        """Filter rows, keeping the original statistics as an upper bound."""
        return replace(self, rows=self.rows.filter(condition))

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast or merge hint based on their measured size, overriding Spark's estimate."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is reused by several branches of a plan."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint a DataFrame, observing its row count, size and any extra ``metrics`` in the same pass.

    Metrics must not contain lambdas, or functions built on them such as ``array_compact``. Spark serializes a
    lambda's last argument with the metrics after its memory has been reused, which can cause a crash.
    """
    observation = Observation()
    size_exprs = {field.name: _variable_length_bytes(field) for field in rows.schema}
    size_metrics = {
        f"_bytes_{name}": F.sum(size)
        for name, size in size_exprs.items()
        if size is not None
    }
    all_metrics = {"_count": F.count("*"), **size_metrics, **metrics}
    checkpointed = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in all_metrics.items())
        )
    )
    stats = observation.get
    column_bytes = {
        name: _WORD_BYTES * stats["_count"] + (stats.get(f"_bytes_{name}") or 0)
        for name in size_exprs
    }
    return MeasuredFrame(
        checkpointed,
        stats["_count"],
        column_bytes,
        {name: stats[name] for name in metrics},
    )


def as_measured(rows: DataFrame | MeasuredFrame) -> MeasuredFrame:
    return rows if isinstance(rows, MeasuredFrame) else materialize_with_metrics(rows)


def stage(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write rows to a temporary Parquet table and read them back.

    Unlike a checkpoint, a table supports pruning and gives the optimizer its actual size, which keeps
    size estimates from compounding across iterations.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark, "stage")
    rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
    rebalanced.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete unreferenced shuffle and checkpoint files.

    Spark only cleans them up after a garbage collection, which it otherwise forces every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def split_into_chunks(rows: DataFrame, key: str, chunk_size: int) -> list[DataFrame]:
    """Hash-partition rows by a unique ``key`` into independently readable chunks of about ``chunk_size`` rows."""
    measured = materialize_with_metrics(rows)
    num_chunks = math.ceil(measured.count / chunk_size)
    if num_chunks <= 1:
        return [measured.rows] * num_chunks
    partitioned = stage(
        measured.rows.withColumn("_portion", F.pmod(F.hash(key), num_chunks)),
        "_portion",
    )
    return [
        partitioned.filter(F.col("_portion") == chunk_id).drop("_portion")
        for chunk_id in range(num_chunks)
    ]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        files.estimate_size_bytes(rows) <= num_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return rows.repartition(num_cores) if is_small else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings or dates, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return collected


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate the bytes that a string, binary or complex field takes beyond its fixed-width word in the row."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.octet_length(F.col(field.name).cast("string")) * 2
    return None
