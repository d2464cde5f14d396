"""A versioned Parquet table with atomic commits.

Spark writes every change to a new directory. A small version file, committed afterwards, lists the directories
and files that make up the table. A job can therefore read the table it is modifying, a failed job exposes no
partial writes, and nothing is overwritten or deleted. Updates are copy-on-write and rewrite only the affected
files, so reads are always plain scans. A table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from vacancylake import files
from vacancylake.operators.joins import (
    filter_new_rows,
    in_key_range,
    key_range_metrics,
    fetch_by_keys,
    semi_join,
    anti_join,
)
from vacancylake.operators.staging import (
    get_broadcast_threshold,
    materialize_with_metrics,
)
from vacancylake.session import create_literal_df

# The version file records a successful write, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the target table's schema."""


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, as read back from storage."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class _Version:
    """A version manifest. ``parts`` are directory or file paths: relative to the table root, or absolute if external."""

    number: int
    schema: dict[str, Any] | None
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def enforce_schema(rows: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate column names and types against ``schema`` and return the rows with columns in schema order."""
    expected = {column.name: column.dataType.simpleString() for column in schema}
    actual = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'no such column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"rows do not fit {table_name}: {'; '.join(mismatches)}"
        )
    return rows.select(*schema.names)


class Table:
    """A versioned table stored in its own directory.

    Without a declared ``schema``, it uses the schema from the latest ``replace``. ``key`` is required only by
    ``insert_new``, ``upsert``, ``remove`` and ``merge``. A write's keyword arguments are committed atomically
    with its rows as ``notes`` metadata, which jobs use to track what they have applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.key = list(key)
        self._declared = StructType.fromDDL(schema).jsonValue() if schema else None

    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self._current().schema).names

    @property
    def notes(self) -> dict[str, Any]:
        return self._current().notes

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"{self.root} has not been built")
        return self._scan(version, version.parts)

    def sql_name(self) -> str:
        """Register the table as a temp view and return its name. Every write in this session refreshes the view."""
        self.read().createOrReplaceTempView(self._view_name)
        return self._view_name

    def written_since(self, version_number: int) -> DataFrame:
        """Return rows inserted or updated after a version. May include unchanged rows from rewritten files."""
        current = self._current()
        previous_parts = set(self._load(version_number).parts)
        return self._scan(
            current,
            [
                part
                for part in current.parts
                if previous_parts.isdisjoint({part, _get_parent_dir(part)})
            ],
        )

    def has_only_grown_since(self, version_number: int) -> bool:
        """Check whether changes since a version were append-only, so ``written_since`` returns only new rows."""
        return set(self._load(version_number).parts) <= set(self._current().parts)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._publish(self._current())

    def note(self, **notes: Any) -> None:
        """Commit ``notes`` metadata without changing any rows."""
        self._publish(self._current(), notes)

    def start_from(self, source: Table | str) -> None:
        """Create the table as a shallow clone of another table or a Parquet path, without copying data."""
        if isinstance(source, str):
            version = _Version(
                0, self._declared, [files.qualify_path(self.spark, source)]
            )
        else:
            source_version = source._current()
            version = _Version(
                0, source_version.schema, source._paths(source_version.parts)
            )
        self._publish(version)

    def replace(self, rows: DataFrame, **notes: Any) -> WriteResult:
        """Replace the table's contents with ``rows``."""
        version = self._current()
        if self._declared is None:
            version = replace(version, schema=rows.schema.jsonValue())
        parts, write_metrics = self._write(rows, version)
        self._publish(replace(version, parts=parts), notes)
        return WriteResult(self._scan(version, parts), write_metrics["rows"])

    def append(self, rows: DataFrame, **notes: Any) -> WriteResult:
        """Append rows without checking for existing keys."""
        version = self._current()
        parts, write_metrics = self._write(rows, version)
        self._publish(replace(version, parts=version.parts + parts), notes)
        return WriteResult(self._scan(version, parts), write_metrics["rows"])

    def insert_new(self, rows: DataFrame) -> WriteResult:
        """Insert one row for each key not yet in the table. Rows with the same key are treated as duplicates."""
        batch = rows.dropDuplicates(self.key)
        return self.append(
            filter_new_rows(materialize_with_metrics(batch), self.read(), self.key)
            if self._current().parts
            else batch
        )

    def upsert(self, rows: DataFrame, **notes: Any) -> WriteResult:
        """Replace rows with matching keys and insert the rest. ``rows`` must be unique by key.

        Changed rows tend to be spread sparsely over many partitions, so they are rebalanced to avoid small files.
        """
        version = self._current()
        parts, write_metrics = self._write(
            rows.hint("rebalance"), version, **key_range_metrics(self.key[0])
        )
        upserted_df = self._scan(version, parts)
        if parts:
            version = replace(
                version,
                parts=self._parts_without(version, upserted_df, write_metrics) + parts,
            )
        self._publish(version, notes)
        return WriteResult(upserted_df, write_metrics["rows"])

    def remove(self, rows: DataFrame) -> None:
        """Delete existing rows whose key appears in ``rows``."""
        version = self._current()
        keys = materialize_with_metrics(
            rows.select(*self.key), **key_range_metrics(self.key[0])
        )
        if keys.count:
            self._publish(
                replace(
                    version,
                    parts=self._parts_without(version, keys.join_side(), keys.metrics),
                )
            )

    def merge(
        self, rows: DataFrame, aggregations: Mapping[str, Column], **notes: Any
    ) -> None:
        """Aggregate ``rows`` into the existing rows by key, inserting a row for each new key.

        ``aggregations`` maps every non-key column to an aggregate, such as sum or max, that must be safe to
        reapply to its own results. For a large table, only the affected files are rewritten; a small table
        is rewritten in full, which takes a single shuffle.
        """

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_exprs = (
                expr.cast(existing_df.schema[name].dataType).alias(name)
                for name, expr in aggregations.items()
            )
            return df.groupBy(*self.key).agg(*agg_exprs)

        existing_df = self.read()
        if files.estimate_size_bytes(existing_df) <= max(
            get_broadcast_threshold(self.spark), 0
        ):
            self.replace(aggregate_by_key(existing_df.unionByName(rows)), **notes)
        else:
            batch = materialize_with_metrics(
                aggregate_by_key(rows), **key_range_metrics(self.key[0])
            )
            matched_df = fetch_by_keys(
                existing_df.filter(in_key_range(self.key[0], batch.metrics)),
                batch,
                self.key,
            )
            self.upsert(aggregate_by_key(matched_df.unionByName(batch.rows)), **notes)

    def add_column(self, name: str, data_type: DataType, default: str = "NULL") -> bool:
        """Add a column if it does not exist. Existing rows take the value of ``default``, a SQL literal."""
        version = self._current()
        schema = StructType.fromJson(version.schema)
        if name in schema.names:
            return False
        schema.add(name, data_type, metadata={"EXISTS_DEFAULT": default})
        self._publish(replace(version, schema=schema.jsonValue()))
        return True

    def compact(self) -> WriteResult:
        """Rewrite the table as one directory of evenly sized files."""
        return self.replace(self.read().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from older versions and failed writes, for retention cleanup."""
        referenced_dirs = {
            "_versions",
            *(part.partition("/")[0] for part in self._current().parts),
        }
        return self._paths(
            [
                name
                for name in files.names_in(self.spark, self.root)
                if name not in referenced_dirs
            ]
        )

    def _parts_without(
        self, version: _Version, keys: DataFrame, bounds: Mapping[str, Any]
    ) -> list[str]:
        """Rewrite the files containing any of ``keys`` without those rows, and return the updated parts."""
        affected_files = {
            files.from_uri(self.spark, uri)
            for uri in self._files_with(version, keys, bounds)
        }
        if not affected_files:
            return version.parts
        parts, _ = self._write(
            anti_join(self._scan(version, sorted(affected_files)), keys, self.key),
            version,
        )
        affected_dirs = set(map(_get_parent_dir, affected_files))
        resolved_files = set()
        for part, path in zip(version.parts, self._paths(version.parts)):
            parts_by_path = {path: part}
            if path in affected_dirs:
                file_names = (
                    name
                    for name in files.names_in(self.spark, path)
                    if not name.startswith(("_", "."))
                )
                parts_by_path = {
                    f"{path}/{name}": f"{part}/{name}" for name in file_names
                }
            parts += [
                manifest_path
                for full_path, manifest_path in parts_by_path.items()
                if full_path not in affected_files
            ]
            resolved_files |= affected_files & parts_by_path.keys()
        if resolved_files != affected_files:
            raise ValueError(
                f"{self.root} borrows files in nested folders; compact it before changing rows"
            )
        return parts

    def _files_with(
        self, version: _Version, keys: DataFrame, bounds: Mapping[str, Any]
    ) -> list[str]:
        """Find the files that may contain any of ``keys``.

        Ids increase with each load, and each load writes its own files, so the key range prunes most files.
        The scan is skipped for a single-file table, where it is not worth the cost.
        """
        existing_df = self._scan(version, version.parts)
        if (
            len(version.parts) <= 1
            and len(input_files := existing_df.inputFiles()) <= 1
        ):
            return input_files
        candidates_df = existing_df.filter(in_key_range(self.key[0], bounds)).select(
            *self.key, "_metadata.file_path"
        )
        return [
            row.file_path
            for row in semi_join(candidates_df, keys, self.key)
            .select("file_path")
            .distinct()
            .collect()
        ]

    def _scan(self, version: _Version, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not parts:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*self._paths(parts))

    def _write(
        self, rows: DataFrame, version: _Version, **metrics: Column
    ) -> tuple[list[str], dict[str, Any]]:
        """Write to a new directory. Return the new parts (empty if no rows) and metrics, including the ``rows`` count."""
        output_dir = f"{version.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        metric_exprs = (
            expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
        )
        validated_df = enforce_schema(
            rows, StructType.fromJson(version.schema), self.root
        )
        validated_df.observe(observation, *metric_exprs).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS
        ).parquet(f"{self.root}/{output_dir}")
        write_metrics = observation.get
        return [output_dir] if write_metrics["rows"] else [], write_metrics

    def _paths(self, parts: Sequence[str]) -> list[str]:
        root = files.qualify_path(self.spark, self.root)
        return [part if ":" in part else f"{root}/{part}" for part in parts]

    @property
    def _view_name(self) -> str:
        return (
            "table_"
            + hashlib.sha256(
                files.qualify_path(self.spark, self.root).encode()
            ).hexdigest()[:16]
        )

    def _current(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids listing them."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._load(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _load(self, version_number: int) -> _Version:
        if version_number == 0:
            return _Version(0, self._declared)
        return _Version(
            **json.loads(
                files.read_bytes(self.spark, self._version_file(version_number))
            )
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self.root}/_versions/{version_number:08d}.json"

    def _publish(self, version: _Version, notes: dict[str, Any] | None = None) -> None:
        """Commit any changes as the next version. If two writers start from the same version, the second fails."""
        updated_version = replace(version, notes=version.notes | (notes or {}))
        if version.number and updated_version == self._current():
            return
        next_version = replace(updated_version, number=version.number + 1)
        files.publish(
            self.spark,
            self._version_file(next_version.number),
            [json.dumps(asdict(next_version)).encode()],
        )
        if self.spark.catalog.tableExists(self._view_name):
            self.sql_name()


def _get_parent_dir(path: str) -> str:
    return path.rpartition("/")[0]
