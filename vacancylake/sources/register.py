"""Read sponsor register downloads, which are landed as a header and raw CSV records."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.once import complex_literal
from vacancylake.functions.text import null_to_empty
from vacancylake.operators.staging import collect_bounded, repartition_if_small
from vacancylake.schemas import HTTP_OK
from vacancylake.session import create_literal_df

# Maps register column names to their CSV headers.
COLUMN_HEADERS = {
    "organisation": "Organisation Name",
    "town": "Town/City",
    "county": "County",
    "type_rating": "Type & Rating",
    "route": "Route",
}

# The download log grows over time, not with data volume. This limit covers decades of daily downloads.
MAX_SNAPSHOTS = 20_000

# Quotes inside a field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one successful download."""

    download_id: int
    fetched_at: datetime
    headings: tuple[str, ...]


def list_snapshots(downloads: DataFrame) -> list[Snapshot]:
    """Return a snapshot for each successful download, oldest first."""
    snapshots = map(
        _build_snapshot,
        collect_bounded(
            downloads.filter(_is_successful()), MAX_SNAPSHOTS, "register downloads"
        ),
    )
    return sorted(
        snapshots, key=lambda snapshot: (snapshot.fetched_at, snapshot.download_id)
    )


def get_latest_download(downloads: DataFrame) -> tuple[Snapshot | None, str | None]:
    """Return the latest successful download, if any, and an error message if the latest attempt failed."""
    attempt = F.struct("fetched_at", "download_id", "http_status", "header_text")
    last_success, last_attempt = (
        downloads.coalesce(1)
        .agg(F.max(F.when(_is_successful(), attempt)), F.max(attempt))
        .first()
    )
    failure = None
    if last_attempt != last_success:
        status_text = (
            f"status {last_attempt.http_status}"
            if last_attempt.http_status
            else "no answer"
        )
        failure = f"the latest download, number {last_attempt.download_id}, failed with {status_text}"
    return last_success and _build_snapshot(last_success), failure


def _is_successful() -> Column:
    return F.col("http_status") == HTTP_OK


def _build_snapshot(download: Row) -> Snapshot:
    header = (download.header_text or "").removeprefix("\N{BYTE ORDER MARK}")
    return Snapshot(
        download.download_id, download.fetched_at, tuple(next(csv.reader([header])))
    )


def read_entries(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Parse each snapshot's records using its own header, dropping those without an organisation name.

    ``snapshot_no`` is the snapshot's 1-based index in ``snapshots``. Missing fields default to ''.
    """
    num_fields = max([1, *(len(snapshot.headings) for snapshot in snapshots)])
    field_names = [f"field_{position}" for position in range(num_fields)]
    record = F.from_csv(
        "record_text", ", ".join(f"{name} string" for name in field_names), _CSV_OPTIONS
    )
    snapshot_records = records.filter(
        F.col("download_id").isin([snapshot.download_id for snapshot in snapshots])
    )
    return (
        repartition_if_small(snapshot_records)
        .join(
            F.broadcast(_build_column_positions(records.sparkSession, snapshots)),
            "download_id",
        )
        .select("snapshot_no", *COLUMN_HEADERS, F.inline(F.array(record)))
        .select(
            "snapshot_no",
            *(
                null_to_empty(F.get(F.array(*field_names), F.col(name))).alias(name)
                for name in COLUMN_HEADERS
            ),
        )
        .filter(F.col("organisation") != "")
    )


def _build_column_positions(
    spark: SparkSession, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Build a lookup table with one row per snapshot, giving each column's position in its header."""
    rows = []
    for snapshot_no, snapshot in enumerate(snapshots, start=1):
        positions = {
            header: position for position, header in enumerate(snapshot.headings)
        }
        rows.append(
            (
                snapshot.download_id,
                snapshot_no,
                *map(positions.get, COLUMN_HEADERS.values()),
            )
        )
    position_columns = ", ".join(f"{name} int" for name in COLUMN_HEADERS)
    return create_literal_df(
        spark, rows, f"download_id bigint, snapshot_no int, {position_columns}"
    )


def lookup_download_id(snapshot_no: Column, snapshots: Sequence[Snapshot]) -> Column:
    """Return the ``download_id`` for a snapshot number, or null if there is no such snapshot."""
    return F.get(
        complex_literal(
            [snapshot.download_id for snapshot in snapshots], "array<bigint>"
        ),
        snapshot_no - 1,
    )


def lookup_fetched_at(snapshot_no: Column, snapshots: Sequence[Snapshot]) -> Column:
    """Return the ``fetched_at`` for a snapshot number, or null if there is no such snapshot."""
    timestamps = [snapshot.fetched_at.isoformat() for snapshot in snapshots]
    return F.get(complex_literal(timestamps, "array<timestamp_ntz>"), snapshot_no - 1)


def lookup_snapshot_no_as_of(
    timestamp: Column, snapshots: Sequence[Snapshot]
) -> Column:
    """Binary search for the number of the latest snapshot fetched at or before ``timestamp``; 0 if none."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            lookup_fetched_at(acc + step, snapshots) <= timestamp, acc + step
        ).otherwise(acc)

    steps = [2**power for power in reversed(range(len(snapshots).bit_length()))]
    return F.aggregate(complex_literal(steps, "array<int>"), F.lit(0), advance)


def read_header_and_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Read a register CSV file and return its header and one ``record_text`` row per record.

    Multiline quoted fields make the file unsplittable. Landing it as records allows parallel reads.
    """
    # Set lineSep explicitly: CRLF auto-detection would also normalize line breaks inside fields.
    df = spark.read.csv(path, header=True, multiLine=True, lineSep="\n", **_CSV_OPTIONS)
    header = ",".join(
        '"' + column.removesuffix("\r").replace('"', '""') + '"'
        for column in df.columns
    )
    field_names = [f"field_{position}" for position in range(len(df.columns))]
    fields = F.struct(*(F.regexp_replace(name, r"\r\z", "") for name in field_names))
    lossless_options = {
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return header, df.toDF(*field_names).select(
        F.to_csv(fields, _CSV_OPTIONS | lossless_options).alias("record_text")
    )
