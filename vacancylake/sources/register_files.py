"""Store raw sponsor register CSV files and report on their data quality."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake import files
from vacancylake.operators.joins import lookup
from vacancylake.operators.ordered import running_total
from vacancylake.operators.staging import materialize
from vacancylake.schemas import HTTP_OK
from vacancylake.session import create_literal_df
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import COLUMN_HEADERS

# Matches a field and its trailing comma. An escaped (doubled) quote parses as two adjacent quoted segments.
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'

# Mid-field quotes do not open or close a field. They are escaped quotes, or literal ones in an unquoted field.
_INNER_QUOTES_PATTERN = r'(?<=[^,"])"++(?=[^,\r])'

_LINES_SCHEMA = "file struct<download_id bigint, landed_at timestamp, name string>, block bigint, line bigint, text string"
_COUNT_COLUMNS = ("records", "ragged", "sponsors")


def get_download_dir(landing: LandingZone) -> str:
    """Return the directory of raw files, partitioned as ``download_id=N``."""
    return f"{landing.folder}/register_files"


def save_download(
    landing: LandingZone, download_id: int, chunks: Iterable[bytes]
) -> str:
    """Save a downloaded file and return its path."""
    path = (
        f"{get_download_dir(landing)}/download_id={download_id}/{uuid.uuid4().hex}.csv"
    )
    files.publish(landing.spark, path, chunks)
    return path


def check_register_files(landing: LandingZone) -> DataFrame:
    """Return one row per logged download, with its outcome and data quality metrics.

    ``missing_columns`` lists the expected headers absent from the file. Of its ``records``, ``ragged`` counts those
    whose field count differs from the header's, ``sponsors`` those with an organisation name, and ``skipped`` those
    without one, which a load would drop. A download without a file is treated as empty. If an interrupted attempt
    left a file under the same id, the latest file is used.
    """
    records = materialize(_parse_records(_lines(landing)))
    headers = records.groupBy("file").agg(
        F.min_by("fields", "number").alias("header"), F.min("number").alias("first")
    )
    is_data_row = F.col("number") > F.col("first")
    organisation = F.get(
        "fields",
        (F.array_position("header", COLUMN_HEADERS["organisation"]) - 1).cast("int"),
    )
    file_stats = (
        lookup(records, headers, ["file"], ["number"])
        .groupBy("file", "header")
        .agg(
            F.count_if(is_data_row).alias("records"),
            F.count_if(F.size("fields") != F.size("header")).alias("ragged"),
            F.count_if(is_data_row & (organisation != "")).alias("sponsors"),
        )
        .groupBy("file.download_id")
        .agg(F.max_by(F.struct("header", *_COUNT_COLUMNS), "file").alias("held"))
    )

    is_successful = F.col("http_status") == HTTP_OK
    attempt = F.struct("fetched_at", "download_id")
    # An unpartitioned window is safe: the log has one row per attempt, regardless of data volume.
    last_success = F.max(F.when(is_successful, attempt)).over(Window.partitionBy())
    outcome = (
        F.when(attempt == last_success, "current")
        .when(is_successful, "superseded")
        .otherwise("failed")
    )
    missing_columns = F.array_except(
        F.lit(list(COLUMN_HEADERS.values())), F.coalesce("held.header", F.array())
    )
    return (
        landing.read("register_downloads")
        .join(file_stats, "download_id", "left")
        .select(
            "download_id",
            outcome.alias("outcome"),
            missing_columns.alias("missing_columns"),
            *(
                F.zeroifnull(f"held.{column}").alias(column)
                for column in _COUNT_COLUMNS
            ),
        )
        .withColumn("skipped", F.col("records") - F.col("sponsors"))
        .orderBy("download_id")
    )


def _lines(landing: LandingZone) -> DataFrame:
    """Read the lines of each ``file``. Large files span tasks, so ``block`` and ``line`` define the line order."""
    spark = landing.spark
    download_dir = get_download_dir(landing)
    if not any(
        name.startswith("download_id=") for name in files.names_in(spark, download_dir)
    ):
        return create_literal_df(spark, [], _LINES_SCHEMA)
    lines = spark.read.option("basePath", download_dir).text(
        f"{download_dir}/download_id=*", lineSep="\n"
    )
    file_metadata = F.struct(
        F.col("download_id").cast("bigint").alias("download_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_name").alias("name"),
    )
    numbered_lines = lines.select(
        file_metadata,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    return materialize(
        numbered_lines.toDF("file", "block", "line", "text").filter(
            ~F.col("file.name").endswith(".draft")
        )
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into non-empty records, each with its ``fields`` and a sequence ``number`` within its ``file``.

    A line starts a record if it is preceded by an even number of quotes. Otherwise it continues a quoted field.
    """
    order_by = ["block", "line"]
    quote_count = F.regexp_count(
        F.regexp_replace("text", _INNER_QUOTES_PATTERN, ""), F.lit('"')
    )
    with_quote_totals = running_total(
        lines.withColumn("quotes", quote_count), ["file"], order_by, "quotes"
    )
    is_record_start = ((F.col("quotes") - quote_count) % 2 == 0).cast("int")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], "\n"
    )
    trim_pattern = F.when(
        F.col("number") == 1, "\\A\N{BYTE ORDER MARK}|\\r\\z"
    ).otherwise(r"\r\z")
    return (
        running_total(
            with_quote_totals.withColumn("number", is_record_start),
            ["file"],
            order_by,
            "number",
        )
        .groupBy("file", "number")
        .agg(F.regexp_replace(record_text, trim_pattern, "").alias("text"))
        .filter(F.col("text") != "")
        .select("file", "number", _parse_fields(F.col("text")).alias("fields"))
    )


def _parse_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
