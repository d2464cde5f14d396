"""Derive new postings, load metrics, posting dates and salary changes from job board search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.once import select_non_null, evaluate_once
from vacancylake.functions.strict_json import is_string
from vacancylake.functions.text import clean_text
from vacancylake.operators.joins import filter_new_rows, prefilter_for_join
from vacancylake.operators.ordered import with_previous_row
from vacancylake.operators.ranking import first_per_key
from vacancylake.operators.staging import (
    MeasuredFrame,
    materialize,
    materialize_with_metrics,
)
from vacancylake.sources.responses import (
    HIT_ORDER,
    POSTING_URL_PREFIX,
    TEXT_FIELD_MAPPING,
    board_date,
    extract_detail_description,
    deduplicate_responses,
    build_posting_url,
    printed,
    explode_responses,
)

_CALL_ORDER = ("fetched_at", "call_id")


def get_first_hits(
    responses: DataFrame, url_prefix: str = POSTING_URL_PREFIX
) -> MeasuredFrame:
    """Return the first hit per URL, with counts of all ``hits`` and ``failed`` responses as metrics.

    Each response also emits a metrics row keyed by response ID, which deduplicates redeliveries. A single
    aggregation therefore handles both hits and metrics without shuffling response bodies.
    """
    text_cols = (
        clean_text(F.col("hit")[key]).alias(name)
        for name, key in TEXT_FIELD_MAPPING.items()
    )
    salary_raw = F.concat_ws(
        " - ", printed("minimumSalary"), printed("maximumSalary")
    ).alias("salary_raw")
    is_metrics_row = F.col("is_tally")
    is_first_row = F.zeroifnull("hit_position") == 0
    first_hits = materialize_with_metrics(
        explode_responses(responses, numbers_as_written=True)
        .withColumn(
            "is_tally",
            F.explode(
                F.when(is_first_row, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(
            F.when(~is_metrics_row, printed("jobId")).alias("job_ref"),
            F.when(is_metrics_row, F.col("response_id")).alias("tallied"),
            F.struct(*HIT_ORDER, *text_cols, salary_raw).alias("shown"),
            F.when(is_metrics_row, F.col("hit_count")).alias("hits"),
            (is_metrics_row & F.col("reason").isNotNull()).cast("int").alias("failed"),
        )
        .groupBy("job_ref", "tallied")
        .agg(
            F.min("shown").alias("first"),
            F.max("hits").alias("hits"),
            F.max("failed").alias("failed"),
        )
        .select(
            "job_ref",
            build_posting_url("job_ref", url_prefix).alias("url"),
            "first.*",
            "hits",
            "failed",
        ),
        hits=F.zeroifnull(F.sum("hits")),
        failed=F.zeroifnull(F.sum("failed")),
    )
    return first_hits.filter(F.col("job_ref").isNotNull())


def get_first_detail_calls(details: DataFrame, jobs: MeasuredFrame) -> DataFrame:
    """Return the first detail call per ``job_ref`` in ``jobs``, filtering out other jobs before the shuffle."""
    calls = prefilter_for_join(details, jobs, ["job_ref"])
    return first_per_key(calls, ["job_ref"], _CALL_ORDER).select(
        "job_ref", "http_status", "body"
    )


def build_new_postings(
    first_hits: MeasuredFrame, details: DataFrame, existing: DataFrame
) -> DataFrame:
    """Build a posting, without an ID, for each row from ``get_first_hits`` whose URL is not yet stored.

    The description comes from the job's first detail call, and is '' if that call failed. Only
    those first calls are parsed.
    """
    new_hits = materialize_with_metrics(filter_new_rows(first_hits, existing, ["url"]))
    return new_hits.rows.join(
        get_first_detail_calls(details, new_hits), "job_ref", "left"
    ).select(
        *TEXT_FIELD_MAPPING,
        "salary_raw",
        clean_text(extract_detail_description().try_cast("string")).alias(
            "description"
        ),
        F.to_date("fetched_at").alias("date_posted"),
        F.lit("board").alias("source"),
        "url",
        F.col("fetched_at").alias("scraped_at"),
        F.lit(False).alias("on_sponsor_register"),
    )


def compute_load_metrics(
    responses: DataFrame, existing: DataFrame, url_prefix: str = POSTING_URL_PREFIX
) -> DataFrame:
    """Count calls, failed calls, and existing, newly saved and duplicate hits per day and keyword."""
    url = build_posting_url(printed("jobId"), url_prefix)
    run_date = F.to_date("fetched_at")
    # Pre-aggregate to one row per URL and run to avoid skew in the join with existing URLs.
    url_counts = materialize_with_metrics(
        explode_responses(deduplicate_responses(responses))
        .groupBy(url.alias("url"), run_date.alias("run_date"), "keyword")
        .agg(
            F.count_if(F.zeroifnull("hit_position") == 0).alias("calls"),
            F.count("reason").alias("failed_calls"),
            F.count("hit").alias("found"),
            F.min(F.struct(*HIT_ORDER)).alias("arrival"),
        )
    )
    hit_count = F.col("found")
    is_stored = F.col("is_stored")
    is_first = F.col("arrival") == F.min("arrival").over(Window.partitionBy("url"))
    return (
        _with_is_stored(url_counts, existing)
        .withColumn("known", F.when(is_stored, hit_count).otherwise(0))
        .withColumn("saved", (is_first & ~is_stored & (hit_count > 0)).cast("int"))
        .groupBy("run_date", "keyword")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("calls", "failed_calls", "found", "known", "saved")
            )
        )
        .withColumn("repeated", hit_count - F.col("known") - F.col("saved"))
    )


def keyword_yield(
    hits: DataFrame, existing: DataFrame, url_prefix: str = POSTING_URL_PREFIX
) -> DataFrame:
    """Count each keyword's distinct ``jobs``, its ``new_jobs``, and the new jobs no other keyword found.

    ``only_here`` is the number of jobs a load would miss if the keyword were dropped.
    """
    keyword_urls = materialize_with_metrics(
        hits.select("keyword", build_posting_url("job_id", url_prefix).alias("url"))
        .dropna()
        .distinct()
    )
    is_new = ~F.col("is_stored")
    return (
        _with_is_stored(keyword_urls, existing)
        .withColumn("finders", F.count("*").over(Window.partitionBy("url")))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(is_new).alias("new_jobs"),
            F.count_if(is_new & (F.col("finders") == 1)).alias("only_here"),
        )
    )


def _with_is_stored(incoming: MeasuredFrame, existing: DataFrame) -> DataFrame:
    urls = prefilter_for_join(existing.select("url"), incoming, ["url"]).distinct()
    return incoming.rows.join(
        urls.withColumn("is_stored", F.lit(True)), "url", "left"
    ).fillna({"is_stored": False})


def get_earliest_descriptions(
    details: DataFrame, url_prefix: str = POSTING_URL_PREFIX
) -> DataFrame:
    """Return the earliest non-empty description per ``url`` as ``offer``, with its ``call_id``."""
    text = evaluate_once(
        extract_detail_description(),
        lambda value: F.when(is_string(value), value.cast("string")),
    )
    description = evaluate_once(
        clean_text(text), lambda cleaned: F.when(cleaned != "", cleaned)
    )
    url = build_posting_url("job_ref", url_prefix).alias("url")
    descriptions = details.select(
        url, *_CALL_ORDER, select_non_null(description).alias("offer")
    )
    return first_per_key(descriptions, ["url"], _CALL_ORDER).drop("fetched_at")


def get_earliest_board_dates(
    hits: DataFrame, url_prefix: str = POSTING_URL_PREFIX
) -> DataFrame:
    """Return the earliest valid ``board_date`` across the hits for each ``url``."""
    return (
        hits.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min(board_date(F.col("date_text"))).alias("board_date"))
        .select(build_posting_url("job_id", url_prefix).alias("url"), "board_date")
        .dropna()
    )


def salary_changes(hits: DataFrame) -> DataFrame:
    """Return hits whose salary differs from the previous hit for the same job. The comparison is null-safe."""
    salary_cols = ["salary_min", "salary_max"]
    salary_history = materialize(
        hits.filter(F.col("job_id").isNotNull()).select(
            "job_id", *HIT_ORDER, *salary_cols
        )
    )
    return (
        with_previous_row(salary_history, ["job_id"], HIT_ORDER, salary_cols)
        .filter(F.col("previous") != F.struct(*salary_cols))
        .select(
            "response_id",
            "hit_position",
            "job_id",
            F.col("fetched_at").alias("changed_at"),
            F.col("previous.salary_min").alias("old_min"),
            F.col("previous.salary_max").alias("old_max"),
            F.col("salary_min").alias("new_min"),
            F.col("salary_max").alias("new_max"),
        )
    )
