"""Evaluate all saved searches in a single batch.

To avoid a cross join of jobs and searches, identical searches are deduplicated, facet filters run on the few
distinct facet combinations in the data, and terms are matched against distinct titles and companies. Jobs are
then equi-joined on facet combination and term, so every joined row is a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import null_to_empty
from vacancylake.operators.joins import lookup
from vacancylake.operators.ranking import descending_order, top_n_per_key
from vacancylake.operators.staging import (
    MeasuredFrame,
    materialize,
    materialize_with_metrics,
)
from vacancylake.plans.search import sponsorship_filter

_FACET_COLUMNS = (
    "seniority",
    "work_mode",
    "contract_type",
    "sponsors_visa",
    "on_sponsor_register",
)
_MULTISELECT_COLUMNS = ("seniorities", "work_modes", "contract_types")

# Number of leading characters of a search term used as its join key.
_TERM_PREFIX_LENGTH = 4


def match_saved_searches(
    jobs: DataFrame, requests: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``request_id``, ``saved_at``, ``extraction_id`` and ``columns`` for each search and matching job."""
    normalized = _normalize_settings(requests)
    search_requests = normalized.only("search", "request_id", "saved_at")
    matches = lookup(
        _matches(jobs, normalized, columns),
        search_requests,
        ["search"],
        ["extraction_id"],
    )
    return matches.select("request_id", "saved_at", "extraction_id", *columns)


def saved_search_results(
    jobs: DataFrame, requests: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return the first page of results for each saved search, newest first, with the total match count."""
    normalized = _normalize_settings(requests)
    matches = materialize(_matches(jobs, normalized, ["url", "scraped_at"]))
    pages = top_n_per_key(
        matches,
        ["search"],
        descending_order("scraped_at", "extraction_id"),
        page_size,
        "result_rank",
    )
    match_counts = matches.groupBy("search").agg(F.count("*").alias("jobs_found"))
    results = pages.join(match_counts, "search").join(
        normalized.only("search", "request_id").join_side(), "search"
    )
    return results.select(
        "request_id", "result_rank", "extraction_id", "url", "jobs_found"
    )


def _normalize_settings(requests: DataFrame) -> MeasuredFrame:
    """Normalize each request's settings and add ``search``, a hash shared by requests with identical settings."""
    selections = {
        name: F.sort_array(F.array_distinct(F.coalesce(name, F.array())))
        for name in _MULTISELECT_COLUMNS
    }
    settings = requests.withColumns(
        {"term": F.lower(null_to_empty("search_term")), **selections}
    )
    return materialize_with_metrics(
        settings.withColumn(
            "search",
            F.md5(F.to_json(F.struct("term", "sponsorship", *_MULTISELECT_COLUMNS))),
        )
    )


def _matches(
    jobs: DataFrame, normalized_requests: MeasuredFrame, columns: Sequence[str]
) -> DataFrame:
    searches = normalized_requests.rows.select(
        "search", "term", "sponsorship", *_MULTISELECT_COLUMNS
    ).distinct()
    names = F.array(
        F.lower(null_to_empty("title")), F.lower(null_to_empty("company"))
    ).alias("names")
    keyed_jobs = materialize(
        jobs.select(
            "extraction_id", *columns, F.struct(*_FACET_COLUMNS).alias("facets"), names
        )
    )
    term_matches = _match_terms(keyed_jobs.select("names").distinct(), searches)
    jobs_with_terms = lookup(
        keyed_jobs, term_matches, ["names"], ["extraction_id"], "left"
    )
    probes = jobs_with_terms.withColumn(
        "term", F.explode(F.array_append(F.coalesce("terms", F.array()), ""))
    )
    search_index = _match_facets(keyed_jobs.select("facets").distinct(), searches)
    return lookup(probes, search_index, ["facets", "term"], ["extraction_id"]).select(
        "search", "extraction_id", *columns
    )


def _match_terms(names: DataFrame, searches: DataFrame) -> DataFrame:
    """Collect the ``terms`` contained in either element of each ``names`` pair, joining n-grams to term prefixes."""
    prefix = F.substring("term", 1, _TERM_PREFIX_LENGTH).alias("anchor")
    term_prefixes = searches.filter(F.col("term") != "").select("term", prefix)
    terms = materialize_with_metrics(
        term_prefixes.distinct(), shortest=F.min(F.length("anchor"))
    )
    texts = names.withColumn("text", F.array_join("names", "\n"))

    def build_ngrams(length: int) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length("text")),
            lambda start: F.substring("text", start, length),
        )

    lengths = range(
        terms.metrics["shortest"] or _TERM_PREFIX_LENGTH, _TERM_PREFIX_LENGTH + 1
    )
    ngrams = F.array_distinct(F.concat(*map(build_ngrams, lengths)))
    return (
        lookup(
            texts.select("names", F.explode(ngrams).alias("anchor")),
            terms,
            ["anchor"],
            ["names"],
        )
        .filter(F.exists("names", lambda name: name.contains(F.col("term"))))
        .groupBy("names")
        .agg(F.collect_set("term").alias("terms"))
    )


def _match_facets(combinations: DataFrame, searches: DataFrame) -> DataFrame:
    """Pair each ``facets`` combination with the ``search`` and ``term`` of every search whose filters it passes.

    Searches are indexed by the work modes they accept, and each combination joins on its own mode and 'any'.
    """
    index_keys = F.when(F.size("work_modes") == 0, F.array(F.lit("any"))).otherwise(
        F.transform("work_modes", _mode_key)
    )
    probe_keys = F.array(F.lit("any"), _mode_key(F.col("work_mode")))
    probes = combinations.select("facets", "facets.*").withColumn(
        "mode", F.explode(probe_keys)
    )
    return (
        lookup(
            probes,
            searches.withColumn("mode", F.explode(index_keys)),
            ["mode"],
            ["facets"],
        )
        .filter(
            sponsorship_filter(F.col("sponsorship"))
            & _facet_filter("contract_types", "contract_type")
        )
        .filter(_facet_filter("seniorities", "seniority") | F.col("seniority").isNull())
        .select("facets", "term", "search")
    )


def _mode_key(work_mode: Column) -> Column:
    """Build a work mode's join key, prefixed so it cannot collide with the 'any' wildcard."""
    return F.concat(F.lit("="), work_mode)


def _facet_filter(selection_col: str, facet_col: str) -> Column:
    return (F.size(selection_col) == 0) | F.array_contains(
        selection_col, F.col(facet_col)
    )
