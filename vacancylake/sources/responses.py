"""Parse the job board's search and detail responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.once import evaluate_once
from vacancylake.functions.strict_json import parse_json_object, quote_numbers
from vacancylake.operators.staging import repartition_if_small
from vacancylake.schemas import HTTP_OK

POSTING_URL_PREFIX = "https://jobs.example.com/"

# Sort keys that put hits in arrival order.
HIT_ORDER = ("fetched_at", "response_id", "hit_position")

# Maps a posting's text columns to their JSON keys in a hit.
TEXT_FIELD_MAPPING = {
    "title": "jobTitle",
    "company": "employerName",
    "location": "locationName",
}

# Maps, unlike structs, distinguish a missing key from a null value.
_HITS_SCHEMA = "array<map<string,string>>"
_NUMERIC_FIELDS = ("jobId", "minimumSalary", "maximumSalary")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate search responses by ``response_id``. Only jobs that count hits need this shuffle."""
    return responses.dropDuplicates(["response_id"])


def explode_responses(
    responses: DataFrame, numbers_as_written: bool = False
) -> DataFrame:
    """Explode results into ``hit_position`` and ``hit``, keeping one row for a response with no results.

    ``hit`` is null for non-object elements, and ``hit_count`` counts the response's objects. Only invalid responses
    get a ``reason`` and retain their ``body``. ``numbers_as_written`` preserves the original number formatting,
    which costs an extra pass and matters only to ``printed``.
    """
    body = (
        quote_numbers(F.col("body"), _NUMERIC_FIELDS)
        if numbers_as_written
        else F.col("body")
    )
    is_http_ok = F.col("http_status") == HTTP_OK
    is_invalid = F.col("results").isNull()
    return (
        repartition_if_small(responses)
        .withColumn("results", F.when(is_http_ok, evaluate_once(body, _parse_results)))
        .withColumn(
            "reason",
            F.when(
                is_invalid, F.when(is_http_ok, "unreadable").otherwise("call_failed")
            ),
        )
        .withColumn("body", F.when(is_invalid, F.col("body")))
        .withColumn("hit_count", F.array_size(F.array_compact("results")))
        .select("*", F.posexplode_outer("results").alias("hit_position", "hit"))
        .drop("results")
    )


def _parse_results(body: Column) -> Column:
    """Parse results with the typed schema, which fits most bodies, falling back to a slower variant parse."""
    typed_results = parse_json_object(body, f"results {_HITS_SCHEMA}")["results"]
    fallback_results = evaluate_once(
        parse_json_object(body, "results variant"),
        lambda parsed: F.when(
            parsed.isNotNull(),
            F.coalesce(parsed["results"].try_cast(_HITS_SCHEMA), F.array()),
        ),
    )
    return F.coalesce(typed_results, fallback_results)


def to_typed_hits(exploded_responses: DataFrame) -> DataFrame:
    """Flatten the non-null hits of exploded responses into typed columns."""
    hit = F.col("hit")
    return exploded_responses.filter(hit.isNotNull()).select(
        "response_id",
        "hit_position",
        "keyword",
        "fetched_at",
        hit["jobId"].try_cast("bigint").alias("job_id"),
        hit["employerId"].try_cast("bigint").alias("employer_id"),
        *(hit[key].alias(name) for name, key in TEXT_FIELD_MAPPING.items()),
        hit["minimumSalary"].try_cast("double").alias("salary_min"),
        hit["maximumSalary"].try_cast("double").alias("salary_max"),
        hit["date"].alias("date_text"),
    )


def extract_hits(responses: DataFrame) -> DataFrame:
    """Extract typed hits from responses without deduplicating them."""
    return to_typed_hits(explode_responses(responses))


def printed(key: str) -> Column:
    """Format a ``hit`` field as a string: 'None' for a null value, '' for a missing key, null if ``hit`` is null."""
    hit = F.col("hit")
    return F.when(
        F.map_contains_key(hit, key), F.coalesce(hit[key], F.lit("None"))
    ).when(hit.isNotNull(), "")


def build_posting_url(job_id: Column | str, prefix: str = POSTING_URL_PREFIX) -> Column:
    """Build a posting's URL, which is its natural key in the warehouse."""
    return F.concat(F.lit(prefix), job_id)


def extract_detail_description() -> Column:
    """Extract ``jobDescription`` as a variant from a valid detail response; null for any other response."""
    document = parse_json_object(F.col("body"), "jobDescription variant")
    return F.when(F.col("http_status") == HTTP_OK, document["jobDescription"])


def board_date(text: Column) -> Column:
    """Parse a date strictly as dd/MM/yyyy or yyyy-MM-dd, returning null for other formats or invalid dates."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(
        iso.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date")
    )
