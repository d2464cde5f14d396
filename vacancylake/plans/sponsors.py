"""Match employers against current and historical snapshots of the register of licensed visa sponsors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.once import select_non_null
from vacancylake.functions.rules import fold_case, visa_stance
from vacancylake.functions.text import normalize_name
from vacancylake.operators.joins import lookup
from vacancylake.operators.similarity import join_within_one_edit
from vacancylake.operators.staging import materialize
from vacancylake.plans.postings import with_yearly_pay
from vacancylake.sources.register import (
    Snapshot,
    lookup_download_id,
    read_entries,
    lookup_snapshot_no_as_of,
)

# Legal entity suffixes that may appear in one source and be omitted in another.
LEGAL_SUFFIX_PATTERN = r" (?:ltd\.?|limited|plc|llp)\z"

# The usual visa route for these jobs, and the default minimum yearly pay for the shortlist.
SKILLED_WORKER_ROUTE = "Skilled Worker"
SKILLED_WORKER_MIN_PAY = 41_700

_JOIN_KEY = "organisation_key"


def organisation_keys(register: DataFrame) -> DataFrame:
    """Return the register's distinct normalized names. A blank name is kept and matches a blank company."""
    return (
        register.select(normalize_name("organisation").alias(_JOIN_KEY))
        .dropna()
        .distinct()
    )


def _join_on_employer(
    postings: DataFrame, organisations: DataFrame, how: str
) -> DataFrame:
    keyed_postings = postings.withColumn(_JOIN_KEY, normalize_name("company"))
    return lookup(keyed_postings, organisations, [_JOIN_KEY], ["id"], how).drop(
        _JOIN_KEY
    )


def _is_flagged() -> Column:
    return F.col("on_sponsor_register").eqNullSafe(True)


def get_newly_matched_postings(postings: DataFrame, register: DataFrame) -> DataFrame:
    """Return postings whose employer is on the register but that are not yet flagged."""
    return _join_on_employer(
        postings.filter(~_is_flagged()), organisation_keys(register), "left_semi"
    )


def register_summary(postings: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row counting postings on and off the register after matching, and those it would newly flag."""
    on_register = F.col("on_sponsor_register")
    is_matched = F.col("matched")

    def count_postings_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        postings.groupBy(normalize_name("company").alias(_JOIN_KEY), on_register)
        .count()
        .join(
            organisation_keys(register).withColumn("matched", F.lit(True)),
            _JOIN_KEY,
            "left",
        )
        .agg(
            count_postings_if(F.coalesce(is_matched, on_register)).alias("on_register"),
            count_postings_if(~F.coalesce(is_matched, on_register)).alias(
                "not_on_register"
            ),
            count_postings_if(is_matched & ~_is_flagged()).alias("newly_flagged"),
        )
    )


def posting_sponsor_routes(postings: DataFrame, register: DataFrame) -> DataFrame:
    """Return the visa routes and licence ratings held by each posting's employer."""

    def collect_distinct_values(column: str) -> Column:
        return F.sort_array(F.collect_set(F.nullif(column, F.lit(""))))

    licences = (
        register.filter(F.trim("organisation") != "")
        .groupBy(normalize_name("organisation").alias(_JOIN_KEY))
        .agg(
            F.count("*").alias("register_rows"),
            collect_distinct_values("route").alias("routes"),
            collect_distinct_values("type_rating").alias("ratings"),
        )
        .withColumn("skilled_worker", F.array_contains("routes", SKILLED_WORKER_ROUTE))
    )
    return _join_on_employer(postings.select("id", "company"), licences, "inner").drop(
        "company"
    )


def visa_shortlist(
    postings: DataFrame,
    extractions: DataFrame,
    register: DataFrame,
    min_pay: int = SKILLED_WORKER_MIN_PAY,
) -> DataFrame:
    """Return postings suitable for a visa applicant, one row per posting.

    The employer must currently hold a Skilled Worker licence, yearly pay must be at least ``min_pay``, and no
    sentence in the full description may refuse sponsorship. ``stance`` is 'mentioned' or 'silent'.
    """
    sponsors = organisation_keys(
        register.filter(F.col("route") == SKILLED_WORKER_ROUTE)
    ).filter(F.col(_JOIN_KEY) != "")
    output_columns = ["id", "url", "title", "company", "location"]
    stance = F.coalesce(visa_stance(F.col("folded")), F.lit("silent"))
    candidates = (
        _join_on_employer(postings, sponsors, "left_semi")
        .select(*output_columns, fold_case("description").alias("folded"))
        .select(*output_columns, select_non_null(stance).alias("stance"))
        .filter(F.col("stance") != "refused")
    )
    eligible_postings = with_yearly_pay(candidates, extractions).filter(
        F.col("yearly_pay") >= min_pay
    )
    return eligible_postings.select(*output_columns, "yearly_pay", "stance")


def sponsor_near_matches(
    postings: DataFrame, register: DataFrame, min_length: int = 5
) -> DataFrame:
    """Fuzzy-match unmatched employers to register names within edit distance 1, ignoring legal suffixes."""

    def with_base_name(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        stripped = df.withColumn(
            output_col, F.regexp_replace(key_col, LEGAL_SUFFIX_PATTERN, "")
        )
        return stripped.filter(F.length(output_col) >= min_length)

    organisations = materialize(organisation_keys(register))
    unmatched = materialize(
        postings.groupBy(normalize_name("company").alias("employer_key"))
        .agg(F.count("*").alias("postings"))
        .join(organisations, F.col("employer_key") == F.col(_JOIN_KEY), "left_anti")
    )
    return join_within_one_edit(
        with_base_name(unmatched, "employer_key", "employer_core"),
        with_base_name(organisations, _JOIN_KEY, "organisation_core"),
        "employer_core",
        "organisation_core",
    ).select("employer_key", _JOIN_KEY, "distance", "postings")


def listed_licences(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``snapshot_no``, ``organisation_key``, ``type_rating`` and ``route`` for records with a non-blank name."""
    entries = read_entries(records, snapshots).filter(F.trim("organisation") != "")
    return entries.select(
        "snapshot_no",
        normalize_name("organisation").alias(_JOIN_KEY),
        "type_rating",
        "route",
    )


def register_changes(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return organisations whose licences changed between consecutive snapshots.

    Each record is compared twice: as the new state for its own snapshot and as the old state for the next.
    """
    lag = F.col("lag")
    in_old = F.col("old")
    in_new = F.col("new")
    change_type = (
        F.when(F.col("old_licences") == 0, "added")
        .when(F.col("new_licences") == 0, "removed")
        .otherwise("changed")
    )
    return (
        listed_licences(records, snapshots)
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("compared_at", F.col("snapshot_no") + lag)
        .filter(F.col("compared_at").between(2, len(snapshots)))
        .groupBy("compared_at", _JOIN_KEY, "type_rating", "route")
        .agg(F.bool_or(lag == 1).alias("old"), F.bool_or(lag == 0).alias("new"))
        .groupBy("compared_at", _JOIN_KEY)
        .agg(
            F.count_if(in_old).cast("int").alias("old_licences"),
            F.count_if(in_new).cast("int").alias("new_licences"),
            F.bool_or(in_old != in_new).alias("differs"),
        )
        .filter("differs")
        .select(
            lookup_download_id(F.col("compared_at"), snapshots).alias("download_id"),
            _JOIN_KEY,
            change_type.alias("change_type"),
            "old_licences",
            "new_licences",
        )
    )


def sponsor_status_as_of(
    postings: DataFrame, records: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return whether each posting's employer was licensed at scrape time and is in the latest snapshot.

    ``stale_flag`` marks flagged postings whose employer is no longer on the register.
    """
    history = (
        listed_licences(records, snapshots)
        .groupBy(_JOIN_KEY)
        .agg(F.collect_set("snapshot_no").alias("listed_in"))
    )
    as_of_snapshot_no = F.col("snapshot_then")
    postings_with_snapshot = postings.select(
        "id",
        "company",
        "on_sponsor_register",
        lookup_snapshot_no_as_of(F.col("scraped_at"), snapshots).alias("snapshot_then"),
    )

    def is_listed_in(snapshot_no: Column) -> Column:
        return F.array_contains("listed_in", snapshot_no).eqNullSafe(True)

    is_listed_now = is_listed_in(F.lit(len(snapshots)))
    return _join_on_employer(postings_with_snapshot, history, "left").select(
        "id",
        lookup_download_id(as_of_snapshot_no, snapshots).alias("download_id"),
        F.when(as_of_snapshot_no > 0, is_listed_in(as_of_snapshot_no)).alias(
            "listed_then"
        ),
        is_listed_now.alias("listed_now"),
        (_is_flagged() & ~is_listed_now).alias("stale_flag"),
    )
