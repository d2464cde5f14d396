"""Tests for ingesting job board API responses. The truncated and failed responses are synthetic."""

from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from tests.results import (
    apply_to_texts,
    collect_unordered,
    collect_by_key,
    collect_ordered,
)
from tests.rows import (
    timestamp_at,
    detail_response,
    make_table_df,
    hit,
    write_landing_files,
    posting,
    search_response,
    append_to_warehouse,
    job_url,
)
from vacancylake.jobs.current_listings import current_listings, merge_listings
from vacancylake.jobs.ingest import add_postings, ingest_postings, store_search_hits
from vacancylake.jobs.repairs import backfill_posted_dates, repair_descriptions
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.plans.listings import get_first_detail_calls, get_first_hits
from vacancylake.plans.postings import get_pending_postings
from vacancylake.session import create_literal_df
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.responses import board_date, extract_hits
from vacancylake.sources.table import SchemaMismatchError
from vacancylake.sources.warehouse import Warehouse


def test_ingest_keeps_first_record_per_url_within_and_across_runs(landing, warehouse):
    append_to_warehouse(warehouse, raw_jobs=[posting(1, title="stored")])
    responses = [
        search_response(1, hit(2, jobTitle="failed call"), http_status=500),
        search_response(2, body='{"results": [{"jobId": 2, "jobTitle": "cut off"}'),
        search_response(
            4, hit(2, jobTitle="later response"), fetched_at=timestamp_at(1)
        ),
        search_response(
            3,
            hit(1),
            hit(2, jobTitle="first"),
            hit(2, jobTitle="later hit"),
            fetched_at=timestamp_at(1),
        ),
    ]
    write_landing_files(landing.folder, search_responses=responses * 2)

    result = ingest_postings(landing, warehouse)
    assert (result.found, result.written, result.failed) == (4, 1, 2)
    assert ingest_postings(landing, warehouse).found == 0
    write_landing_files(landing.folder, search_responses=responses[2:3])
    rerun_result = ingest_postings(landing, warehouse)
    assert (rerun_result.found, rerun_result.written) == (1, 0)
    assert sorted(
        collect_by_key(warehouse.raw_jobs.read(), "id", "title").values()
    ) == ["first", "stored"]


def test_raw_values_preserve_source_formatting(spark):
    hits = [
        '{"jobId": 1, "minimumSalary": 25000000.0, "maximumSalary": 12.50}',
        '{"jobId": null, "minimumSalary": 4e4, "maximumSalary": null}',
        '{"jobTitle": "says \\"jobId\\": 5"}',
    ]
    responses_df = make_table_df(
        spark,
        "search_responses",
        [search_response(1, body=f'{{"results": [{",".join(hits)}]}}')],
    )
    assert collect_by_key(
        get_first_hits(responses_df).rows, "url", "salary_raw", "title"
    ) == {
        job_url(1): ("25000000.0 - 12.50", ""),
        job_url("None"): ("4e4 - None", ""),
        job_url(""): (" - ", 'says "jobId": 5'),
    }


def test_metrics_are_correct_with_valid_and_truncated_responses_in_every_task(spark):
    valid_responses = [search_response(i, hit(i), hit(0)) for i in range(1, 400, 2)]
    truncated_responses = [
        row | {"response_id": row["response_id"] + 1, "body": (row["body"] * 3)[:-9]}
        for row in valid_responses
    ]
    first_hits = get_first_hits(
        make_table_df(spark, "search_responses", valid_responses + truncated_responses)
    )
    assert (first_hits.rows.count(), first_hits.metrics) == (
        201,
        {"hits": 400, "failed": 200},
    )


@pytest.mark.parametrize(("limit", "length"), [(5_000, 5_000), (None, 6_000)])
def test_description_comes_from_first_detail_call_only(
    landing, warehouse, limit, length
):
    details = [
        detail_response(1, 1, "'🚀\x00" * 3_000),
        detail_response(2, 1, "edited"),
        detail_response(3, 2, "from a failed call", http_status=404),
        detail_response(4, 2, "too late"),
    ]
    write_landing_files(
        landing.folder,
        search_responses=[search_response(1, *map(hit, (1, 2, 3)))],
        detail_responses=details,
    )
    result = ingest_postings(landing, warehouse, storage_limit=limit)
    assert result.shortened == bool(limit)
    assert collect_by_key(result.rows, "url", "description") == {
        job_url(1): ("'🚀" * 3_000)[:length],
        job_url(2): "",
        job_url(3): "",
    }


def test_details_of_existing_jobs_are_filtered_before_shuffle(either_spark):
    details_df = make_table_df(
        either_spark,
        "detail_responses",
        [detail_response(job_id, job_id, "text") for job_id in range(3_000)],
    )
    new_job_refs = {str(job_id) for job_id in range(0, 3_000, 30)}
    materialized_refs = materialize_with_metrics(
        create_literal_df(either_spark, zip(new_job_refs), "job_ref string")
    )
    shuffled_refs = set(
        collect_ordered(
            get_first_detail_calls(details_df, materialized_refs), "job_ref"
        )
    )
    assert new_job_refs <= shuffled_refs and len(shuffled_refs) < 115


def test_ingest_accepts_empty_landing_folder_and_raises_if_missing(
    spark, landing, warehouse
):
    assert ingest_postings(landing, warehouse).written == 0
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        ingest_postings(LandingZone(spark, f"{landing.folder}-mistyped"), warehouse)


def test_add_postings_deduplicates_by_url_and_validates_schema(spark, warehouse):
    append_to_warehouse(warehouse, raw_jobs=[posting(1, title="stored")])
    manual_postings = [
        (job_url(1), "known", timestamp_at()),
        (job_url(2), "second", timestamp_at(2)),
        (job_url(2), "the first", timestamp_at(1)),
        (None, "no url", None),
        (None, "no url", None),
    ]
    schema = "url string, title string, scraped_at timestamp_ntz"
    result = add_postings(warehouse, create_literal_df(spark, manual_postings, schema))

    assert (result.found, result.written) == (5, 3)
    stored_df = warehouse.raw_jobs.read()
    assert sorted(collect_by_key(stored_df, "id", "title").values()) == [
        "no url",
        "no url",
        "stored",
        "the first",
    ]
    assert stored_df.filter(
        "scraped_at IS NULL OR on_sponsor_register IS NOT FALSE"
    ).isEmpty()
    with pytest.raises(SchemaMismatchError, match="tilte"):
        add_postings(
            warehouse,
            create_literal_df(
                spark, [(job_url(3), "typo")], "url string, tilte string"
            ),
        )


def test_invalid_responses_are_quarantined_with_their_bodies(landing, warehouse):
    responses = [
        search_response(1, hit(1)),
        search_response(2, body="<html>"),
        search_response(3, http_status=None, body=None),
        search_response(4, body='{"results": null}'),
    ]
    write_landing_files(landing.folder, search_responses=responses)
    assert collect_ordered(store_search_hits(landing, warehouse).rows, "job_id") == [1]
    assert collect_by_key(
        warehouse.table("response_quarantine").read(), "response_id", "reason", "body"
    ) == {
        2: ("unreadable", "<html>"),
        3: ("call_failed", None),
    }


def test_repaired_postings_become_pending_and_others_are_unchanged(landing, warehouse):
    postings = [
        posting(job_id, description=text)
        for job_id, text in enumerate(["", None, " ", ""], start=1)
    ]
    append_to_warehouse(warehouse, raw_jobs=postings)
    details = [
        (1, "\x00"),
        (1, "first text"),
        (1, "second text"),
        (2, "filled"),
        (3, "not needed"),
        (4, 12),
    ]
    write_landing_files(
        landing.folder,
        detail_responses=[
            detail_response(call_id, *detail) for call_id, detail in enumerate(details)
        ],
    )

    assert collect_by_key(
        repair_descriptions(landing, warehouse).rows, "id", "call_id"
    ) == {1: 1, 2: 3}
    assert repair_descriptions(landing, warehouse).written == 0
    stored_df = warehouse.raw_jobs.read()
    expected = [
        posting(1, description="first text"),
        posting(2, description="filled"),
        *postings[2:],
    ]
    assert [row.asDict() for row in stored_df.orderBy("id").collect()] == expected
    assert collect_unordered(
        get_pending_postings(stored_df, warehouse.processed_jobs.read()), "id"
    ) == Counter([1, 2, 3])


def test_board_date_parses_only_valid_dates_in_supported_formats(spark):
    invalid_dates = [
        "31/02/2026",
        "1/8/2026",
        "2026-8-1",
        "2026-08-01T00:00",
        " 2026-08-01",
        "01/08/2026\n",
        "",
        None,
    ]
    expected = {
        "29/02/2024": date(2024, 2, 29),
        "2026-08-01": date(2026, 8, 1),
    } | dict.fromkeys(invalid_dates)
    assert apply_to_texts(spark, board_date, expected) == expected


def test_backfill_is_idempotent_and_uses_earliest_date_regardless_of_age(
    landing, warehouse
):
    append_to_warehouse(
        warehouse, raw_jobs=[posting(1, date_posted=None), posting(2), posting(3)]
    )
    source_dates = [
        (1, "02/08/2026"),
        (1, "2026-08-01"),
        (2, "soon"),
        (3, "01/01/0026"),
        (4, "2026-08-01"),
    ]
    write_landing_files(
        landing.folder,
        search_responses=[
            search_response(
                1, *(hit(job_id, date=text) for job_id, text in source_dates)
            )
        ],
    )

    assert collect_by_key(
        backfill_posted_dates(landing, warehouse).rows, "id", "old_date"
    ) == {1: None, 3: timestamp_at().date()}
    assert backfill_posted_dates(landing, warehouse).written == 0
    stored_dates = collect_by_key(warehouse.raw_jobs.read(), "id", "date_posted")
    assert stored_dates == {
        1: date(2026, 8, 1),
        2: timestamp_at().date(),
        3: date(26, 1, 1),
    }


@pytest.mark.parametrize("order", list(permutations(range(3)))[::4])
def test_merge_listings_is_order_independent_and_idempotent(
    either_spark, tmp_path, order
):
    daily_responses = [
        search_response(
            1, hit(1, minimumSalary=100), hit(2), hit(None), fetched_at=timestamp_at(0)
        ),
        search_response(2, hit(1, minimumSalary=200), fetched_at=timestamp_at(1)),
        search_response(
            3,
            hit(1, minimumSalary=300),
            hit(1, jobTitle="last"),
            fetched_at=timestamp_at(2),
        ),
    ]
    warehouse = Warehouse(either_spark, str(tmp_path))
    for day in [*order, 0]:
        merge_listings(
            warehouse,
            extract_hits(
                make_table_df(either_spark, "search_responses", [daily_responses[day]])
            ),
        )
    assert sorted(collect_ordered(current_listings(warehouse))) == [
        (1, "last", "Acme Ltd", None, None, timestamp_at(0), timestamp_at(2), 3),
        (
            2,
            "Data Engineer",
            "Acme Ltd",
            None,
            None,
            timestamp_at(0),
            timestamp_at(0),
            1,
        ),
    ]
