"""End-to-end tests for the daily run, using synthetic responses and model replies."""

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    detail_response,
    download,
    hit,
    write_landing_files,
    model_reply,
    records,
    search_response,
    job_url,
)
from vacancylake import files
from vacancylake.jobs.daily import daily_run, run_metrics_table
from vacancylake.jobs.models import (
    DAILY_MODELS,
    Analytics,
    build_daily_models,
    verify_daily_models,
)
from vacancylake.plans.postings import enriched_jobs
from vacancylake.queries.warehouse import daily_run_metrics
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming.loading import stream_daily_run

RESPONSES = [
    search_response(1, hit(1), hit(2, employerName="Other")),
    search_response(2, hit(2), hit(3), hit(4), fetched_at=timestamp_at(1)),
    search_response(3, http_status=500, fetched_at=timestamp_at(1)),
]
OTHER_INPUT = {
    "detail_responses": [
        detail_response(job_id, job_id, "text") for job_id in (1, 2, 3)
    ],
    "model_replies": [
        model_reply(
            1,
            1,
            '{"skills": ["SQL"], "salary_min": 10, "salary_max": 20, "seniority": "mid"}',
        ),
        model_reply(2, 2, '{"skills": ["SQL", "Go"]}'),
        model_reply(3, 3, "no idea"),
    ],
    "register_downloads": [download(1), download(2, http_status=206)],
    "register_records": records(1, "ACME LTD", ",Leeds"),
}


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def snapshot_warehouse(warehouse):
    """Collect the warehouse contents, excluding surrogate keys because they may differ between runs."""
    postings = warehouse.raw_jobs.read()
    jobs = enriched_jobs(postings, warehouse.processed_jobs.read())
    return {
        "postings": collect_unordered(postings.drop("id")),
        "jobs": collect_unordered(jobs.drop("raw_job_id", "extraction_id")),
        "quarantine": collect_unordered(warehouse.table("reply_quarantine").read()),
    } | {
        name: collect_unordered(warehouse.analytics(name).read())
        for name in DAILY_MODELS
    }


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    empty_tables = dict.fromkeys(["raw_jobs", "processed_jobs", "sponsor_register"], ())
    folder = write_landing_files(
        tmp_path_factory.mktemp("landing"),
        search_responses=RESPONSES,
        **OTHER_INPUT,
        **empty_tables,
    )
    return LandingZone(spark, folder)


@pytest.fixture(scope="module")
def undisturbed(spark, landed):
    warehouse = Warehouse.empty_trial(spark)
    daily_run(landed, warehouse)
    return snapshot_warehouse(warehouse)


def test_run_processes_responses_end_to_end_and_is_idempotent(
    landed, warehouse, undisturbed
):
    build_daily_models(warehouse)
    Analytics(warehouse).expose("sponsor_jobs", "jobs")
    daily_run(landed, warehouse)
    assert collect_ordered(warehouse.spark.table("sponsor_jobs"), "url", "skills") == [
        (job_url(1), ["SQL"])
    ]
    assert warehouse.spark.table("jobs").count() == 2
    assert collect_by_key(
        warehouse.analytics("skill_demand").read(), "skill", "job_count"
    ) == {"SQL": 2, "Go": 1}
    daily_run(landed, warehouse)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_run_on_edge_case_tables_keeps_warehouse_consistent(spark, tmp_path):
    data_dir = write_landing_files(tmp_path, **make_edge_case_tables(seed=1))
    warehouse = Warehouse.trial(spark, data_dir)
    initial_postings = warehouse.raw_jobs.read()
    daily_run(LandingZone(spark, data_dir), warehouse)
    postings = warehouse.raw_jobs.read()
    extractions = warehouse.processed_jobs.read()

    flag_col = "on_sponsor_register"
    assert collect_unordered(initial_postings.drop(flag_col)) <= collect_unordered(
        postings.drop(flag_col)
    )
    assert collect_unordered(
        initial_postings.filter(flag_col), "id"
    ) <= collect_unordered(postings.filter(flag_col), "id")
    assert set(
        (
            collect_unordered(postings, "url")
            - collect_unordered(initial_postings, "url")
        ).values()
    ) == {1}
    assert (
        set(collect_unordered(postings, "id").values())
        == set(collect_unordered(extractions, "id").values())
        == {1}
    )
    totals = collect_by_key(verify_daily_models(warehouse), "model", "total")
    assert totals["job_volume"] == postings.count()
    assert totals["skill_demand"] == sum(
        len(skills or []) for skills in collect_ordered(extractions, "skills")
    )


def test_run_metrics_match_rows_written(spark, landed):
    metrics = daily_run_metrics(spark, landed.folder)
    assert (
        collect_by_key(metrics, "job", "warning")["register"]
        == "the latest download, number 2, failed with status 206"
    )
    assert collect_by_key(metrics, "job", "found", "written", "failed") == {
        "ingest": (5, 4, 1),
        "extract": (3, 2, 1),
        "register": (2, 1, 1),
        "flags": (3, 3, 0),
        "skill_demand": (2, 2, 0),
        "salary_bands": (1, 1, 0),
        "sponsor_jobs": (1, 1, 0),
        "job_volume": (2, 2, 0),
    }


def test_failed_stage_aborts_run_and_is_recorded(landed, warehouse):
    class FailingExtractor:
        def extract(self, postings):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        daily_run(landed, warehouse, FailingExtractor())
    assert collect_by_key(
        run_metrics_table(warehouse).read(), "stage", "completed"
    ) == {"ingest": True, "extract": False}
    assert warehouse.sponsor_register.read().isEmpty()
    assert not warehouse.analytics("job_volume").exists()


def test_run_recovers_from_crash_before_each_commit(
    landed, warehouse, undisturbed, monkeypatch
):
    original_publish = files.publish
    crash_points = "raw_jobs backlog reply_quarantine processed_jobs sponsor_register raw_jobs job_volume".split()

    def crash_before_next_commit(spark, path, chunks):
        if crash_points and f"/{crash_points[0]}/" in path:
            raise SimulatedCrash(crash_points.pop(0))
        original_publish(spark, path, chunks)

    monkeypatch.setattr(files, "publish", crash_before_next_commit)
    while crash_points:
        with pytest.raises(SimulatedCrash):
            daily_run(landed, warehouse)
    daily_run(landed, warehouse)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_streaming_run_matches_batch_run(landing, warehouse, undisturbed, tmp_path):
    write_landing_files(landing.folder, **OTHER_INPUT)
    for responses in (RESPONSES[:1], RESPONSES):
        write_landing_files(landing.folder, search_responses=responses)
        stream_daily_run(landing, warehouse, str(tmp_path / "checkpoint"))
    assert snapshot_warehouse(warehouse) == undisturbed
