"""Tests for streaming jobs under restarts, out-of-order input and batch replays."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    extraction,
    make_table_df,
    hit,
    write_landing_files,
    posting,
    saved_search,
    search_response,
    append_to_warehouse,
    job_url,
)
from vacancylake import files
from vacancylake.sources.landing import LandingZone
from vacancylake.streaming import alerts, counts, loading, pairing
from vacancylake.streaming.watching import watch_warehouse


@pytest.fixture
def resume(landing, warehouse, tmp_path):
    """Return a function that lands rows and runs a job from its checkpoint until all input is processed."""

    def run(job, *args, **rows_by_table):
        write_landing_files(landing.folder, **rows_by_table)
        return job(landing, warehouse, str(tmp_path / "checkpoint"), *args)

    return run


@contextmanager
def dying_after_commit_to(table):
    """Fail a stream right after it commits to ``table``, so the batch is replayed on restart."""
    original_publish = files.publish

    def publish_then_fail(spark, path, chunks):
        original_publish(spark, path, chunks)
        if f"/{table}/" in path:
            raise RuntimeError("killed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(files, "publish", publish_then_fail)
        yield


def test_ingest_deduplicates_urls_across_replays_and_redeliveries(resume, warehouse):
    first_response = search_response(1, hit(1, jobTitle="first"))
    with dying_after_commit_to("raw_jobs"):
        resume(loading.stream_ingest_postings, search_responses=[first_response])
    resume(
        loading.stream_ingest_postings,
        search_responses=[first_response, search_response(2, hit(1), hit(2))],
    )
    assert collect_by_key(warehouse.raw_jobs.read(), "url", "title") == {
        job_url(1): "first",
        job_url(2): "Data Engineer",
    }


def test_job_volume_counts_late_postings_by_event_date_and_ignores_replays(resume):
    with dying_after_commit_to("live_job_volume"):
        resume(
            counts.stream_job_volume,
            raw_jobs=[posting(1), posting(2, scraped_at=timestamp_at(400))],
        )
    late_postings = [
        posting(3, on_sponsor_register=True),
        posting(4, on_sponsor_register=None),
    ]
    volume_df = resume(counts.stream_job_volume, raw_jobs=late_postings)
    assert sorted(collect_ordered(volume_df)) == [
        (timestamp_at().date(), 3, 1, 1),
        (timestamp_at(400).date(), 1, 0, 1),
    ]


def test_stream_caps_state_partitions_and_preserves_session_config(
    spark, landing, warehouse, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    write_landing_files(landing.folder, raw_jobs=[posting(1)])
    volume_df = counts.stream_job_volume(
        LandingZone(session, landing.folder), warehouse, str(tmp_path / "checkpoint")
    )
    assert collect_ordered(volume_df, "jobs_posted") == [1]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 16
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    session.conf.set("spark.sql.ansi.enabled", "false")
    stream_df = LandingZone(session, landing.folder).stream(
        "raw_jobs", max_partitions=2
    )
    assert stream_df.sparkSession.conf.get("spark.sql.ansi.enabled") == "false"


def test_batch_bytes_splits_backlog_into_micro_batches(
    spark, landing, warehouse, tmp_path
):
    for posting_id in range(3):
        write_landing_files(landing.folder, raw_jobs=[posting(posting_id)])
    volume_df = counts.stream_job_volume(
        LandingZone(spark, landing.folder, batch_bytes=1),
        warehouse,
        str(tmp_path / "state"),
    )
    assert (
        collect_ordered(volume_df, "jobs_posted") == [3]
        and len(list(tmp_path.glob("state/commits/[0-9]"))) == 3
    )


def test_skill_mention_counts_in_four_monday_aligned_sliding_windows(resume):
    monday = timestamp_at(hours=-13)
    sunday = timestamp_at(hours=-13, microseconds=-1)
    first_extraction = extraction(1, 1, skills=["Go", None, "Go"], processed_at=monday)
    resume(counts.stream_skill_windows, processed_jobs=[first_extraction])
    late_extraction = extraction(
        2, 1, skills=["Go"], processed_at=sunday, sponsors_visa=True
    )
    windows_df = resume(counts.stream_skill_windows, processed_jobs=[late_extraction])
    assert collect_by_key(windows_df, "window_start", "mentions", "visa_mentions") == {
        timestamp_at(-28).date(): (1, 1),
        timestamp_at(-21).date(): (3, 1),
        timestamp_at(-14).date(): (3, 1),
        timestamp_at(-7).date(): (3, 1),
        timestamp_at(0).date(): (2, 0),
    }


@pytest.mark.parametrize(
    "table", ["arrived_postings", "published_sponsor_jobs", "arrived_extractions"]
)
def test_join_publishes_each_match_once_regardless_of_arrival_order(resume, table):
    early_extractions = [
        extraction(1, 1),
        extraction(2, 2, sponsors_visa=True),
        extraction(3, 2),
        extraction(4, None),
    ]
    with dying_after_commit_to(table):
        resume(
            pairing.stream_sponsor_jobs,
            raw_jobs=[posting(1, on_sponsor_register=True)],
            processed_jobs=early_extractions,
        )
    late_extractions = [extraction(5, 1, processed_at=timestamp_at(900))]
    published_df = resume(
        pairing.stream_sponsor_jobs,
        raw_jobs=[posting(2)],
        processed_jobs=late_extractions,
    )
    assert collect_by_key(published_df, "extraction_id", "url") == {
        1: job_url(1),
        2: job_url(2),
        5: job_url(1),
    }


def test_saved_search_alerts_once_per_new_posting(spark, resume, warehouse):
    append_to_warehouse(
        warehouse,
        raw_jobs=[posting(1), posting(2, scraped_at=timestamp_at(-2)), posting(3)],
    )
    requests_df = make_table_df(
        spark, "search_requests", [saved_search(1), saved_search(2, sponsorship="visa")]
    )
    with dying_after_commit_to("search_outbox"):
        resume(
            alerts.stream_search_alerts,
            requests_df,
            processed_jobs=[extraction(1, 1), extraction(2, 2)],
        )
    later_extractions = [
        extraction(3, 1, sponsors_visa=True),
        extraction(4, 3),
        extraction(5, 3),
    ]
    outbox_df = resume(
        alerts.stream_search_alerts, requests_df, processed_jobs=later_extractions
    )
    assert collect_unordered(outbox_df, "request_id", "raw_job_id") == Counter(
        [(1, 1), (2, 1), (1, 3)]
    )


def test_overdue_alert_is_raised_then_resolved_or_retracted(resume):
    job = alerts.stream_overdue_extractions
    postings = [
        *map(posting, (1, 2, 3)),
        posting(4, description=""),
        posting(5, scraped_at=timestamp_at(1)),
    ]
    assert resume(job, raw_jobs=postings).isEmpty()

    with dying_after_commit_to("extraction_deadlines"):
        resume(
            job,
            processed_jobs=[
                extraction(1, None, processed_at=timestamp_at(1, microseconds=1))
            ],
        )
    assert collect_by_key(resume(job), "id", "resolved_at") == {
        1: None,
        2: None,
        3: None,
    }

    late_extractions = [
        extraction(2, 1, processed_at=timestamp_at(1)),
        extraction(3, 2, processed_at=timestamp_at(2)),
    ]
    assert collect_by_key(
        resume(job, processed_jobs=late_extractions), "id", "resolved_at"
    ) == {2: timestamp_at(2), 3: None}


def test_watch_propagates_flag_updates_and_repairs_to_existing_postings(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_watch():
        requests_df = make_table_df(
            spark, "search_requests", [saved_search(1, sponsorship="register")]
        )
        return watch_warehouse(warehouse, str(tmp_path / "state"), requests=requests_df)

    extractions = [
        extraction(1, 1),
        extraction(2, 1, sponsors_visa=True, processed_at=timestamp_at(3)),
    ]
    append_to_warehouse(
        warehouse,
        raw_jobs=[posting(1), posting(2, description=""), posting(3)],
        processed_jobs=extractions,
    )
    assert collect_by_key(
        run_watch()["sponsor_jobs"], "extraction_id", "on_sponsor_register"
    ) == {2: False}

    warehouse.raw_jobs.upsert(
        make_table_df(
            spark, "raw_jobs", [posting(1, on_sponsor_register=True), posting(2)]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        # Fail the change feed after it lands the changes but before it commits its progress.
        patch.delattr(files, "publish")
        run_watch()
    outputs = run_watch()
    assert collect_ordered(outputs["job_volume"]) == [(timestamp_at().date(), 3, 1, 2)]
    assert collect_by_key(
        outputs["sponsor_jobs"], "extraction_id", "on_sponsor_register"
    ) == {1: True, 2: True}
    assert collect_by_key(outputs["overdue_extractions"], "id", "resolved_at") == {
        2: None,
        3: None,
    }
    assert collect_ordered(outputs["search_alerts"], "request_id", "raw_job_id") == [
        (1, 1)
    ]
