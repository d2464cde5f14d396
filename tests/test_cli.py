"""End-to-end CLI tests, from an empty directory to query results. Responses and names are synthetic."""

import json

import pytest

from tests.odd_tables import TERMS
from tests.results import collect_ordered
from tests.rows import (
    REGISTER_HEADER,
    timestamp_at,
    detail_response,
    extraction,
    hit,
    write_landing_files,
    posting,
    saved_search,
    search_response,
    append_to_warehouse,
    skill_term_rows,
    job_url,
)
from vacancylake.cli import main
from vacancylake.cli.options import BOARD_KEY_ENV_VAR
from vacancylake.queries.catalog import all_queries


def run(*args):
    return main([str(arg) for arg in args])


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    register = tmp_path / "register.csv"
    register.write_text(
        f"{REGISTER_HEADER}\nAcme Ltd,Leeds,,Worker (A rating),Skilled Worker\n"
    )
    write_landing_files(
        landing,
        search_responses=[search_response(1, hit(1), hit(2, employerName="Other"))],
        detail_responses=[
            detail_response(job_id, job_id, "Remote work with Python")
            for job_id in (1, 2)
        ],
        skill_terms=skill_term_rows(TERMS),
    )
    path_args = ["--landing", landing, "--warehouse", warehouse]

    assert run("init", "--warehouse", warehouse) == 0
    assert run("fetch-register", "--landing", landing, register) == 0
    assert run("daily", *path_args, "--rules", landing / "skill_terms.parquet") == 0
    assert run("repair", *path_args) == 0
    assert run("history", *path_args) == 0
    assert run("compact", "--warehouse", warehouse) == 0
    assert run("check", "--data", warehouse) == 0
    assert run("models", "--warehouse", warehouse, "--only", "flat_jobs") == 0
    assert run("clean", "--warehouse", warehouse) == 0

    run("check-register", "--landing", landing, "--output", tmp_path / "files")
    assert collect_ordered(spark.read.parquet(str(tmp_path / "files"))) == [
        (1, "current", [], 1, 0, 1, 0)
    ]
    run(
        "search",
        "--data",
        warehouse,
        "--sponsorship",
        "register",
        "--output",
        tmp_path / "found",
    )
    assert collect_ordered(
        spark.read.parquet(str(tmp_path / "found")), "apply_link", "work_mode"
    ) == [(job_url(1), "remote")]
    run("query", "top_skills", "--data", warehouse)
    assert "Python" in capsys.readouterr().out
    run("dashboard", "--warehouse", warehouse)
    assert "**Data Engineer** at **Acme Ltd**" in capsys.readouterr().out


def test_stages_run_individually_without_truncating_text_by_default(
    landing, warehouse, tmp_path
):
    write_landing_files(
        landing.folder,
        search_responses=[search_response(1, hit(1))],
        detail_responses=[detail_response(1, 1, "filler " * 1_000 + "visa")],
        skill_terms=skill_term_rows(TERMS),
    )
    path_args = ["--landing", landing.folder, "--warehouse", warehouse.folder]
    run(
        "ingest",
        *path_args,
        "--url-prefix",
        "board/",
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    run("extract", *path_args, "--rules", landing.path("skill_terms"))
    run("sponsors", *path_args)
    run("models", "--warehouse", warehouse.folder)
    assert collect_ordered(
        warehouse.analytics("sponsor_jobs").read(), "url", "sponsors_visa"
    ) == [("board/1", True)]


def test_streams_process_manual_postings_exactly_once(spark, warehouse, tmp_path):
    searches_path = (
        write_landing_files(tmp_path, search_requests=[saved_search(1)])
        + "/search_requests.parquet"
    )
    for job_id in (1, 2):
        entry_path = tmp_path / f"entered-{job_id}.json"
        entry_path.write_text(
            json.dumps(
                {"url": job_url(job_id), "scraped_at": timestamp_at().isoformat()}
            )
        )
        run("add", "--warehouse", warehouse.folder, entry_path)
        append_to_warehouse(
            warehouse,
            processed_jobs=[
                extraction(
                    job_id, max(collect_ordered(warehouse.raw_jobs.read(), "id"))
                )
            ],
        )
        watch_args = [
            "--state",
            tmp_path / "state",
            "--saved-searches",
            searches_path,
            "--output",
            tmp_path / str(job_id),
        ]
        run("watch", "--warehouse", warehouse.folder, *watch_args)

    assert collect_ordered(
        spark.read.parquet(f"{tmp_path}/2/job_volume"), "date", "jobs_posted"
    ) == [(timestamp_at().date(), 2)]
    assert sorted(
        collect_ordered(spark.read.parquet(f"{tmp_path}/2/search_alerts"), "url")
    ) == [job_url(1), job_url(2)]


def test_search_applies_default_facets_and_reports_match_count(warehouse, capsys):
    append_to_warehouse(
        warehouse,
        raw_jobs=[posting(1)],
        processed_jobs=[extraction(1, 1, seniority="lead")],
    )
    run("search", "--data", warehouse.folder, "--term", "engineer")
    assert "0 jobs found" in capsys.readouterr().out
    run("search", "--data", warehouse.folder, "--term", "engineer", "--seniority")
    output = capsys.readouterr().out
    assert "1 jobs found" in output and "❌" in output


def test_failed_check_returns_nonzero_exit_code(warehouse):
    append_to_warehouse(warehouse, processed_jobs=[extraction(1, 404)])
    assert run("check", "--data", warehouse.folder) == 1


def test_harvest_requires_api_key(landing, warehouse, monkeypatch):
    monkeypatch.delenv(BOARD_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=BOARD_KEY_ENV_VAR):
        run(
            "harvest",
            "--landing",
            landing.folder,
            "--warehouse",
            warehouse.folder,
            "--api-url",
            "https://example.com",
        )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    documented_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert documented_names >= all_queries().keys()
