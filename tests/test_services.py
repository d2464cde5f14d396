"""Test the jobs that call external services, using fake services, responses and API keys."""

import json
from io import BytesIO

import pytest

from tests.fake_services import FakeService, completion
from tests.results import collect_by_key, collect_ordered
from tests.rows import REGISTER_HEADER, hit, posting, append_to_warehouse, job_url
from vacancylake.jobs.extract import ModelExtractor, extract_backlog
from vacancylake.jobs.harvest import download_register, harvest_board, build_searches
from vacancylake.jobs.ingest import ingest_postings
from vacancylake.jobs.sponsors import refresh_register
from vacancylake.plans.extraction import build_prompts
from vacancylake.sources.board import HttpJobBoardClient, build_basic_auth_header
from vacancylake.sources.http import HttpClient
from vacancylake.sources.language_model import (
    HostedModelClient,
    build_bearer_auth_header,
)

SERVICE_URL = "https://service.example.com"


def client(service, headers=None):
    return HttpClient(
        headers or {}, concurrency=2, backoff_seconds=0, transport=service
    )


@pytest.mark.parametrize(
    ("answers", "status", "calls"),
    [
        ([None, (429, ""), (200, "")], 200, 3),
        ([(404, "")], 404, 1),
        ([(503, "")], 503, 3),
        ([None], None, 3),
    ],
)
def test_client_retries_only_transient_failures(tmp_path, answers, status, calls):
    service = FakeService(tmp_path / "log", {"": answers})
    response = client(service).call(SERVICE_URL)
    assert (
        response.http_status,
        response.failure is None,
        len(service.requests()),
    ) == (status, bool(status), calls)


def test_client_repr_omits_api_key():
    assert "made-up-key" not in repr(
        HttpClient(build_bearer_auth_header("made-up-key"))
    )


def test_harvest_saves_all_responses_and_fetches_each_new_job_once(
    spark, landing, warehouse, tmp_path
):
    append_to_warehouse(warehouse, raw_jobs=[posting(1)])
    responses = {
        "keywords=AI+engineer": [(401, "denied")],
        "/search": [(200, json.dumps({"results": [hit(1), hit(2), hit(3)]}))],
        "/jobs/2": [(200, '{"jobDescription": "full text"}')],
        "/jobs/3": [(404, "")],
    }
    service = FakeService(tmp_path / "log", responses)
    board = HttpJobBoardClient(
        SERVICE_URL, client(service, build_basic_auth_header("made-up-key"))
    )

    result = harvest_board(board, build_searches(spark), landing, warehouse)
    assert (result.found, result.written, result.failed) == (2, 7, 2)
    urls = [request["url"] for request in service.requests()]
    assert len(urls) == 7
    assert (
        f"{SERVICE_URL}/search?keywords=data+engineer&locationName=United+Kingdom&resultsToTake=100"
        in urls
    )
    assert {request["Authorization"] for request in service.requests()} == {
        "Basic bWFkZS11cC1rZXk6"
    }
    assert (
        collect_by_key(landing.read("search_responses"), "keyword", "http_status")[
            "AI engineer"
        ]
        == 401
    )

    ingested_df = ingest_postings(landing, warehouse).rows
    assert collect_by_key(ingested_df, "url", "description") == {
        job_url(2): "full text",
        job_url(3): "",
    }


def test_hosted_model_reuses_valid_replies_from_landing_zone(
    landing, warehouse, tmp_path
):
    append_to_warehouse(
        warehouse,
        raw_jobs=[
            posting(job_id, description=f"advert {job_id}") for job_id in (1, 2, 3)
        ],
    )
    responses = {
        "advert 1": [completion('{"seniority": "lead"}')],
        "advert 2": [completion("Sorry"), completion('{"seniority": "mid"}')],
        "advert 3": [(400, "refused")],
    }
    service = FakeService(tmp_path / "log", responses)
    model = HostedModelClient(
        SERVICE_URL,
        "small",
        client(service, build_bearer_auth_header("made-up-key")),
        landing,
    )

    model.replies_to(build_prompts(warehouse.raw_jobs.read()))
    result = extract_backlog(warehouse, ModelExtractor(model))

    assert collect_by_key(result.rows, "raw_job_id", "seniority") == {
        1: "lead",
        2: "mid",
    }
    payloads = [json.loads(request["payload"]) for request in service.requests()]
    assert sorted(
        payload["messages"][0]["content"][-1] for payload in payloads
    ) == list("12233")
    assert {(payload["model"], payload["temperature"]) for payload in payloads} == {
        ("small", 0)
    }
    failures = collect_by_key(
        landing.read("model_replies"), "reply_id", "failure"
    ).values()
    assert sorted(filter(None, failures)) == ["no completion in an HTTP 400 answer"] * 2


def test_hosted_model_saves_every_batch_including_postings_without_url(
    landing, warehouse, tmp_path
):
    append_to_warehouse(
        warehouse,
        raw_jobs=[
            *map(posting, range(10)),
            posting(10, url=None),
            posting(11, url=None),
        ],
    )
    service = FakeService(tmp_path / "log", {"": [completion("{}")]})
    model = HostedModelClient(
        SERVICE_URL, "small", client(service), landing, wave_size=5
    )
    assert sorted(
        collect_ordered(
            extract_backlog(warehouse, ModelExtractor(model)).rows, "raw_job_id"
        )
    ) == list(range(12))
    assert (
        len(service.requests())
        == len(collect_by_key(landing.read("model_replies"), "reply_id", "url"))
        == 12
    )


def test_failed_or_truncated_download_does_not_replace_register(
    landing, warehouse, tmp_path
):
    class TruncatedBody(BytesIO):
        length = 100

    service = FakeService(
        tmp_path / "log",
        {"": [(200, f"\ufeff{REGISTER_HEADER}\r\nAcme Ltd,Leeds\r\n"), (404, "gone")]},
    )
    assert download_register(landing, SERVICE_URL, client(service))
    assert not download_register(landing, SERVICE_URL, client(service))
    assert not download_register(
        landing,
        SERVICE_URL,
        client(lambda *_: (200, TruncatedBody(f"{REGISTER_HEADER}\r\nAc".encode()))),
    )

    assert collect_by_key(
        landing.read("register_downloads"), "download_id", "http_status"
    ) == {1: 200, 2: 404, 3: None}
    assert collect_ordered(
        refresh_register(landing, warehouse).rows, "organisation", "town"
    ) == [("Acme Ltd", "Leeds")]


@pytest.mark.parametrize(
    ("all_pages", "searches", "cut_short"), [(False, 2, 2), (True, 4, 1)]
)
def test_harvest_paginates_or_reports_truncation_on_full_page(
    spark, landing, warehouse, tmp_path, all_pages, searches, cut_short
):
    def make_page(*job_ids):
        return [(200, json.dumps({"results": [*map(hit, job_ids)]}))]

    responses = {
        "keywords=stuck": make_page(4, 5),
        "resultsToSkip=2": make_page(3),
        "/search": make_page(1, 2),
        "/jobs/": [(404, "")],
    }
    board = HttpJobBoardClient(
        SERVICE_URL, client(FakeService(tmp_path / "log", responses)), 2, all_pages
    )
    result = harvest_board(
        board, build_searches(spark, ["paged", "stuck"]), landing, warehouse
    )
    assert (result.found, result.shortened) == (4 + all_pages, cut_short)
    assert landing.read("search_responses").count() == searches
