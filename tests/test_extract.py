"""Tests for processing the extraction backlog. Model replies are synthetic."""

from collections import Counter

import pytest

from tests.odd_tables import TERMS
from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    extraction,
    make_table_df,
    model_reply,
    posting,
    append_to_warehouse,
    skill_term_rows,
    job_url,
)
from vacancylake.jobs.extract import (
    ModelExtractor,
    RuleExtractor,
    extract_backlog,
    refresh_backlog,
    reply_quarantine,
    write_prompts,
)
from vacancylake.plans.vocabulary import Vocabulary
from vacancylake.schemas import EXTRACTED_FIELDS
from vacancylake.sources.language_model import RecordedModelClient


class SpyModel:
    """Test spy that replays recorded replies and tracks the posting URLs requested in each call."""

    def __init__(self, spark, replies):
        self._recorded = RecordedModelClient(
            make_table_df(spark, "model_replies", replies)
        )
        self.asked = []

    def replies_to(self, prompts):
        self.asked.append(sorted(collect_ordered(prompts, "url")))
        return self._recorded.replies_to(prompts)


def test_invalid_reply_does_not_block_other_postings(spark, warehouse):
    postings = [*map(posting, (1, 2, 3, 4)), posting(5, description="")]
    append_to_warehouse(
        warehouse, raw_jobs=postings, processed_jobs=[extraction(40, 4)]
    )
    replies = [
        model_reply(1, 1, "I cannot help"),
        model_reply(3, 1, '{"seniority": "lead"}', replied_at=timestamp_at(1)),
        model_reply(2, 1, '{"seniority": "junior"}', replied_at=timestamp_at(1)),
        model_reply(4, 2, None, failure="timed out"),
        model_reply(5, 4, "not asked for"),
        model_reply(6, 5, "{}"),
    ]
    model = SpyModel(spark, replies * 2)

    result = extract_backlog(warehouse, ModelExtractor(model))
    assert (result.found, result.written, result.failed) == (3, 1, 2)
    assert collect_ordered(result.rows, "raw_job_id", "seniority", "processed_at") == [
        (1, "junior", timestamp_at(1))
    ]

    assert extract_backlog(warehouse, ModelExtractor(model)).written == 0
    assert model.asked == [
        [job_url(1), job_url(2), job_url(3)],
        [job_url(2), job_url(3)],
    ]
    assert sorted(
        collect_by_key(warehouse.processed_jobs.read(), "id", "raw_job_id").values()
    ) == [1, 4]
    assert collect_by_key(
        reply_quarantine(warehouse).read(), "reply_id", "reason", "reply_text"
    ) == {
        1: ("invalid_json", "I cannot help"),
        4: ("call_failed", None),
    }


def test_rule_extractor_processes_entire_backlog(spark, warehouse):
    description = "Senior role, hybrid. 4+ years of Python and K8s. Visa offered."
    append_to_warehouse(
        warehouse,
        raw_jobs=[
            posting(1, description=description),
            posting(2, description=" ", salary_raw=None),
        ],
    )
    extractor = RuleExtractor(
        Vocabulary(make_table_df(spark, "skill_terms", skill_term_rows(TERMS)))
    )

    assert collect_by_key(
        extract_backlog(warehouse, extractor).rows, "raw_job_id", *EXTRACTED_FIELDS
    ) == {
        1: (
            ["Kubernetes", "Python"],
            40_000,
            50_000,
            "senior",
            "hybrid",
            4,
            True,
            "unknown",
        ),
        2: ([], None, None, "unknown", "unknown", None, False, "unknown"),
    }
    assert extract_backlog(warehouse, extractor).found == 0
    assert collect_unordered(warehouse.processed_jobs.read(), "raw_job_id") == Counter(
        [1, 2]
    )


def test_backlog_refreshes_incrementally_without_rescanning_old_postings(
    spark, warehouse
):
    append_to_warehouse(
        warehouse,
        raw_jobs=[
            posting(1),
            posting(2),
            *(posting(n, description="") for n in range(3, 3_000)),
        ],
    )
    assert collect_unordered(refresh_backlog(warehouse).rows, "id") == Counter([1, 2])
    previous_version = warehouse.raw_jobs.version
    previous_files = set(warehouse.raw_jobs.read().inputFiles())

    append_to_warehouse(
        warehouse, raw_jobs=[posting(3_000)], processed_jobs=[extraction(1, 1)]
    )
    updates = [posting(2, description="edited"), posting(3, description="repaired")]
    warehouse.raw_jobs.upsert(make_table_df(spark, "raw_jobs", updates))
    assert previous_files.isdisjoint(
        warehouse.raw_jobs.written_since(previous_version).inputFiles()
    )
    expected = {2: "edited", 3: "repaired", 3_000: "text"}
    assert (
        collect_by_key(refresh_backlog(warehouse).rows, "id", "description") == expected
    )

    warehouse.raw_jobs.compact()
    assert (
        collect_by_key(refresh_backlog(warehouse).rows, "id", "description") == expected
    )


@pytest.mark.parametrize("limit", [None, 3_000])
def test_prompts_round_trip_through_json_lines(spark, tmp_path, limit):
    description = 'a "quote", {braces}, 100%s \\ \r\n\u2028 ' + "🚀" * 3_000
    postings = make_table_df(
        spark, "raw_jobs", [posting(1, company=None, description=description)]
    )
    (prompt_row,) = write_prompts(
        postings,
        make_table_df(spark, "processed_jobs", []),
        str(tmp_path / "prompts"),
        limit,
    ).collect()

    assert prompt_row.posting_block == (
        f"Job Title: Data Engineer\nCompany: \nSalary Info: 40000.0 - 50000.0\nDescription: {description[:limit]}"
    )
    assert prompt_row.posting_block in prompt_row.prompt
    assert all(f'"{name}"' in prompt_row.prompt for name in EXTRACTED_FIELDS)
