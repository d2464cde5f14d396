"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from vacancylake.queries import (
    extraction,
    ingest,
    market,
    marts,
    search,
    skills,
    sponsors,
)


@pytest.fixture
def plan_of(spark_without_broadcasts, sample_dir, capsys):
    def explain(query):
        query(spark_without_broadcasts, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        marts.headline_kpis,
        marts.top_skills,
        marts.top_salary_bands,
        marts.jobs_enriched,
        search.find_jobs,
        search.facet_counts,
        sponsors.register_summary,
        market.employer_profiles,
        market.approx_salary_quantiles,
        market.yearly_salary_bands,
    ],
)
def test_analytics_prune_description_column_and_do_not_force_broadcast(plan_of, query):
    assert not re.search(
        "description|Broadcast|Cartesian|EvalPython|InArrow", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [extraction.extract_skills, extraction.extract_salary, extraction.visa_flag_audit],
)
def test_extraction_rules_run_in_jvm(plan_of, query):
    assert not re.search("EvalPython|InArrow|NestedLoop|Cartesian", plan_of(query))


def test_extraction_rule_prunes_unused_columns_and_expressions(plan_of):
    plan = plan_of(extraction.extract_experience)
    assert "ReadSchema: struct<id:bigint,description:string>" in plan
    assert "hybrid" not in plan


def test_facet_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(work_mode.*In\(contract_type", plan_of(search.find_jobs)
    )


def test_unprocessed_jobs_pushes_down_id_range_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id", plan_of(extraction.unprocessed_jobs)
    )


def test_top_n_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(marts.top_salary_bands)


@pytest.mark.parametrize(
    "query", [search.search_request_results, skills.top_skills_by_location]
)
def test_top_n_per_key_applies_partial_limit_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "query",
    [ingest.ingest_run_metrics, ingest.keyword_yield, ingest.listing_salary_changes],
)
def test_response_json_is_not_reparsed_per_plan_branch(plan_of, query):
    assert "from_json" not in plan_of(query)
