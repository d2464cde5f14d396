"""Validate approximate and heuristic queries against exact results on the sample and edge-case tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.results import collect_by_key, collect_ordered, run_sql
from tests.rows import make_table_df, write_landing_files, posting
from vacancylake.plans.employers import heavy_advertisers
from vacancylake.queries import market, skills
from vacancylake.queries.inputs_sql import (
    JOBS_CTE,
    LATEST_EXTRACTIONS_CTE,
    SKILL_SET,
    key,
    stated_pay_cte,
)
from vacancylake.queries.skills_sql import EXACT_EMPLOYERS_PER_SKILL
from vacancylake.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    return (
        sample_dir
        if request.param == "sample"
        else write_landing_files(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
        )
    )


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def build_skill_adjacency(data_dir):
    """Return the sorted co-occurring skills and their weighted adjacency matrix."""
    skill_sets = query_exact_rows(
        data_dir, f"SELECT coalesce({SKILL_SET}, []) FROM processed_jobs"
    )
    weights = Counter(
        pair
        for (skill_set,) in skill_sets
        for pair in combinations(sorted(skill_set), 2)
    )
    index_by_skill = {
        skill: index
        for index, skill in enumerate(
            sorted({skill for pair in weights for skill in pair})
        )
    }
    matrix = np.zeros((len(index_by_skill), len(index_by_skill)))
    for (a, b), weight in weights.items():
        matrix[index_by_skill[a], index_by_skill[b]] = weight
    return list(index_by_skill), matrix + matrix.T


def test_employer_estimates_are_within_tolerance_and_job_counts_are_exact(
    spark, data_dir
):
    actual = {
        row[:2]: row[2:]
        for row in collect_ordered(skills.approx_employers_per_skill(spark, data_dir))
    }
    assert actual == {
        (skill, month): (job_count, pytest.approx(employer_count, rel=0.05, abs=2))
        for skill, month, job_count, employer_count in query_exact_rows(
            data_dir, EXACT_EMPLOYERS_PER_SKILL
        )
    }


def test_salary_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    midpoints_sql = f"WITH {JOBS_CTE}, {stated_pay_cte('jobs')} SELECT seniority, location, midpoint FROM paid ORDER BY midpoint"
    for seniority, location, midpoint in query_exact_rows(data_dir, midpoints_sql):
        for group in (
            ("band", seniority, location),
            ("seniority", seniority, None),
            ("all", None, None),
        ):
            groups[group].append(midpoint)

    actual = {
        row[:3]: row[3:]
        for row in collect_ordered(market.approx_salary_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (size, *estimates) in actual.items():
        values = groups[group]
        tolerance = 0.005 * size + 1
        assert size == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * size
                <= bisect_right(values, estimate) + tolerance
            )


def test_heavy_advertisers_are_detected_in_long_tailed_data(spark):
    long_tail = [f"firm {index}" for index in range(6_642)]
    names = long_tail + [" Flood", "flood"] * 1_660 + ["edge"] * 20 + ["low"] * 18
    postings = [
        posting(posting_id, company=name)
        for posting_id, name in enumerate([*names, "", None])
    ]
    actual = heavy_advertisers(
        make_table_df(spark, "raw_jobs", postings).repartition(5)
    )
    assert sorted(collect_ordered(actual)) == [
        ("edge", 20, 10_000),
        ("flood", 3_320, 10_000),
    ]


def test_heavy_advertisers_match_exact_counts(spark, data_dir):
    counts = dict(
        query_exact_rows(
            data_dir,
            f"SELECT {key('company')} AS k, count(*) FROM raw_jobs WHERE k <> '' GROUP BY k",
        )
    )
    total = sum(counts.values())
    actual = collect_by_key(
        market.approx_heavy_advertisers(spark, data_dir),
        "employer_key",
        "postings",
        "total_postings",
    )
    assert actual == {
        name: (count, total) for name, count in counts.items() if count * 500 >= total
    }


def test_skill_centrality_matches_exact_pagerank(spark, data_dir):
    names, matrix = build_skill_adjacency(data_dir)
    size = len(names)
    exact_scores = np.linalg.solve(
        np.eye(size) - 0.85 * matrix / matrix.sum(axis=0), np.full(size, 0.15 / size)
    )
    assert collect_by_key(
        skills.skill_centrality(spark, data_dir), "skill", "neighbours", "score"
    ) == {
        name: (np.count_nonzero(edge_weights), pytest.approx(score, rel=0.001))
        for name, edge_weights, score in zip(names, matrix, exact_scores, strict=True)
    }


def test_skill_communities_meet_modularity_threshold_and_are_deterministic(
    spark, sample_dir
):
    names, matrix = build_skill_adjacency(sample_dir)
    actual = collect_by_key(
        skills.skill_communities(spark, sample_dir),
        "skill",
        "community",
        "community_size",
    )
    labels = np.array([actual[name][0] for name in names])
    for label in set(labels):
        members = [name for name in names if actual[name][0] == label]
        assert {actual[name] for name in members} == {(min(members), len(members))}

    edge_fractions = matrix / matrix.sum()
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )
    assert modularity_matrix[labels[:, None] == labels].sum() >= 0.2
    assert (
        collect_by_key(
            skills.skill_communities(spark, sample_dir),
            "skill",
            "community",
            "community_size",
        )
        == actual
    )


def test_similar_sponsor_jobs_are_top_five_by_jaccard_similarity(spark, data_dir):
    jobs_sql = f"""
        WITH {LATEST_EXTRACTIONS_CTE}
        SELECT r.id, on_sponsor_register, {SKILL_SET} AS members
        FROM raw_jobs r JOIN latest ON raw_job_id = r.id WHERE len(members) > 0
    """
    sources, targets = {}, {}
    for job_id, on_register, skill_set in query_exact_rows(data_dir, jobs_sql):
        (targets if on_register else sources)[job_id] = set(skill_set)

    actual = defaultdict(dict)
    for source, _, target, similarity in sorted(
        collect_ordered(skills.similar_sponsor_jobs(spark, data_dir))
    ):
        actual[source][target] = similarity
    for source, source_skills in sources.items():
        scores = {
            target: len(source_skills & target_skills)
            / len(source_skills | target_skills)
            for target, target_skills in targets.items()
        }
        top_scores = sorted(
            (score for score in scores.values() if score >= 0.5), reverse=True
        )[:5]
        assert (
            list(actual[source].values())
            == [scores[target] for target in actual[source]]
            == top_scores
        )


@pytest.mark.parametrize(
    "query",
    [
        skills.approx_employers_per_skill,
        skills.skill_centrality,
        skills.skill_communities,
        skills.similar_sponsor_jobs,
        market.approx_salary_quantiles,
        market.approx_heavy_advertisers,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(
        spark, write_landing_files(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()))
    ).isEmpty()
