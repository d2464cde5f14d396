"""Test the models on a synthetic job market with known structure and a few edge-case rows."""

from random import Random
from statistics import mean

import pytest

from tests.results import collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    extraction,
    write_landing_files,
    posting,
    skill_term_rows,
)
from vacancylake.learning.roles import role_clusters
from vacancylake.queries import inputs, learning, skills

STACKS = [
    ["Kafka", "Flink", "Scala", "C++"],
    ["Power BI", "Excel", "SQL", "C#"],
    ["PyTorch", "CUDA", "NumPy", "C"],
]
LEVELS = {
    "junior": ("You will be mentored.", 30_000),
    "mid": ("You work on your own.", 45_000),
    "senior": ("You bring deep expertise.", 70_000),
    "lead": ("You run the team.", 100_000),
}
TOWN_FACTORS = {"Leeds": 1.0, "London": 1.4}

JOBS = 600
HELD_OUT = range(450, JOBS)
OUTLIER_JOBS = range(JOBS, JOBS + 3)


def synthetic_job_profile(job_id):
    """Return a job's seniority, town and three of its stack's four skills, seeded by job ID."""
    rng = Random(job_id)
    return (
        rng.choice([*LEVELS]),
        rng.choice([*TOWN_FACTORS]),
        rng.sample(STACKS[job_id % 3], 3),
    )


def true_salary(job_id):
    level, town, _ = synthetic_job_profile(job_id)
    return round(LEVELS[level][1] * TOWN_FACTORS[town])


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    postings, extractions = [], []
    for job_id in range(JOBS):
        level, town, job_skills = synthetic_job_profile(job_id)
        timestamp = timestamp_at(60 if job_id in HELD_OUT else 0)
        salary = true_salary(job_id)
        text = f"<p>{LEVELS[level][0]}</p> We use {'/'.join(job_skills)}."
        postings.append(
            posting(job_id, location=town, description=text, scraped_at=timestamp)
        )
        fields = {
            "skills": job_skills,
            "seniority": level,
            "salary_min": salary,
            "salary_max": salary,
        }
        extractions.append(extraction(job_id, job_id, processed_at=timestamp, **fields))
    for job_id, text, job_skills in zip(
        OUTLIER_JOBS, [None, "", "🚀" * 9_000], [None, [], [None, " "]], strict=True
    ):
        postings.append(posting(job_id, title=text, location=None, description=text))
        extractions.append(
            extraction(
                job_id,
                job_id,
                skills=job_skills,
                seniority=None,
                salary_max=2_000_000_000,
            )
        )
    vocabulary = skill_term_rows(
        {skill.lower(): skill for stack in STACKS for skill in stack}
    )
    return write_landing_files(
        tmp_path_factory.mktemp("made"),
        raw_jobs=postings,
        processed_jobs=extractions,
        skill_terms=vocabulary,
    )


def test_salary_estimator_learns_seniority_and_location_effects(spark, market):
    predictions = collect_by_key(
        learning.salary_estimator(spark, market), "id", "predicted_salary"
    )
    assert (
        mean(abs(predictions[job_id] / true_salary(job_id) - 1) for job_id in HELD_OUT)
        < 0.03
    )
    assert all(10_000 <= predictions[job_id] <= 500_000 for job_id in OUTLIER_JOBS)


def test_seniority_classifier_infers_level_from_indirect_wording(spark, market):
    predictions = collect_by_key(
        learning.seniority_classifier(spark, market), "id", "data_split", "predicted"
    )
    assert [predictions[job_id] for job_id in HELD_OUT] == [
        ("test", synthetic_job_profile(job_id)[0]) for job_id in HELD_OUT
    ]
    assert {predictions[job_id][0] for job_id in OUTLIER_JOBS} == {"unlabelled"}


def test_skill_tagger_distinguishes_similar_names(spark, market):
    tags = collect_by_key(learning.skill_tagger(spark, market), "id", "predicted")
    assert [tags[job_id] for job_id in HELD_OUT] == [
        sorted(synthetic_job_profile(job_id)[2]) for job_id in HELD_OUT
    ]
    assert [tags[job_id] for job_id in OUTLIER_JOBS] == [[], [], []]


def test_skill_suggestions_rank_missing_stack_skills_first(spark, market):
    suggestions_by_job = collect_by_key(
        learning.skill_suggestions(spark, market), "id", "suggestions"
    )
    assert suggestions_by_job.keys() == set(HELD_OUT)
    for job_id, suggestions in suggestions_by_job.items():
        missing_skills = set(STACKS[job_id % 3]) - set(
            synthetic_job_profile(job_id)[2][1:]
        )
        assert set(suggestions[:2]) == {skill.lower() for skill in missing_skills}


def test_skill_communities_match_stacks(spark, market):
    expected = {
        skill.lower(): (min(map(str.lower, stack)), 4)
        for stack in STACKS
        for skill in stack
    }
    assert (
        collect_by_key(
            skills.skill_communities(spark, market),
            "skill",
            "community",
            "community_size",
        )
        == expected
    )


def test_role_clusters_match_stacks_and_write_summary_with_top_skills(
    spark, market, tmp_path
):
    clusters_df = role_clusters(
        inputs.extractions(spark, market),
        inputs.vocabulary(spark, market),
        str(tmp_path),
        count=3,
    )
    clusters = collect_by_key(clusters_df, "id", "cluster_id")
    assert clusters == {job_id: clusters[job_id % 3] for job_id in range(JOBS)}

    summary = collect_ordered(
        spark.read.parquet(str(tmp_path / "summary")),
        "cluster_id",
        "cluster_size",
        "leading_skills",
    )
    expected = {
        clusters[job_id]: (JOBS // 3, set(stack)) for job_id, stack in enumerate(STACKS)
    }
    assert {
        cluster_id: (size, set(top_skills)) for cluster_id, size, top_skills in summary
    } == expected
