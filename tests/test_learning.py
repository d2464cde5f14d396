"""Tests for the ML models: accuracy on held-out data and behaviour on edge cases and minimal input."""

import math
import random
import re
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_edge_case_tables
from tests.results import (
    apply_to_texts,
    collect_unordered,
    collect_by_key,
    collect_ordered,
    run_sql,
)
from tests.rows import (
    timestamp_at,
    extraction,
    make_table_df,
    write_landing_files,
    posting,
    skill_term_rows,
)
from vacancylake.learning import forecast, suggestions
from vacancylake.learning.phrases import count_by_label, phrase_ids, word_vector
from vacancylake.queries import learning
from vacancylake.queries.inputs_sql import SKILL_SET
from vacancylake.schemas import TABLE_SCHEMAS, SENIORITIES
from vacancylake.session import create_literal_df


def split(rows, split_name):
    return [row for row in rows if row.data_split == split_name]


def test_salary_estimator_beats_median_baseline(spark, sample_dir):
    rows = learning.salary_estimator(spark, sample_dir).collect()
    median_salary = median(row.stated_salary for row in split(rows, "train"))
    mae = mean(
        abs(row.stated_salary - row.predicted_salary) for row in split(rows, "test")
    )
    assert mae <= 0.65 * mean(
        abs(row.stated_salary - median_salary) for row in split(rows, "test")
    )
    assert all(0 < row.predicted_salary < math.inf for row in rows)


def test_seniority_classifier_meets_accuracy_threshold(spark, sample_dir):
    rows = learning.seniority_classifier(spark, sample_dir).collect()
    assert mean(row.predicted == row.label for row in split(rows, "test")) >= 0.8
    assert all(
        row.predicted in SENIORITIES and 0.25 <= row.confidence <= 1 for row in rows
    )


def test_skill_tagger_meets_micro_f1_threshold(spark, sample_dir):
    rows = split(learning.skill_tagger(spark, sample_dir).collect(), "test")
    true_positives = sum(len(set(row.predicted) & set(row.labels)) for row in rows)
    assert (
        2 * true_positives / sum(len(row.predicted) + len(row.labels) for row in rows)
        >= 0.75
    )


def test_suggestion_hit_rate_beats_popularity_baseline(spark, sample_dir):
    train_sql = f"SELECT unnest({SKILL_SET}) AS skill FROM processed_jobs WHERE processed_at < '2026-10-01'"
    ranked_skills = run_sql(
        sample_dir,
        f"SELECT skill FROM ({train_sql}) GROUP BY 1 ORDER BY count(*) DESC, 1",
    )
    popular_skills = ranked_skills["skill"].to_pylist()
    job_skills = run_sql(
        sample_dir, f"SELECT id, {SKILL_SET} AS skills FROM processed_jobs"
    ).to_pydict()
    skills_by_id = dict(zip(job_skills["id"], job_skills["skills"], strict=True))

    hits = baseline_hits = 0
    for job_id, hidden_skill, suggested_skills in collect_ordered(
        learning.skill_suggestions(spark, sample_dir)
    ):
        known_skills = set(skills_by_id[job_id]) - {hidden_skill}
        assert len(set(suggested_skills) & set(popular_skills) - known_skills) == 5
        hits += hidden_skill in suggested_skills
        baseline_hits += (
            hidden_skill
            in [skill for skill in popular_skills if skill not in known_skills][:5]
        )
    assert hits >= 1.5 * baseline_hits > 0


def test_role_clusters_are_compact_around_their_centroids(spark, sample_dir):
    terms_sql = f"SELECT id, unnest({SKILL_SET}) AS term FROM processed_jobs"
    skills_sql = f"SELECT DISTINCT id, skill, 1 AS held FROM ({terms_sql}) JOIN skill_terms USING (term)"
    vectors = (
        run_sql(sample_dir, skills_sql)
        .to_pandas()
        .pivot(index="id", columns="skill", values="held")
        .fillna(0)
    )
    assignments = collect_by_key(
        learning.role_clusters(spark, sample_dir), "id", "cluster_id", "distance"
    )
    assert assignments.keys() == set(vectors.index)

    clusters, distances = map(
        np.array, zip(*(assignments[job_id] for job_id in vectors.index), strict=True)
    )
    centroids = vectors.groupby(clusters).mean()
    squared_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert distances == pytest.approx(
        squared_distances[np.arange(len(clusters)), clusters]
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-9) >= 0.95
    assert distances.sum() <= 0.82 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_volume_forecast_beats_daily_mean_baseline(spark, sample_dir):
    rows = learning.job_volume_forecast(spark, sample_dir).collect()
    test_rows = split(rows, "test")
    test_start_date = min(row.date for row in test_rows)
    scrape_dates = run_sql(sample_dir, "SELECT scraped_at::DATE AS day FROM raw_jobs")[
        "day"
    ].to_pylist()
    daily_mean = (
        sum(day < test_start_date for day in scrape_dates)
        / (test_start_date - min(scrape_dates)).days
    )

    assert (len(test_rows), len(split(rows, "future"))) == (28, 28)
    mae = mean(abs(row.forecast - row.jobs_posted) for row in test_rows)
    assert mae <= 0.9 * mean(abs(daily_mean - row.jobs_posted) for row in test_rows)


def test_backtest_learns_weekly_seasonality_without_data_leakage(spark):
    def run_backtest(surge):
        daily_counts = [
            (1 if day % 7 > 4 else 9) + (surge if day >= 84 else 0)
            for day in range(112)
        ]
        days = [
            day for day, job_count in enumerate(daily_counts) for _ in range(job_count)
        ]
        postings_df = make_table_df(
            spark,
            "raw_jobs",
            [
                posting(job_id, scraped_at=timestamp_at(day))
                for job_id, day in enumerate(days)
            ],
        )
        return collect_by_key(
            forecast.forecast_volume(postings_df).filter("data_split = 'test'"),
            "date",
            "forecast",
        )

    baseline = run_backtest(surge=0)
    assert baseline == {
        day: pytest.approx(1 if day.weekday() > 4 else 9, rel=0.15) for day in baseline
    }
    assert run_backtest(surge=50) == baseline


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (learning.salary_estimator, "round(predicted_salary)"),
        (learning.seniority_classifier, "struct(predicted, round(confidence, 6))"),
        (learning.skill_tagger, "predicted"),
    ],
)
def test_edge_case_rows_get_predictions_without_label_leakage(
    spark, tmp_path, query, prediction
):
    tables = make_edge_case_tables()
    test_ids = {
        row["id"] for row in tables["raw_jobs"] if row["scraped_at"] > timestamp_at(25)
    }
    label_overrides = {"skills": ["Java"], "salary_min": 400_000, "salary_max": 400_000}
    if query is learning.salary_estimator:
        del label_overrides["skills"]
    else:
        label_overrides["seniority"] = "lead"
    relabelled_rows = [
        row | label_overrides if row["raw_job_id"] in test_ids else row
        for row in tables["processed_jobs"]
    ]

    original_predictions = collect_by_key(
        query(spark, write_landing_files(tmp_path / "before", **tables)),
        "id",
        F.expr(prediction),
    )
    relabelled_df = query(
        spark,
        write_landing_files(
            tmp_path / "after", **tables | {"processed_jobs": relabelled_rows}
        ),
    )
    assert (
        collect_by_key(relabelled_df, "id", F.expr(prediction)) == original_predictions
    )
    assert None not in original_predictions.values()


@pytest.mark.parametrize(
    ("query", "rows_from_one_posting"),
    [
        (learning.salary_estimator, 1),
        (learning.seniority_classifier, 1),
        (learning.skill_tagger, 1),
        (learning.role_clusters, 1),
        (learning.skill_suggestions, 1),
        (learning.job_volume_forecast, 56),
    ],
)
def test_models_handle_empty_training_set(
    spark, tmp_path, query, rows_from_one_posting
):
    data_dir = write_landing_files(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()))
    assert query(spark, data_dir).collect() == []

    post_cutoff_row = extraction(
        1, 1, skills=["sql", "go", "dbt"], processed_at=timestamp_at(60)
    )
    write_landing_files(
        tmp_path,
        raw_jobs=[posting(1, scraped_at=timestamp_at(60))],
        processed_jobs=[post_cutoff_row],
        skill_terms=skill_term_rows({"sql": "SQL"}),
    )
    assert len(query(spark, data_dir).collect()) == rows_from_one_posting


def test_returns_fewer_suggestions_when_too_few_skills_exist(spark, tmp_path):
    rows = [
        extraction(1, 1, skills=["a", "b"]),
        extraction(2, 2, skills=["c"]),
        extraction(
            3, 3, skills=[None, " B", "a", "unseen"], processed_at=timestamp_at(60)
        ),
    ]
    extractions_df = make_table_df(spark, "processed_jobs", rows)
    model_dir = str(tmp_path / "model")
    suggestions.train(extractions_df, model_dir, learning.TRAIN_CUTOFF_DATE)
    predictions_df = suggestions.predict(
        suggestions.held_out(extractions_df, learning.TRAIN_CUTOFF_DATE), model_dir
    )
    assert collect_ordered(predictions_df, "hidden_skill", "suggestions") == [
        ("b", ["b", "c"])
    ]


def test_weak_association_rule_outranks_popularity_fallback(spark, tmp_path):
    skill_lists = [["x", "rare"], *[["x", "y"]] * 40, *[list("abcde")] * 5]
    rows = [
        extraction(job_id, job_id, skills=skills)
        for job_id, skills in enumerate(skill_lists)
    ]
    rows.append(
        extraction(99, 99, skills=["rare", "x", "y"], processed_at=timestamp_at(60))
    )
    make_table_df(spark, "processed_jobs", rows).write.parquet(
        str(tmp_path / "processed_jobs.parquet")
    )
    assert collect_ordered(learning.skill_suggestions(spark, str(tmp_path))) == [
        (99, "rare", ["rare", *"abcd"])
    ]


def write_rules(spark, model_dir, rules):
    create_literal_df(spark, rules, suggestions.RULES_SCHEMA).write.parquet(
        f"{model_dir}/rules"
    )
    create_literal_df(spark, [], suggestions.POPULARITY_SCHEMA).write.parquet(
        f"{model_dir}/popularity"
    )
    return str(model_dir)


def test_suggestions_rank_by_summed_rule_scores_regardless_of_partitioning(
    either_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suggestions, "_SETS_PER_BLOCK", 5)
    monkeypatch.setattr(suggestions, "_RULES_PER_SHARE", 1_000)
    rng = random.Random(0)
    skills = [f"{'aéz'[i % 3]}{i}" for i in range(300)]
    rules = [
        (antecedent, consequent, rng.randrange(8))
        for antecedent in skills[:12]
        for consequent in rng.sample(skills, 200)
    ]
    rules += [(antecedent, "never strongest", 5) for antecedent in skills[:12]]
    input_rows = [
        (job_id, rng.sample(skills[:14], job_id % 13)) for job_id in range(60)
    ]
    expected = {}
    for job_id, known_skills in input_rows:
        total_scores = defaultdict(int)
        for antecedent, consequent, score in rules:
            if antecedent in known_skills and consequent not in known_skills:
                total_scores[consequent] += score
        expected[job_id] = sorted(
            sorted(total_scores), key=total_scores.get, reverse=True
        )[:5]
    input_df = create_literal_df(
        either_spark, input_rows, "id long, known array<string>"
    )
    predictions_df = suggestions.predict(
        input_df, write_rules(either_spark, tmp_path, rules)
    )
    assert collect_by_key(predictions_df, "id", "suggestions") == expected
    assert any("never strongest" in top_skills for top_skills in expected.values())


def test_suggestions_avoid_shuffling_every_job_rule_pair(
    spark_without_broadcasts, tmp_path
):
    spark, job_count = spark_without_broadcasts, 500

    def get_shuffle_write_bytes():
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    rules = [("sql", f"tool {i}", i) for i in range(2_000)]
    input_df = create_literal_df(
        spark,
        [(job_id, ["sql", f"rare {job_id}"]) for job_id in range(job_count)],
        "id long, known array<string>",
    )
    model_dir = write_rules(spark, tmp_path, rules)
    bytes_before = get_shuffle_write_bytes()
    actual = collect_by_key(
        suggestions.predict(input_df, model_dir, count=2), "id", "suggestions"
    )
    assert actual == dict.fromkeys(range(job_count), ["tool 1999", "tool 1998"])
    assert 0 < get_shuffle_write_bytes() - bytes_before < 2 * job_count * len(rules)


def test_phrase_id_overlap_matches_ngram_overlap(spark):
    texts = [
        "C++ and C#, not C.",
        "<p>not c</p>",
        "AND\tc#/élan",
        "élan vital",
        "c not",
    ]

    def extract_ngrams(text):
        words = re.findall(r"[\w+#]+", text.lower())
        return {*words, *zip(words, words[1:], strict=False)}

    ids_by_text = apply_to_texts(spark, lambda text: phrase_ids(text, 2**30), texts)
    for a in texts:
        for b in texts:
            assert len(set(ids_by_text[a]) & set(ids_by_text[b])) == len(
                extract_ngrams(a) & extract_ngrams(b)
            )


def test_same_word_maps_to_distinct_features_per_column(spark):
    texts_df = create_literal_df(
        spark, [("Lead lead", "lead, you"), (None, None)], "title string, body string"
    )
    vectors = collect_ordered(
        texts_df.select(word_vector([F.col("title"), F.col("body")], 2**20))
    )
    assert [(vector.size, list(vector.values)) for vector in vectors] == [
        (2**20, [1, 1, 1]),
        (2**20, []),
    ]


def test_phrases_are_counted_per_label(spark):
    rows = [
        ([1, 2], ["a", None]),
        ([2, 3], ["a", "b", None]),
        ([], ["c"]),
        ([4], []),
    ] * 3
    expected = defaultdict(int)
    for phrases, labels in rows:
        for phrase in phrases:
            for label in labels:
                expected[phrase, label] += 1
    counts_df = count_by_label(
        create_literal_df(spark, rows, "phrases array<int>, labels array<string>")
    )
    assert set(collect_unordered(counts_df)) == {
        (*pair, count) for pair, count in expected.items()
    }


def test_empty_training_split_is_logged(spark, tmp_path, caplog):
    suggestions.train(
        make_table_df(spark, "processed_jobs", [extraction(1, 1)]),
        str(tmp_path),
        timestamp_at(-1).date(),
    )
    assert "nothing is learned" in caplog.text
