from tests.results import collect_ordered
from tests.rows import extraction, make_table_df, posting
from vacancylake.plans import quality


def test_check_unique_compares_exact_values_and_ignores_nulls(spark):
    titles = ["a", "a", "A", "a ", "", "", None, None]
    postings_df = make_table_df(
        spark,
        "raw_jobs",
        [posting(job_id, title=title) for job_id, title in enumerate(titles)],
    )
    result = quality.check_unique({"jobs": postings_df}, {"jobs": ["id", "title"]})
    assert (result.passed, result.counts) == (False, {"jobs.id": 0, "jobs.title": 2})
    assert sorted(
        collect_ordered(result.violations, "repeated_value", "row_count")
    ) == [("", 2), ("a", 2)]


def test_check_not_null_counts_only_null_column_values(spark):
    extractions = [
        extraction(1, None, skills=None),
        extraction(2, 2, skills=[None], seniority="null"),
    ]
    tables = {"read": make_table_df(spark, "processed_jobs", extractions)}
    result = quality.check_not_null(
        tables, {"read": ["raw_job_id", "skills", "seniority"]}
    )
    assert result.counts == {
        "read.raw_job_id": 1,
        "read.skills": 1,
        "read.seniority": 0,
    }
    assert quality.check_not_null(tables, {"read": ["seniority"]}).passed


def test_check_references_ignores_null_foreign_keys(spark):
    extractions_df = make_table_df(
        spark, "processed_jobs", map(extraction, (1, 2, 3, 4), (1, None, 9, 9))
    )
    result = quality.check_references(
        extractions_df,
        "raw_job_id",
        make_table_df(spark, "raw_jobs", [posting(1)]),
        "id",
    )
    assert (sorted(collect_ordered(result.violations, "id")), result.passed) == (
        [3, 4],
        False,
    )


def test_check_categories_uses_allowed_values_per_column(spark):
    rows = [
        extraction(1, 1, seniority="remote", work_mode="unknown"),
        extraction(2, 2, seniority=None),
    ]
    result = quality.check_categories(make_table_df(spark, "processed_jobs", rows))
    assert collect_ordered(result.violations) == [("seniority", "remote", 1)]
    assert result.counts == {"seniority": 1, "work_mode": 0, "contract_type": 0}
