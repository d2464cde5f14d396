"""Tests for the data marts and dashboard metrics, using eight postings with hand-calculated results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    extraction,
    make_table_df,
    posting,
    sponsor,
    append_to_warehouse,
    job_url,
)
from vacancylake.jobs.cleanup import clean_extractions, extraction_quarantine
from vacancylake.jobs.incremental_bands import apply_increment, current_bands
from vacancylake.jobs.model_refresh import refresh_daily_models
from vacancylake.jobs.models import (
    DAILY_MODELS,
    MODELS,
    Analytics,
    Model,
    build_daily_models,
    verify_daily_models,
)
from vacancylake.jobs.setup import init_warehouse
from vacancylake.jobs.sponsors import flag_sponsors
from vacancylake.plans import dashboard, marts
from vacancylake.plans.postings import enriched_jobs, get_pending_postings
from vacancylake.plans.salaries import yearly_salary_bands
from vacancylake.plans.search import JobSearch
from vacancylake.queries.search import find_jobs
from vacancylake.sources.warehouse import Warehouse

POSTINGS = [
    posting(1, company="Acme Ltd", location="London"),
    posting(2, company=" ACME LTD ", location="London"),
    posting(3, company="Acme Limited", date_posted=None),
    posting(
        4,
        company="O'Neil Data",
        title=None,
        scraped_at=timestamp_at(1),
        date_posted=timestamp_at(1).date(),
    ),
    posting(
        5, company="Delisted plc", on_sponsor_register=True, scraped_at=timestamp_at(1)
    ),
    posting(6, company="Beta Co", description="", scraped_at=timestamp_at(1)),
    posting(
        7,
        company="Beta Co",
        description="two | (odd)\nlines",
        scraped_at=timestamp_at(1),
    ),
    posting(8, company="Gamma", on_sponsor_register=None, scraped_at=timestamp_at(1)),
]
SENIOR = {"seniority": "senior"}
EXTRACTIONS = [
    extraction(
        1, 1, skills=["Python", "SQL"], salary_min=60_000, salary_max=70_001, **SENIOR
    ),
    extraction(
        2,
        2,
        skills=["Python", "Python"],
        salary_min=80_001,
        salary_max=90_000,
        sponsors_visa=True,
        **SENIOR,
    ),
    extraction(
        3, 3, skills=["sql"], sponsors_visa=True, contract_type="contract", **SENIOR
    ),
    extraction(
        4, 4, skills=[], salary_max=None, seniority="junior", contract_type="temporary"
    ),
    extraction(5, 5, skills=None, seniority="unknown", contract_type="unknown"),
    extraction(6, 8, skills=["SQL"], seniority=None),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    init_warehouse(warehouse)
    register = [
        sponsor(1, "Acme Ltd"),
        sponsor(2, "Acme Ltd", route="Scale-up"),
        sponsor(3, "o'neil data"),
    ]
    append_to_warehouse(
        warehouse,
        raw_jobs=POSTINGS,
        processed_jobs=EXTRACTIONS,
        sponsor_register=register,
    )
    flag_sponsors(warehouse)
    build_daily_models(warehouse)
    return warehouse


@pytest.fixture
def analytics(built):
    return Analytics(built)


def test_skill_demand_counts_mentions_case_sensitively(analytics):
    assert collect_ordered(analytics.serve("skill_demand")) == [
        ("Python", 3, 50.0),
        ("SQL", 2, 33.33),
        ("sql", 1, 16.67),
    ]


def test_salary_bands_truncate_midpoints_and_round_half_up(analytics):
    assert collect_ordered(analytics.serve("salary_bands")) == [
        ("senior", "London", 70_001, 80_001, 75_000, 2),
        ("senior", "Leeds", 40_000, 50_000, 45_000, 1),
    ]


def test_salary_by_seniority_is_unweighted_average_of_bands(analytics):
    assert collect_ordered(
        dashboard.salary_by_seniority(analytics.read("salary_bands"))
    ) == [("senior", 60_000)]


def test_sponsor_jobs_sort_by_date_descending_nulls_first(analytics):
    expected = [job_url(job_id) for job_id in (3, 4, 1, 2, 5)]
    listing_df = dashboard.sponsor_listing(analytics.read("sponsor_jobs"))
    assert collect_ordered(analytics.serve("sponsor_jobs"), "url") == expected
    assert collect_ordered(listing_df, "url") == expected
    assert collect_ordered(listing_df, "label")[1] == "**** at **O'Neil Data** · Leeds"


def test_job_volume_includes_unprocessed_postings_and_treats_null_flags_as_false(
    analytics,
):
    assert collect_ordered(analytics.serve("job_volume")) == [
        (timestamp_at(1).date(), 5, 2, 2),
        (timestamp_at().date(), 3, 2, 1),
    ]


def test_headline_kpis_count_postings_not_companies(analytics):
    postings_df = analytics.read("raw_jobs")
    extractions_df = analytics.read("processed_jobs")
    assert collect_ordered(dashboard.headline_kpis(postings_df, extractions_df)) == [
        (8, 4, 1, 2)
    ]
    assert collect_ordered(dashboard.extraction_summary(extractions_df)) == [
        (2, 4, 1, 3)
    ]


def test_pending_postings_preserve_full_descriptions(analytics):
    pending_df = get_pending_postings(
        analytics.read("raw_jobs"), analytics.read("processed_jobs")
    )
    assert collect_ordered(pending_df, "id", "description") == [
        (7, "two | (odd)\nlines")
    ]


def test_models_are_verified_from_storage(built):
    assert set(collect_ordered(verify_daily_models(built))) == {
        ("skill_demand", 3, 6),
        ("salary_bands", 2, 3),
        ("sponsor_jobs", 5, 5),
        ("job_volume", 2, 8),
    }


def test_percentages_round_without_floating_point_error(spark):
    extractions = [extraction(1, 1, skills=["rare"] * 201 + ["common"] * 19_799)]
    demand_df = marts.skill_demand(make_table_df(spark, "processed_jobs", extractions))
    assert dict(collect_ordered(demand_df, "skill", "percentage")) == {
        "rare": 1.01,
        "common": 99.0,
    }


def test_top_skills_break_ties_by_name_nulls_last(spark):
    demand_df = marts.skill_demand(
        make_table_df(
            spark,
            "processed_jobs",
            [extraction(1, 1, skills=[None, "b", "a", "Z", "b"])],
        )
    )
    assert collect_ordered(
        dashboard.top_skills(demand_df, 3), "skill_rank", "skill"
    ) == [(1, "b"), (2, "Z"), (3, "a")]


def test_yearly_bands_annualize_rates_and_deduplicate_postings(spark):
    extractions = [
        extraction(1, 1, salary_min=1, salary_max=1_000_000_000),
        extraction(2, 1, salary_min=60_000, salary_max=40_000, seniority="Mid"),
        extraction(3, 2, salary_min=400, salary_max=600),
        extraction(4, 3, salary_min=None, salary_max=20),
        extraction(5, 4, salary_min=9_000_000, salary_max=9_000_000),
    ]
    bands_df = yearly_salary_bands(
        make_table_df(spark, "raw_jobs", map(posting, range(1, 5))),
        make_table_df(spark, "processed_jobs", extractions),
    )
    assert collect_ordered(bands_df) == [
        ("mid", "leeds", round((50_000 + 110_000 + 33_000) / 3), 3, 2)
    ]


def test_view_reflects_snapshot_from_last_build(spark, warehouse):
    view_name = "remote_sponsor_evidence"
    append_to_warehouse(
        warehouse,
        raw_jobs=[posting(1, on_sponsor_register=True)],
        processed_jobs=[extraction(1, 1)],
    )
    analytics = Analytics(warehouse)
    analytics.build(view_name)
    analytics.expose(view_name)

    append_to_warehouse(
        warehouse,
        processed_jobs=[
            extraction(2, 1, sponsors_visa=True),
            extraction(3, 1, work_mode="onsite"),
        ],
    )
    assert collect_unordered(
        spark.table(view_name), "extraction_id", "evidence"
    ) == Counter([(1, "register")])
    Analytics(Warehouse(spark, warehouse.folder)).build(view_name)
    assert set(
        collect_unordered(spark.table(view_name), "extraction_id", "evidence")
    ) == {(1, "register"), (2, "register"), (2, "visa")}
    assert not warehouse.analytics(view_name).exists()


def test_search_uses_materialized_join_unless_stale(spark, warehouse):
    append_to_warehouse(
        warehouse, raw_jobs=[posting(1), posting(2)], processed_jobs=[extraction(1, 1)]
    )
    Analytics(warehouse).build("flat_jobs")
    result_df = find_jobs(spark, warehouse.folder, JobSearch())
    assert collect_ordered(result_df, "url") == [job_url(1)]
    assert all("/flat_jobs/" in path for path in result_df.inputFiles())

    append_to_warehouse(warehouse, processed_jobs=[extraction(2, 2)])
    assert collect_ordered(find_jobs(spark, warehouse.folder, JobSearch()), "url") == [
        job_url(1),
        job_url(2),
    ]


def test_model_overrides_default_materialization(warehouse):
    models = [
        *MODELS,
        Model(
            "busy_days",
            lambda df: df.filter("jobs_posted > 1"),
            ["job_volume"],
            "table",
        ),
    ]
    append_to_warehouse(warehouse, raw_jobs=POSTINGS)
    (result,) = Analytics(warehouse, models, default="view").build("busy_days")
    assert (result.job, result.written) == ("busy_days", 2)
    assert not warehouse.analytics("job_volume").exists()


def test_failed_build_raises_and_preserves_existing_table(warehouse):
    append_to_warehouse(warehouse, raw_jobs=POSTINGS)
    Analytics(warehouse).build("job_volume")
    failing_model = Model(
        "job_volume",
        lambda df: df.filter(F.assert_true(F.col("id") < 8).isNull()),
        ["raw_jobs"],
    )
    with pytest.raises(Exception, match="is not true"):
        Analytics(warehouse, [failing_model]).build("job_volume")
    assert collect_unordered(
        warehouse.analytics("job_volume").read(), "jobs_posted"
    ) == Counter([3, 5])


def test_incremental_bands_match_full_rebuild(either_spark, tmp_path):
    warehouse = Warehouse(either_spark, str(tmp_path))
    append_to_warehouse(warehouse, raw_jobs=[*POSTINGS, posting(9, location=None)])
    first_batch_df = make_table_df(
        either_spark,
        "processed_jobs",
        [EXTRACTIONS[0], EXTRACTIONS[2], extraction(7, 9)],
    )
    second_batch_df = make_table_df(
        either_spark,
        "processed_jobs",
        [EXTRACTIONS[1], extraction(8, 9), extraction(9, 4)],
    )

    assert apply_increment(warehouse, "first", first_batch_df)
    assert apply_increment(warehouse, "second", second_batch_df)
    assert not apply_increment(warehouse, "first", first_batch_df)

    bands_df = current_bands(warehouse)
    rebuilt_df = marts.salary_bands(
        enriched_jobs(warehouse.raw_jobs.read(), first_batch_df.union(second_batch_df))
    )
    assert collect_unordered(bands_df.drop("added_count")) == collect_unordered(
        rebuilt_df
    )
    assert set(collect_ordered(bands_df, "seniority", "location", "added_count")) == {
        ("senior", "London", 1),
        ("senior", "Leeds", 0),
        ("mid", None, 1),
        ("mid", "Leeds", 1),
    }


def test_refresh_matches_full_rebuild_and_appends_when_existing_rows_are_unchanged(
    spark, warehouse
):
    def collect_models(source_warehouse):
        return {
            name: collect_unordered(source_warehouse.analytics(name).read())
            for name in DAILY_MODELS
        }

    def assert_refresh_matches_rebuild():
        refresh_daily_models(warehouse)
        rebuilt_warehouse = Warehouse.trial(spark, warehouse.folder)
        build_daily_models(rebuilt_warehouse)
        assert collect_models(warehouse) == collect_models(rebuilt_warehouse)

    initial_extractions = [*EXTRACTIONS, extraction(20, 30, sponsors_visa=True)]
    append_to_warehouse(
        warehouse, raw_jobs=POSTINGS, processed_jobs=initial_extractions
    )
    refresh_daily_models(warehouse)
    initial_files = set(warehouse.analytics("sponsor_jobs").read().inputFiles())

    new_extractions = [
        extraction(21, 30, skills=[None, "Go"]),
        extraction(22, 1, sponsors_visa=True),
        extraction(23, None),
    ]
    append_to_warehouse(
        warehouse,
        raw_jobs=[posting(30, location=None, on_sponsor_register=True)],
        processed_jobs=new_extractions,
    )
    assert_refresh_matches_rebuild()
    assert initial_files < set(warehouse.analytics("sponsor_jobs").read().inputFiles())

    warehouse.raw_jobs.upsert(
        warehouse.raw_jobs.read().withColumn("on_sponsor_register", F.lit(True))
    )
    assert_refresh_matches_rebuild()


def test_cleanup_quarantines_full_rows_and_is_idempotent(warehouse):
    extractions = [
        extraction(1, 1),
        extraction(2, 1),
        extraction(3, 9, skills=["Go"]),
        extraction(4, None),
    ]
    append_to_warehouse(
        warehouse, raw_jobs=[posting(1), posting(2)], processed_jobs=extractions
    )
    quarantined = collect_by_key(
        clean_extractions(warehouse).rows, "id", "reason", "kept_id", "skills"
    )
    assert quarantined == {
        1: ("superseded", 2, ["Python"]),
        3: ("orphan", None, ["Go"]),
        4: ("unlinked", None, ["Python"]),
    }
    assert collect_by_key(
        warehouse.analytics("skill_demand").read(), "skill", "job_count"
    ) == {"Python": 1}

    versions = [
        warehouse.processed_jobs.version,
        extraction_quarantine(warehouse).version,
    ]
    assert clean_extractions(warehouse).found == 0
    assert versions == [
        warehouse.processed_jobs.version,
        extraction_quarantine(warehouse).version,
    ]
