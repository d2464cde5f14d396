import pytest

from tests.results import collect_by_key, collect_ordered
from tests.rows import (
    timestamp_at,
    extraction,
    make_table_df,
    posting,
    saved_search,
    job_url,
)
from vacancylake.plans.postings import enriched_jobs
from vacancylake.plans.saved_searches import saved_search_results
from vacancylake.plans.search import (
    DEFAULT_SEARCH,
    JobSearch,
    apply_listing,
    facet_counts,
    find_jobs,
    format_report,
)


@pytest.fixture(scope="module")
def jobs(spark):
    postings = [
        posting(
            1,
            title="C++ Developer",
            on_sponsor_register=True,
            scraped_at=timestamp_at(1),
        ),
        posting(2, title="Clerk", company="ÉLVAN", scraped_at=timestamp_at(2)),
        posting(
            3,
            title=None,
            company=None,
            on_sponsor_register=None,
            scraped_at=timestamp_at(3),
        ),
        posting(4, on_sponsor_register=True, scraped_at=timestamp_at(4)),
    ]
    extractions = [
        extraction(1, 1, seniority="junior"),
        extraction(2, 2, seniority=None, sponsors_visa=True),
        extraction(3, 3, seniority="junior", work_mode=None, sponsors_visa=None),
        extraction(
            4, 4, seniority="junior", contract_type="temporary", sponsors_visa=True
        ),
    ]
    return enriched_jobs(
        make_table_df(spark, "raw_jobs", postings),
        make_table_df(spark, "processed_jobs", extractions),
    )


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (JobSearch(), [4, 3, 2, 1]),
        (DEFAULT_SEARCH, [2, 1]),
        (JobSearch(sponsorship="register"), [4, 1]),
        (JobSearch(sponsorship="visa"), [4, 2]),
        (JobSearch(sponsorship="either"), [4, 2, 1]),
        (JobSearch(seniorities=["lead"]), [2]),
        (JobSearch(work_modes=["remote"]), [4, 2, 1]),
        (JobSearch(contract_types=["temporary"]), [4]),
        (JobSearch(term="élv|^data"), [4, 2]),
        (JobSearch(term="elv"), []),
        (JobSearch(term="c++", literal=True), [1]),
    ],
)
def test_find_jobs_returns_matches_newest_first(jobs, search, expected):
    assert collect_ordered(find_jobs(jobs, search), "url") == [
        job_url(job_id) for job_id in expected
    ]


def test_invalid_search_options_raise_before_reading_data(jobs):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        find_jobs(jobs, JobSearch(term="(unclosed"))
    with pytest.raises(ValueError, match="sponsorship must be one of"):
        JobSearch(sponsorship="maybe")


def test_report_shows_check_marks_only_for_true_flags(jobs):
    flag_icons = collect_ordered(
        format_report(find_jobs(jobs, JobSearch())), "mentions_visa", "on_register"
    )
    assert flag_icons == [("✅", "✅"), ("❌", "❌"), ("✅", "❌"), ("❌", "✅")]


def test_listing_has_badge_per_flag_and_only_http_links(spark):
    postings = [
        posting(1, on_sponsor_register=True),
        posting(2, url="HTTP://shouted", salary_raw=None),
    ]
    extractions = [extraction(job_id, job_id, sponsors_visa=True) for job_id in (1, 2)]
    jobs_df = enriched_jobs(
        make_table_df(spark, "raw_jobs", postings),
        make_table_df(spark, "processed_jobs", extractions),
    )
    assert collect_by_key(
        apply_listing(jobs_df, JobSearch()), "extraction_id", "label", "apply_link"
    ) == {
        1: (
            "**Data Engineer** at **Acme Ltd** · Leeds · 40000.0 - 50000.0 🛂 ✅ HO Sponsor",
            job_url(1),
        ),
        2: ("**Data Engineer** at **Acme Ltd** · Leeds ·  🛂 ", None),
    }


def test_saved_search_total_includes_matches_beyond_page_size(spark, jobs):
    requests = [
        saved_search(1),
        saved_search(2, search_term="C++"),
        saved_search(3, work_modes=[None, "any"]),
    ]
    results_df = saved_search_results(
        jobs, make_table_df(spark, "search_requests", requests), page_size=2
    )
    assert sorted(collect_ordered(results_df.drop("url"))) == [
        (1, 1, 4, 4),
        (1, 2, 3, 4),
        (2, 1, 1, 1),
    ]


def test_facet_counts_sum_to_total_in_every_grouping_set(jobs):
    totals_df = facet_counts(jobs).groupBy("rolled_up").sum("all_jobs")
    assert dict(collect_ordered(totals_df)) == dict.fromkeys(range(8), 4)
