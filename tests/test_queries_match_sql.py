"""Compare each exact query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.results import assert_same_rows, run_sql
from tests.rows import write_landing_files
from vacancylake.queries import (
    extraction,
    extraction_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    marts,
    marts_sql,
    search,
    search_sql,
    skills,
    skills_sql,
    sponsors,
    sponsors_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from vacancylake.schemas import TABLE_SCHEMAS

SQL = {
    warehouse.init_warehouse: warehouse_sql.COLUMN_PROFILE_SQL,
    warehouse.daily_run: warehouse_sql.SPONSOR_JOBS_AFTER_DAILY_RUN_SQL,
    warehouse.clean_extractions: warehouse_sql.EXTRACTION_OUTCOMES_SQL,
    warehouse.check_unique: warehouse_sql.DUPLICATE_VALUES_SQL,
    warehouse.check_not_null: warehouse_sql.MISSING_VALUES_SQL,
    warehouse.check_references: warehouse_sql.ORPHAN_EXTRACTIONS_SQL,
    warehouse.check_categories: warehouse_sql.INVALID_CATEGORIES_SQL,
    ingest.ingest_postings: ingest_sql.NEW_POSTINGS,
    ingest.add_postings: ingest_sql.ADDED_ENTRIES,
    ingest.search_hits: ingest_sql.SEARCH_HITS,
    ingest.ingest_run_metrics: ingest_sql.LOAD_METRICS,
    ingest.keyword_yield: ingest_sql.KEYWORD_YIELD,
    ingest.repair_descriptions: ingest_sql.REPAIRED_DESCRIPTIONS,
    ingest.backfill_posted_dates: ingest_sql.BACKFILLED_DATES,
    ingest.upsert_current_listings: ingest_sql.CURRENT_LISTINGS,
    ingest.listing_salary_changes: ingest_sql.SALARY_CHANGES,
    extraction.unprocessed_jobs: extraction_sql.PENDING_POSTINGS,
    extraction.build_prompts: extraction_sql.POSTING_BLOCKS,
    extraction.extract_backlog: extraction_sql.MODEL_EXTRACTIONS,
    extraction.extract_backlog_by_rules: extraction_sql.RULE_EXTRACTIONS,
    extraction.reply_quarantine: extraction_sql.INVALID_REPLIES,
    extraction.extraction_summary: extraction_sql.EXTRACTION_SUMMARY,
    extraction.skills_preview: extraction_sql.SKILLS_PREVIEW,
    extraction.extract_skills: extraction_sql.SKILLS_IN_TEXT,
    extraction.extract_salary: extraction_sql.SALARY_BOUNDS,
    extraction.extract_seniority: extraction_sql.SENIORITY,
    extraction.extract_work_mode: extraction_sql.WORK_MODE,
    extraction.extract_experience: extraction_sql.EXPERIENCE,
    extraction.extract_visa_mention: extraction_sql.VISA_MENTION,
    extraction.extract_contract_type: extraction_sql.CONTRACT_TYPE,
    extraction.visa_flag_audit: extraction_sql.VISA_STANCES,
    extraction.skill_extraction_audit: extraction_sql.SKILL_AGREEMENT,
    extraction.field_extraction_audit: extraction_sql.FIELD_AGREEMENT,
    extraction.extraction_conflicts: extraction_sql.CONFLICTING_EXTRACTIONS,
    sponsors.refresh_sponsor_register: sponsors_sql.REFRESHED_REGISTER,
    sponsors.sync_sponsor_flags: sponsors_sql.SYNCED_FLAGS,
    sponsors.register_summary: sponsors_sql.REGISTER_SUMMARY,
    sponsors.posting_sponsor_routes: sponsors_sql.SPONSOR_ROUTES,
    sponsors.visa_shortlist: sponsors_sql.VISA_SHORTLIST,
    sponsors.sponsor_near_matches: sponsors_sql.NEAR_MATCHES,
    sponsors.register_changes: sponsors_sql.REGISTER_CHANGES_SQL,
    sponsors.register_history: sponsors_sql.REGISTER_HISTORY_SQL,
    sponsors.sponsor_status_as_of: sponsors_sql.STATUS_AS_OF_SQL,
    marts.build_analytics_models: marts_sql.MODEL_COUNTS,
    marts.jobs_enriched: marts_sql.ENRICHED_JOBS,
    marts.skill_demand: marts_sql.SKILL_DEMAND,
    marts.salary_bands: marts_sql.SALARY_BANDS,
    marts.sponsor_jobs: marts_sql.SPONSOR_JOBS,
    marts.job_volume: marts_sql.JOB_VOLUME,
    marts.sponsor_evidence_view: marts_sql.REMOTE_EVIDENCE,
    marts.incremental_model_refresh: marts_sql.REFRESHED_BANDS,
    marts.headline_kpis: marts_sql.HEADLINE_KPIS,
    marts.top_skills: marts_sql.TOP_SKILLS,
    marts.top_salary_bands: marts_sql.TOP_SALARY_BANDS,
    marts.salary_by_seniority: marts_sql.SALARY_BY_SENIORITY,
    marts.sponsor_listing: marts_sql.SPONSOR_LISTING,
    search.find_jobs: search_sql.ENTRY_LEVEL_JOBS,
    search.jobs_report: search_sql.JOBS_REPORT,
    search.search_page: search_sql.SEARCH_PAGE,
    search.apply_listing: search_sql.APPLY_LISTING,
    search.search_request_results: search_sql.SAVED_SEARCH_RESULTS,
    search.facet_counts: search_sql.FACET_COUNTS,
    skills.canonical_skill_demand: skills_sql.CANONICAL_DEMAND,
    skills.vocabulary_gaps: skills_sql.VOCABULARY_GAPS,
    skills.skill_trends: skills_sql.SKILL_TRENDS,
    skills.top_skills_by_location: skills_sql.TOP_SKILLS_BY_LOCATION,
    skills.skill_salary_premium: skills_sql.SALARY_PREMIUM,
    skills.skill_pairs: skills_sql.SKILL_PAIRS,
    skills.frequent_skill_sets: skills_sql.FREQUENT_SKILL_SETS,
    market.salary_outliers: market_sql.SALARY_OUTLIERS,
    market.sponsor_pay_gap: market_sql.SPONSOR_PAY_GAP,
    market.yearly_salary_bands: market_sql.YEARLY_SALARY_BANDS,
    market.job_volume_rolling: market_sql.ROLLING_VOLUME,
    market.backlog_by_day: market_sql.BACKLOG_BY_DAY,
    market.employer_profiles: market_sql.EMPLOYER_PROFILES,
    market.employer_groups: market_sql.EMPLOYER_GROUPS,
    market.repost_chains: market_sql.REPOST_CHAINS,
    streams.stream_ingest_postings: streams_sql.STREAMED_POSTINGS_SQL,
    streams.stream_daily_run: streams_sql.SKILL_DEMAND_AFTER_DAILY_RUN_SQL,
    streams.stream_job_volume: marts_sql.JOB_VOLUME,
    streams.stream_skill_windows: streams_sql.SKILL_WINDOWS_SQL,
    streams.stream_sponsor_jobs: streams_sql.PUBLISHED_JOBS_SQL,
    streams.stream_overdue_extractions: streams_sql.OVERDUE_POSTINGS_SQL,
    streams.stream_search_alerts: streams_sql.SEARCH_ALERTS_SQL,
    streams.stream_warehouse_changes: streams_sql.COUNTS_AFTER_CHANGES_SQL,
}

# Columns excluded from the comparison because their values are implementation-defined.
IGNORED_COLUMNS = {
    ingest.ingest_postings: ["id"],
    ingest.add_postings: ["id"],
    extraction.build_prompts: ["prompt"],
    sponsors.refresh_sponsor_register: ["id"],
}


@pytest.fixture(scope="module")
def inputs(spark, spark_without_broadcasts, sample_dir, tmp_path_factory):
    """Map each dataset to its Spark session and data directory.

    The edge-case tables run without broadcasts to also cover the large-table code path,
    including its salted joins and pre-filters.
    """
    return {
        "sample": (spark, sample_dir),
        "odd": (
            spark_without_broadcasts,
            write_landing_files(
                tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
            ),
        ),
        "empty": (
            spark,
            write_landing_files(
                tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
            ),
        ),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected test cases in a thread pool, because one small query leaves most cores idle."""

    def run_query(tables, query):
        return query(*inputs[tables]).drop(*IGNORED_COLUMNS.get(query, ())).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(inputs, results, tables, query):
    _, data_dir = inputs[tables]
    expected = run_sql(data_dir, SQL[query])
    assert_same_rows(results[tables, query].result(), expected)
    assert expected.num_rows or tables == "empty"
