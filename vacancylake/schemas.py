"""Schemas for the warehouse, landing and manually maintained tables."""

RAW_JOBS = """
    id bigint, title string, company string, location string, salary_raw string,
    description string, date_posted date, source string, url string, scraped_at timestamp_ntz,
    on_sponsor_register boolean
"""
PROCESSED_JOBS = """
    id bigint, raw_job_id bigint, skills array<string>, salary_min int, salary_max int,
    seniority string, work_mode string, experience_years int, processed_at timestamp_ntz,
    sponsors_visa boolean, contract_type string
"""
SPONSOR_REGISTER = """
    id bigint, organisation string, town string, county string, type_rating string, route string,
    updated_at timestamp_ntz
"""

SEARCH_RESPONSES = """
    response_id bigint, fetched_at timestamp_ntz, keyword string, search_location string,
    http_status int, body string
"""
DETAIL_RESPONSES = """
    call_id bigint, fetched_at timestamp_ntz, job_ref string, http_status int, body string
"""
MODEL_REPLIES = """
    reply_id bigint, replied_at timestamp_ntz, url string, reply_text string, failure string
"""
REGISTER_DOWNLOADS = """
    download_id bigint, fetched_at timestamp_ntz, http_status int, header_text string
"""
REGISTER_RECORDS = "record_id bigint, download_id bigint, record_text string"
MANUAL_POSTINGS = """
    entry_id bigint, entered_at timestamp_ntz, title string, company string, location string,
    salary_raw string, description string, date_posted date, source string, url string
"""

SKILL_TERMS = "term string, skill string"
SEARCH_REQUESTS = """
    request_id bigint, saved_at timestamp_ntz, search_term string, sponsorship string,
    seniorities array<string>, work_modes array<string>, contract_types array<string>
"""

TABLE_SCHEMAS = {
    "raw_jobs": RAW_JOBS,
    "processed_jobs": PROCESSED_JOBS,
    "sponsor_register": SPONSOR_REGISTER,
    "search_responses": SEARCH_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "model_replies": MODEL_REPLIES,
    "register_downloads": REGISTER_DOWNLOADS,
    "register_records": REGISTER_RECORDS,
    "manual_postings": MANUAL_POSTINGS,
    "skill_terms": SKILL_TERMS,
    "search_requests": SEARCH_REQUESTS,
}

# Allowed values for each extracted category, and the fallback for any other value.
SENIORITIES = ("junior", "mid", "senior", "lead")
WORK_MODES = ("remote", "hybrid", "onsite")
CONTRACT_TYPES = ("permanent", "contract", "temporary")
UNKNOWN = "unknown"
CATEGORIES = {
    "seniority": SENIORITIES,
    "work_mode": WORK_MODES,
    "contract_type": CONTRACT_TYPES,
}

# Fields extracted from each posting.
EXTRACTED_FIELDS = (
    "skills",
    "salary_min",
    "salary_max",
    "seniority",
    "work_mode",
    "experience_years",
    "sponsors_visa",
    "contract_type",
)

HTTP_OK = 200
