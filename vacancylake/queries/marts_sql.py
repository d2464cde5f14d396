"""Expected results of the data mart and dashboard queries, in DuckDB SQL."""

from vacancylake.queries.inputs_sql import JOBS_CTE, stated_pay_cte, rounded_mean

SPONSOR_JOB_COLUMNS = """
title, company, location, salary_raw, url, date_posted, on_sponsor_register,
seniority, work_mode, contract_type, sponsors_visa, skills
"""


def skill_demand(extractions_table: str) -> str:
    """Build a query for each skill's mention count and percentage of all mentions in ``extractions_table``."""
    return f"""
SELECT skill, count(*) AS job_count,
       ((count(*) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::DOUBLE / 100 AS percentage
FROM (SELECT unnest(skills) AS skill FROM {extractions_table}) GROUP BY skill
"""


ENRICHED_JOBS = (
    f"WITH {JOBS_CTE} SELECT raw_job_id, * EXCLUDE (raw_job_id, description) FROM jobs"
)

SKILL_DEMAND = skill_demand("processed_jobs")

REFRESHED_BANDS = f"""
WITH {JOBS_CTE}, {stated_pay_cte("jobs")}
SELECT seniority, location, {rounded_mean("salary_min")} AS avg_salary_min,
       {rounded_mean("salary_max")} AS avg_salary_max, {rounded_mean("midpoint")} AS avg_salary,
       count(*) AS job_count, count(*) FILTER (processed_at >= '2026-11-01') AS added_count
FROM paid GROUP BY seniority, location
"""

SALARY_BANDS = f"SELECT * EXCLUDE (added_count) FROM ({REFRESHED_BANDS})"

SPONSOR_JOBS = f"WITH {JOBS_CTE} SELECT {SPONSOR_JOB_COLUMNS} FROM jobs WHERE on_sponsor_register OR sponsors_visa"

JOB_VOLUME = """
SELECT scraped_at::DATE AS date, count(*) AS jobs_posted,
       count(*) FILTER (on_sponsor_register) AS sponsoring_jobs,
       count(*) FILTER (NOT on_sponsor_register) AS non_sponsoring_jobs
FROM raw_jobs GROUP BY 1
"""

MODEL_COUNTS = f"""
SELECT 'skill_demand' AS model, count(*) AS row_count, coalesce(sum(job_count), 0)::BIGINT AS total
FROM ({SKILL_DEMAND})
UNION ALL SELECT 'salary_bands', count(*), coalesce(sum(job_count), 0)::BIGINT FROM ({SALARY_BANDS})
UNION ALL SELECT 'sponsor_jobs', count(*), count(DISTINCT url) FROM ({SPONSOR_JOBS})
UNION ALL SELECT 'job_volume', count(*), coalesce(sum(jobs_posted), 0)::BIGINT FROM ({JOB_VOLUME})
"""

REMOTE_EVIDENCE = f"""
WITH {JOBS_CTE}, remote AS (SELECT * FROM jobs WHERE work_mode = 'remote')
SELECT extraction_id, 'register' AS evidence, url, title, company FROM remote WHERE on_sponsor_register
UNION ALL SELECT extraction_id, 'visa', url, title, company FROM remote WHERE sponsors_visa
"""

HEADLINE_KPIS = """
SELECT (SELECT count(*) FROM raw_jobs) AS total_jobs,
       (SELECT count(*) FROM raw_jobs WHERE on_sponsor_register) AS register_jobs,
       count(*) FILTER (contract_type = 'contract') AS contract_roles,
       count(*) FILTER (sponsors_visa) AS visa_mentions
FROM processed_jobs
"""

TOP_SKILLS = f"""
SELECT (row_number() OVER (ORDER BY job_count DESC, skill))::INT AS skill_rank, *
FROM ({SKILL_DEMAND}) QUALIFY skill_rank <= 20
"""

TOP_SALARY_BANDS = f"""
SELECT (row_number() OVER (ORDER BY avg_salary DESC, seniority, location))::INT AS band_rank, *
FROM ({SALARY_BANDS}) QUALIFY band_rank <= 20
"""

SALARY_BY_SENIORITY = f"""
SELECT seniority, {rounded_mean("avg_salary")} AS avg_salary FROM ({SALARY_BANDS}) GROUP BY 1
"""

SPONSOR_LISTING = f"""
SELECT title, company, location, salary_raw, seniority, work_mode, contract_type, sponsors_visa,
       on_sponsor_register, url, concat('**', title, '** at **', company, '** · ', location) AS label
FROM ({SPONSOR_JOBS})
"""
