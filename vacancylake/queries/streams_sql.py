"""DuckDB reference SQL for the streaming outputs after all input has been processed."""

from vacancylake.queries.ingest_sql import NEW_POSTINGS, REPAIRED_DESCRIPTIONS
from vacancylake.queries.inputs_sql import JOBS_CTE, key
from vacancylake.queries.marts_sql import skill_demand
from vacancylake.queries.search_sql import SAVED_SEARCH_MATCHES_CTE
from vacancylake.queries.warehouse_sql import AFTER_DAILY_RUN_CTES

STREAMED_POSTINGS_SQL = f"SELECT url, title, company, location, description, scraped_at FROM ({NEW_POSTINGS})"

SKILL_DEMAND_AFTER_DAILY_RUN_SQL = (
    f"WITH {AFTER_DAILY_RUN_CTES} {skill_demand('final_extractions')}"
)

PUBLISHED_JOBS_SQL = f"""
WITH {JOBS_CTE}
SELECT extraction_id, url, title, company, scraped_at, on_sponsor_register, seniority, sponsors_visa,
       processed_at
FROM jobs WHERE on_sponsor_register OR sponsors_visa
"""

_OVERDUE_SQL_TEMPLATE = """
SELECT r.id, url, scraped_at + INTERVAL 24 HOUR AS due_at, min(processed_at) AS resolved_at
FROM {postings} r LEFT JOIN processed_jobs ON raw_job_id = r.id
WHERE description <> ''
  AND due_at < greatest((SELECT max(scraped_at) FROM raw_jobs), (SELECT max(processed_at) FROM processed_jobs))
GROUP BY ALL HAVING resolved_at IS NULL OR resolved_at > due_at
"""

OVERDUE_POSTINGS_SQL = _OVERDUE_SQL_TEMPLATE.format(postings="raw_jobs")

COUNTS_AFTER_CHANGES_SQL = f"""
WITH changed AS (
    SELECT * REPLACE (
        if(id IN (SELECT id FROM ({REPAIRED_DESCRIPTIONS})), 'repaired', description) AS description,
        if({key("company")} IN (SELECT {key("organisation")} FROM sponsor_register), true, on_sponsor_register)
            AS on_sponsor_register)
    FROM raw_jobs),
published AS (
    SELECT r.id, count(*) AS n FROM changed r JOIN processed_jobs ON raw_job_id = r.id
    WHERE on_sponsor_register OR sponsors_visa GROUP BY 1)
SELECT scraped_at::DATE AS date, count(*) AS jobs_posted, count(*) FILTER (on_sponsor_register) AS sponsoring_jobs,
       count(*) FILTER (NOT on_sponsor_register) AS non_sponsoring_jobs,
       coalesce(sum(n), 0)::BIGINT AS published_jobs, count(due_at) AS overdue_jobs
FROM changed LEFT JOIN published USING (id) LEFT JOIN ({_OVERDUE_SQL_TEMPLATE.format(postings="changed")}) USING (id) GROUP BY 1
"""

SEARCH_ALERTS_SQL = f"""
WITH {SAVED_SEARCH_MATCHES_CTE}
SELECT DISTINCT request_id, raw_job_id, url, title FROM matches WHERE scraped_at >= saved_at
"""

SKILL_WINDOWS_SQL = """
SELECT date_trunc('week', processed_at)::DATE - back AS window_start, skill, count(*) AS mentions,
       count(*) FILTER (sponsors_visa) AS visa_mentions
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM (SELECT *, unnest(skills) AS skill FROM processed_jobs))
WHERE skill IS NOT NULL GROUP BY ALL
"""
