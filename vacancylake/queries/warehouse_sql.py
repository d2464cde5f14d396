"""DuckDB reference SQL for the warehouse queries."""

from vacancylake.queries.extraction_sql import model_extractions
from vacancylake.queries.ingest_sql import NEW_POSTINGS
from vacancylake.queries.inputs_sql import LATEST_EXTRACTIONS_CTE
from vacancylake.queries.marts_sql import SPONSOR_JOB_COLUMNS
from vacancylake.queries.sponsors_sql import synced_flags


def _union_per_column(template: str, **columns_by_table: str) -> str:
    return " UNION ALL ".join(
        template.format(table=table, column=column, position=position)
        for table, column_names in columns_by_table.items()
        for position, column in enumerate(column_names.split(), start=1)
    )


COLUMN_PROFILE_SQL = _union_per_column(
    """
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
           count(*) AS row_count, count(*) - count({column}) AS null_count FROM {table}
    """,
    raw_jobs="""
        id title company location salary_raw description date_posted source url scraped_at
        on_sponsor_register
    """,
    processed_jobs="""
        id raw_job_id skills salary_min salary_max seniority work_mode experience_years processed_at
        sponsors_visa contract_type
    """,
    sponsor_register="id organisation town county type_rating route updated_at",
)

DUPLICATE_VALUES_SQL = _union_per_column(
    """
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS repeated_value,
           count(*) AS row_count FROM {table} GROUP BY {column} HAVING count({column}) > 1
    """,
    raw_jobs="id url",
    processed_jobs="id raw_job_id",
    sponsor_register="id organisation",
)

MISSING_VALUES_SQL = _union_per_column(
    """
    SELECT '{table}' AS table_name, '{column}' AS column_name, id AS row_id
    FROM {table} WHERE {column} IS NULL
    """,
    raw_jobs="title company location url date_posted on_sponsor_register",
    processed_jobs="raw_job_id skills seniority sponsors_visa",
    sponsor_register="organisation",
)

ORPHAN_EXTRACTIONS_SQL = """
SELECT id, raw_job_id, processed_at FROM processed_jobs
WHERE raw_job_id IS NOT NULL AND raw_job_id NOT IN (SELECT id FROM raw_jobs)
"""

INVALID_CATEGORIES_SQL = """
SELECT column_name, unlisted_value, count(*) AS row_count
FROM (UNPIVOT processed_jobs ON seniority, work_mode, contract_type INTO NAME column_name VALUE unlisted_value)
WHERE unlisted_value <> 'unknown' AND NOT list_contains(
    CASE column_name WHEN 'seniority' THEN ['junior', 'mid', 'senior', 'lead']
                     WHEN 'work_mode' THEN ['remote', 'hybrid', 'onsite']
                     ELSE ['permanent', 'contract', 'temporary'] END, unlisted_value)
GROUP BY ALL
"""

AFTER_DAILY_RUN_CTES = f"""
loaded AS MATERIALIZED (
    SELECT * FROM raw_jobs UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM raw_jobs) + row_number() OVER (ORDER BY url) AS id, *
    FROM ({NEW_POSTINGS})),
final_extractions AS (
    SELECT * EXCLUDE (id) FROM processed_jobs UNION ALL BY NAME ({model_extractions("loaded")})),
final_postings AS (
    SELECT loaded.* REPLACE (flags.on_sponsor_register AS on_sponsor_register)
    FROM loaded JOIN ({synced_flags("loaded")}) flags USING (id))
"""

SPONSOR_JOBS_AFTER_DAILY_RUN_SQL = f"""
WITH {AFTER_DAILY_RUN_CTES}
SELECT {SPONSOR_JOB_COLUMNS} FROM final_postings JOIN final_extractions ON id = raw_job_id
WHERE on_sponsor_register OR sponsors_visa
"""

EXTRACTION_OUTCOMES_SQL = f"""
WITH {LATEST_EXTRACTIONS_CTE},
kept AS (SELECT raw_job_id, id AS kept_id FROM latest WHERE raw_job_id IN (SELECT id FROM raw_jobs))
SELECT id, raw_job_id, processed_at,
       CASE WHEN raw_job_id IS NULL THEN 'unlinked' WHEN kept_id IS NULL THEN 'orphan'
            WHEN kept_id = id THEN 'kept' ELSE 'superseded' END AS outcome, kept_id
FROM processed_jobs LEFT JOIN kept USING (raw_job_id)
"""
