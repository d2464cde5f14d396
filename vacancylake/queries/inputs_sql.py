"""Shared DuckDB SQL fragments for the ``*_sql`` modules. Each table is exposed as a view of the same name."""

JOBS_CTE = """
jobs AS (
    SELECT p.id AS extraction_id, p.* EXCLUDE (id), r.* EXCLUDE (id)
    FROM processed_jobs p JOIN raw_jobs r ON r.id = p.raw_job_id)
"""

LATEST_EXTRACTIONS_CTE = """
latest AS (
    SELECT * FROM processed_jobs
    QUALIFY row_number() OVER (PARTITION BY raw_job_id ORDER BY processed_at DESC, id DESC) = 1)
"""

YEARLY_PAY_CTE = f"""
{LATEST_EXTRACTIONS_CTE},
yearly AS (
    SELECT r.*, seniority, coalesce((salary_min::BIGINT + salary_max) // 2, salary_min, salary_max) AS amount,
           amount * CASE WHEN amount BETWEEN 8 AND 149 THEN 1650 WHEN amount BETWEEN 150 AND 2000 THEN 220
                         WHEN amount BETWEEN 10000 AND 500000 THEN 1 END AS yearly_pay
    FROM raw_jobs r JOIN latest ON raw_job_id = r.id WHERE yearly_pay IS NOT NULL)
"""

HITS_CTE = """
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND try(json_type(body)) = 'OBJECT' THEN body END AS good_body
    FROM (SELECT DISTINCT * FROM search_responses)),
hit_objects AS (
    SELECT response_id, keyword, fetched_at, unnest(found) AS hit,
           (generate_subscripts(found, 1) - 1)::INT AS hit_position
    FROM (SELECT *, json_extract(good_body, '$.results[*]') AS found FROM responses)),
hits AS (
    SELECT response_id, hit_position, keyword, fetched_at,
           try_cast(hit ->> 'jobId' AS BIGINT) AS job_id,
           try_cast(hit ->> 'employerId' AS BIGINT) AS employer_id,
           hit ->> 'jobTitle' AS title, hit ->> 'employerName' AS company,
           hit ->> 'locationName' AS location,
           try_cast(hit ->> 'minimumSalary' AS DOUBLE) AS salary_min,
           try_cast(hit ->> 'maximumSalary' AS DOUBLE) AS salary_max,
           hit ->> 'date' AS date_text, hit
    FROM hit_objects WHERE json_type(hit) = 'OBJECT')
"""

URL_PREFIX = "'https://jobs.example.com/'"


def key(text_expr: str) -> str:
    """Build an expression that normalizes a name for comparison by trimming spaces and lowercasing."""
    return f"lower(trim({text_expr}, ' '))"


def format_hit_field(field: str) -> str:
    """Build an expression that formats a ``hit`` field as posting text: 'None' if null, empty if missing."""
    return f"coalesce(hit ->> '{field}', CASE WHEN json_exists(hit, '$.{field}') THEN 'None' ELSE '' END)"


def within_one_edit(a: str, b: str) -> str:
    """Build a predicate for an edit distance of at most one code point. DuckDB's built-in distance counts bytes."""
    max_length = f"greatest(length({a}), length({b}))"
    return f"""abs(length({a}) - length({b})) <= 1 AND list_bool_or([
    left({a}, i) = left({b}, i) AND right({a}, {max_length} - i - 1) = right({b}, {max_length} - i - 1)
    FOR i IN range({max_length})])"""


def rounded_mean(value_expr: str) -> str:
    """Build an expression for the mean, rounded half away from zero using integer arithmetic."""
    return f"(sign(sum({value_expr})) * ((2 * abs(sum({value_expr})) + count(*)) // (2 * count(*))))::BIGINT"


def stated_pay_cte(table: str) -> str:
    """Build a CTE of the rows eligible for salary bands, with their salary ``midpoint``."""
    return f"""
paid AS (
    SELECT *, (salary_min::BIGINT + salary_max) // 2 AS midpoint FROM {table}
    WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND seniority <> 'unknown')
"""


def pending_postings_cte(postings_table: str = "raw_jobs") -> str:
    """Build a CTE of the postings that have a description but no extraction yet."""
    return f"""
waiting AS (
    SELECT * FROM {postings_table} r
    WHERE description <> '' AND NOT EXISTS (SELECT 1 FROM processed_jobs p WHERE p.raw_job_id = r.id))
"""


SKILL_SET = f"list_distinct([{key('s')} FOR s IN skills IF trim(s, ' ') <> ''])"
