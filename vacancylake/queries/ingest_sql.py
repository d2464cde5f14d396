"""Expected results of the ingest queries, in DuckDB SQL. Generated IDs are arbitrary, so they are omitted."""

from vacancylake.queries.inputs_sql import HITS_CTE, URL_PREFIX, format_hit_field

_ARRIVAL_ORDER = "fetched_at, response_id, hit_position"

_DETAILS_CTE = """
details AS (
    SELECT *, CASE WHEN http_status = 200 THEN try(json_extract(body, '$.jobDescription')) END AS given
    FROM detail_responses)
"""


def _clean_text(text_expr: str) -> str:
    return f"replace(coalesce({text_expr}, ''), chr(0), '')"


NEW_POSTINGS = f"""
WITH {HITS_CTE}, {_DETAILS_CTE},
first_hits AS (
    SELECT *, {format_hit_field("jobId")} AS job_ref, {URL_PREFIX} || job_ref AS url FROM hits
    QUALIFY row_number() OVER (PARTITION BY job_ref ORDER BY {_ARRIVAL_ORDER}) = 1),
first_calls AS (
    SELECT job_ref, given ->> '$' AS text FROM details
    QUALIFY row_number() OVER (PARTITION BY job_ref ORDER BY fetched_at, call_id) = 1)
SELECT {_clean_text("title")} AS title, {_clean_text("company")} AS company,
       {_clean_text("location")} AS location,
       {format_hit_field("minimumSalary")} || ' - ' || {format_hit_field("maximumSalary")} AS salary_raw,
       left({_clean_text("text")}, 5000) AS description, fetched_at::DATE AS date_posted,
       'board' AS source, url, fetched_at AS scraped_at, false AS on_sponsor_register
FROM first_hits LEFT JOIN first_calls USING (job_ref) ANTI JOIN raw_jobs USING (url)
"""

SEARCH_HITS = f"WITH {HITS_CTE} SELECT * EXCLUDE (hit) FROM hits"

LOAD_METRICS = f"""
WITH {HITS_CTE},
kinds AS (
    SELECT response_id, {URL_PREFIX} || {format_hit_field("jobId")} AS hit_url,
           CASE WHEN hit_url IN (SELECT url FROM raw_jobs) THEN 'known'
                WHEN row_number() OVER (PARTITION BY hit_url ORDER BY {_ARRIVAL_ORDER}) = 1 THEN 'saved'
                ELSE 'repeated' END AS kind
    FROM hits)
SELECT fetched_at::DATE AS run_date, keyword, count(DISTINCT response_id) AS calls,
       count(*) FILTER (good_body IS NULL) AS failed_calls, count(kind) AS found,
       count(*) FILTER (kind = 'known') AS known, count(*) FILTER (kind = 'saved') AS saved,
       count(*) FILTER (kind = 'repeated') AS repeated
FROM responses LEFT JOIN kinds USING (response_id) GROUP BY ALL
"""

KEYWORD_YIELD = f"""
WITH {HITS_CTE},
found AS (
    SELECT keyword, {URL_PREFIX} || job_id NOT IN (SELECT url FROM raw_jobs) AS is_new,
           count(*) OVER (PARTITION BY job_id) AS finders
    FROM (SELECT DISTINCT keyword, job_id FROM hits WHERE job_id IS NOT NULL))
SELECT keyword, count(*) AS jobs, count(*) FILTER (is_new) AS new_jobs,
       count(*) FILTER (is_new AND finders = 1) AS only_here
FROM found GROUP BY keyword
"""

REPAIRED_DESCRIPTIONS = f"""
WITH {_DETAILS_CTE},
offers AS (
    SELECT *, {URL_PREFIX} || job_ref AS url, {_clean_text("given ->> '$'")} AS text FROM details
    WHERE json_type(given) = 'VARCHAR')
SELECT id, url, left(text, 5000) AS description, call_id
FROM raw_jobs r JOIN offers USING (url) WHERE coalesce(r.description, '') = '' AND text <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, call_id) = 1
"""

BACKFILLED_DATES = rf"""
WITH {HITS_CTE},
shown AS (
    SELECT {URL_PREFIX} || job_id AS url, min(
        CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d\d\d\d') THEN try_strptime(date_text, '%d/%m/%Y')
             WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(date_text, '%Y-%m-%d')
        END)::DATE AS board_date
    FROM hits GROUP BY 1)
SELECT id, url, r.date_posted AS old_date, board_date AS date_posted
FROM raw_jobs r JOIN shown USING (url)
WHERE board_date IS NOT NULL AND board_date IS DISTINCT FROM r.date_posted
"""

CURRENT_LISTINGS = f"""
WITH {HITS_CTE}
SELECT job_id, title, company, salary_min, salary_max, min(fetched_at) OVER job AS first_seen,
       fetched_at AS last_seen, (count(DISTINCT fetched_at::DATE) OVER job)::INT AS days_seen
FROM hits WHERE job_id IS NOT NULL WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (job ORDER BY fetched_at DESC, response_id DESC, hit_position DESC) = 1
"""

SALARY_CHANGES = f"""
WITH {HITS_CTE}
SELECT response_id, hit_position, job_id, fetched_at AS changed_at,
       lag(salary_min) OVER job AS old_min, lag(salary_max) OVER job AS old_max,
       salary_min AS new_min, salary_max AS new_max
FROM hits WHERE job_id IS NOT NULL WINDOW job AS (PARTITION BY job_id ORDER BY {_ARRIVAL_ORDER})
QUALIFY row_number() OVER job > 1
    AND (old_min IS DISTINCT FROM new_min OR old_max IS DISTINCT FROM new_max)
"""

ADDED_ENTRIES = """
SELECT title, company, location, salary_raw, description, date_posted, source, url, entered_at AS scraped_at,
       false AS on_sponsor_register
FROM manual_postings m WHERE NOT EXISTS (SELECT 1 FROM raw_jobs r WHERE r.url = m.url)
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY entered_at, entry_id) = 1
"""
