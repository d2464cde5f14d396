"""Expected results of the extraction queries, in DuckDB SQL."""

from vacancylake.queries.inputs_sql import (
    LATEST_EXTRACTIONS_CTE,
    SKILL_SET,
    key,
    pending_postings_cte,
)

_FULL_DESCRIPTION = "coalesce(description, '')"
_DESCRIPTION = f"left({_FULL_DESCRIPTION}, 3000)"
_TEXT = f"coalesce(title, '') || chr(10) || {_DESCRIPTION}"
_AMOUNT_PATTERN = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?[kK]?"
_VISA_PATTERN = "'(?:^|[^A-Za-z0-9])(?i:sponsor|visa|skilled worker)'"

_REPLIES_CTE = """
replies AS (
    SELECT *, trim(replace(replace(reply_text, '```json', ''), '```', ''),
                   ' ' || chr(9) || chr(10) || chr(13)) AS cleaned,
           try(json_type(cleaned)) AS kind, CASE WHEN kind = 'OBJECT' THEN cleaned END AS answer
    FROM (SELECT DISTINCT * FROM model_replies))
"""


def _to_nonzero_int(decimal_expr: str) -> str:
    return f"nullif(try_cast(round({decimal_expr}) AS INT), 0)"


def _parse_reply_number(field: str) -> str:
    text_expr = f"(answer ->> '{field}')"
    is_numeric = rf"json_type(answer, '$.{field}') <> 'VARCHAR' OR regexp_full_match({text_expr}, '[+-]?\d+(\.\d+)?')"
    return f"CASE WHEN {is_numeric} THEN {_to_nonzero_int(f'try_cast({text_expr} AS DECIMAL(38, 12))')} END AS {field}"


def _parse_reply_category(field: str, *allowed_values: str) -> str:
    text_expr = f"lower(answer ->> '{field}')"
    return f"CASE WHEN {text_expr} IN {allowed_values} THEN {text_expr} ELSE 'unknown' END AS {field}"


def _has_word(text_expr: str, pattern: str) -> str:
    return f"regexp_matches({text_expr}, '(?:^|[^A-Za-z0-9])(?i:{pattern})(?:$|[^A-Za-z0-9])')"


def _match_by_priority(text_expr: str, *values: str, **patterns: str) -> str:
    branches = (
        f"WHEN {_has_word(text_expr, patterns.get(value, value))} THEN '{value}'"
        for value in values
    )
    return f"CASE {' '.join(branches)} END"


def _parse_pounds(amount_expr: str) -> str:
    decimal_expr = (
        f"try_cast(regexp_replace({amount_expr}, '[,kK]', '', 'g') AS DECIMAL(30, 10))"
    )
    return _to_nonzero_int(
        f"{decimal_expr} * CASE WHEN {amount_expr} ILIKE '%k' THEN 1000 ELSE 1 END"
    )


def visa_stances(text_expr: str) -> str:
    """Build a query that classifies the ``stance`` of each posting whose ``text_expr`` mentions sponsorship."""
    has_negation = _has_word("sentence", "no|not|cannot|can''t|unable|without")
    return rf"""
SELECT id, if(bool_or({has_negation}), 'refused', 'mentioned') AS stance
FROM (SELECT id, unnest(regexp_split_to_array({text_expr}, '[.!?\n]')) AS sentence FROM raw_jobs)
WHERE regexp_matches(sentence, {_VISA_PATTERN}) GROUP BY id
"""


def model_extractions(postings_table: str) -> str:
    """Build a query that parses the earliest valid model reply for each pending posting in ``postings_table``."""
    return f"""
WITH {pending_postings_cte(postings_table)}, {_REPLIES_CTE}
SELECT id AS raw_job_id,
       [(s ->> '$') FOR s IN json_extract(answer, '$.skills[*]') IF json_type(s) = 'VARCHAR'] AS skills,
       {_parse_reply_number("salary_min")}, {_parse_reply_number("salary_max")},
       {_parse_reply_category("seniority", "junior", "mid", "senior", "lead")},
       {_parse_reply_category("work_mode", "remote", "hybrid", "onsite")},
       {_parse_reply_number("experience_years")},
       coalesce(lower(answer ->> 'sponsors_visa') = 'true', false) AS sponsors_visa,
       {_parse_reply_category("contract_type", "permanent", "contract", "temporary")},
       replied_at AS processed_at
FROM waiting JOIN replies USING (url) WHERE answer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY replied_at, reply_id) = 1
"""


MODEL_EXTRACTIONS = model_extractions("raw_jobs")

PENDING_POSTINGS = f"WITH {pending_postings_cte()} SELECT id, title, company, description, salary_raw FROM waiting"

POSTING_BLOCKS = f"""
WITH {pending_postings_cte()}
SELECT id AS raw_job_id,
       concat('Job Title: ', title, chr(10), 'Company: ', company, chr(10),
              'Salary Info: ', salary_raw, chr(10), 'Description: ', {_DESCRIPTION}) AS posting_block
FROM waiting
"""

INVALID_REPLIES = f"""
WITH {_REPLIES_CTE}
SELECT reply_id, url, replied_at, failure,
       CASE WHEN reply_text IS NULL THEN 'call_failed' WHEN cleaned = '' THEN 'empty'
            WHEN kind IS NOT NULL THEN 'not_object' ELSE 'invalid_json' END AS reason,
       count(answer) OVER (PARTITION BY url) > 0 AS recovered
FROM replies QUALIFY answer IS NULL
"""

EXTRACTION_SUMMARY = """
SELECT count(*) FILTER (sponsors_visa) AS sponsoring, count(*) FILTER (NOT sponsors_visa) AS not_sponsoring,
       count(*) FILTER (contract_type = 'contract') AS contracts,
       count(*) FILTER (contract_type = 'permanent') AS permanent
FROM processed_jobs
"""

SKILLS_PREVIEW = """
SELECT id, raw_job_id, sponsors_visa, contract_type,
       coalesce(list_aggregate(skills[1:3], 'string_agg', ', '), '') AS preview
FROM processed_jobs
"""

SKILLS_IN_TEXT = f"""
WITH texts AS (SELECT id, lower({_TEXT}) AS text FROM raw_jobs),
candidates AS MATERIALIZED (SELECT * FROM texts JOIN skill_terms ON contains(text, term) AND term <> ''),
found AS (
    SELECT id, list_sort(list(DISTINCT skill)) AS skills FROM candidates
    WHERE regexp_matches(text, '(?:^|[^a-z0-9])' || regexp_escape(term) || '(?:$|[^a-z0-9+#])') GROUP BY id)
SELECT id, coalesce(skills, []) AS skills FROM raw_jobs LEFT JOIN found USING (id)
"""

SALARY_BOUNDS = f"""
WITH amounts AS (
    SELECT id, regexp_extract(split_part(salary_raw, ' - ', 1), '^£?({_AMOUNT_PATTERN})$', 1) AS a,
           regexp_extract(regexp_extract(salary_raw, '(?s) - (.*)', 1), '^£?({_AMOUNT_PATTERN})$', 1) AS b,
           regexp_extract({_DESCRIPTION}, '£({_AMOUNT_PATTERN}) *(?:-|to) *£({_AMOUNT_PATTERN})', ['low', 'high']) AS span
    FROM raw_jobs),
bounds AS (SELECT *, coalesce({_parse_pounds("a")}, {_parse_pounds("b")}) IS NOT NULL AS in_field FROM amounts)
SELECT id, if(in_field, {_parse_pounds("a")}, {_parse_pounds("span.low")}) AS salary_min,
       if(in_field, {_parse_pounds("b")}, {_parse_pounds("span.high")}) AS salary_max,
       CASE WHEN in_field THEN 'field' WHEN coalesce(salary_min, salary_max) IS NOT NULL THEN 'text'
       END AS salary_source
FROM bounds
"""

SENIORITY = f"""
SELECT id, coalesce(in_title, in_description) AS seniority,
       CASE WHEN in_title IS NOT NULL THEN 'title' WHEN in_description IS NOT NULL THEN 'description'
       END AS found_in
FROM (SELECT id, {_match_by_priority("title", "lead", "senior", "junior", "mid")} AS in_title,
             {_match_by_priority(_DESCRIPTION, "lead", "senior", "junior", "mid")} AS in_description
      FROM raw_jobs)
"""

WORK_MODE = f"""
SELECT id, {_match_by_priority(_TEXT, "hybrid", "remote", "onsite", onsite="on[- ]?site")} AS work_mode FROM raw_jobs
"""

CONTRACT_TYPE = f"""
SELECT id, {_match_by_priority(_TEXT, "permanent", "temporary", "contract")} AS contract_type FROM raw_jobs
"""

EXPERIENCE = rf"""
SELECT id, nullif(try_cast(
    regexp_extract({_DESCRIPTION}, '(?i)(?:^|\D)(\d\d?)(?:\+| *(?:-|–|to) *\d\d?)? +years', 1) AS INT), 0
) AS experience_years FROM raw_jobs
"""

VISA_MENTION = f"SELECT id, regexp_matches({_DESCRIPTION}, {_VISA_PATTERN}) AS sponsors_visa FROM raw_jobs"

_RULE_FIELDS = f"""
SELECT * FROM ({SALARY_BOUNDS}) JOIN ({SENIORITY}) USING (id) JOIN ({WORK_MODE}) USING (id)
JOIN ({EXPERIENCE}) USING (id) JOIN ({VISA_MENTION}) USING (id) JOIN ({CONTRACT_TYPE}) USING (id)
"""

RULE_EXTRACTIONS = f"""
WITH {pending_postings_cte()}
SELECT id AS raw_job_id, skills, salary_min, salary_max, coalesce(seniority, 'unknown') AS seniority,
       coalesce(work_mode, 'unknown') AS work_mode, experience_years, sponsors_visa,
       coalesce(contract_type, 'unknown') AS contract_type
FROM waiting JOIN ({SKILLS_IN_TEXT}) USING (id) JOIN ({_RULE_FIELDS}) USING (id)
"""

VISA_STANCES = f"""
WITH flags AS (
    SELECT raw_job_id AS id, bool_or(coalesce(sponsors_visa, false)) AS model_flag
    FROM processed_jobs GROUP BY 1)
SELECT id, stance, model_flag, on_sponsor_register
FROM raw_jobs JOIN ({visa_stances(_DESCRIPTION)}) USING (id) LEFT JOIN flags USING (id)
"""

SKILL_AGREEMENT = f"""
WITH {LATEST_EXTRACTIONS_CTE},
audited AS (
    SELECT t.id, t.skills AS in_text, l.keys FROM ({SKILLS_IN_TEXT}) t
    JOIN (SELECT raw_job_id, {SKILL_SET} AS keys FROM latest) l ON l.raw_job_id = t.id),
by_text AS (SELECT id, unnest(in_text) AS skill, true AS text FROM audited),
by_model AS (
    SELECT DISTINCT id, skill, true AS model
    FROM (SELECT id, unnest(keys) AS term FROM audited) JOIN skill_terms USING (term)),
named AS (SELECT * FROM by_text FULL JOIN by_model USING (id, skill))
SELECT skill, count(*) FILTER (text AND model) AS in_both,
       count(*) FILTER (model AND text IS NULL) AS model_only,
       count(*) FILTER (text AND model IS NULL) AS text_only, in_both / nullif(count(id), 0) AS agreement
FROM (SELECT DISTINCT skill FROM skill_terms) LEFT JOIN named USING (skill) GROUP BY skill
"""

_FIELDS = [
    "salary_min",
    "salary_max",
    "seniority",
    "work_mode",
    "experience_years",
    "sponsors_visa",
    "contract_type",
]
_FULL_TEXT_FIELDS = _RULE_FIELDS.replace(_DESCRIPTION, _FULL_DESCRIPTION)
_NORMALIZED_VALUES = ", ".join(
    f"nullif({key(field + '::VARCHAR')}, 'unknown')" for field in _FIELDS
)

FIELD_AGREEMENT = f"""
WITH {LATEST_EXTRACTIONS_CTE}
SELECT field, count(*) FILTER (rules = model) AS agreed, count(*) FILTER (rules <> model) AS differed,
       count(model) FILTER (rules IS NULL) AS model_only, count(rules) FILTER (model IS NULL) AS rules_only
FROM (SELECT id, unnest({_FIELDS}) AS field, unnest([{_NORMALIZED_VALUES}]) AS rules FROM ({_FULL_TEXT_FIELDS}))
JOIN (SELECT raw_job_id AS id, unnest({_FIELDS}) AS field, unnest([{_NORMALIZED_VALUES}]) AS model FROM latest) USING (id, field)
GROUP BY field
"""

_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)"
    for field in ["skills", *_FIELDS]
)

CONFLICTING_EXTRACTIONS = f"""
SELECT raw_job_id, count(*) AS extractions, [name FOR name IN [{_CONFLICTING_FIELDS}] IF name IS NOT NULL] AS fields
FROM (SELECT * REPLACE (list_sort(coalesce({SKILL_SET}, [])) AS skills) FROM processed_jobs)
WHERE raw_job_id IS NOT NULL GROUP BY raw_job_id HAVING len(fields) > 0
"""
