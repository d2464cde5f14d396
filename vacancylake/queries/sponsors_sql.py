"""DuckDB reference SQL for the sponsor queries. Generated ids are arbitrary, so they are omitted."""

from vacancylake.queries.extraction_sql import visa_stances
from vacancylake.queries.inputs_sql import YEARLY_PAY_CTE, key, within_one_edit


def _parse_csv_fields(text: str) -> str:
    fields = f"""regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN {fields}]"""


def _get_field_by_header(header: str) -> str:
    return f"coalesce(fields[list_position(headings, '{header}')], '')"


_ENTRIES_CTE = f"""
snapshots AS (
    SELECT download_id, fetched_at, {_parse_csv_fields("ltrim(header_text, chr(65279))")} AS headings,
           row_number() OVER (ORDER BY fetched_at, download_id) AS n
    FROM register_downloads WHERE http_status = 200),
entries AS (
    SELECT n, {_get_field_by_header("Organisation Name")} AS organisation, {_get_field_by_header("Town/City")} AS town,
           {_get_field_by_header("County")} AS county, {_get_field_by_header("Type & Rating")} AS type_rating,
           {_get_field_by_header("Route")} AS route, fetched_at AS updated_at
    FROM (SELECT *, {_parse_csv_fields("record_text")} AS fields FROM register_records)
    JOIN snapshots USING (download_id)),
listed AS (
    SELECT n, {key("organisation")} AS organisation_key,
           list_sort(list(DISTINCT [type_rating, route])) AS licences
    FROM entries WHERE organisation_key <> '' GROUP BY ALL)
"""

REFRESHED_REGISTER = f"""
WITH {_ENTRIES_CTE}
SELECT * EXCLUDE (n) FROM entries WHERE organisation <> '' AND n = (SELECT max(n) FROM snapshots)
UNION ALL
SELECT * EXCLUDE (id) FROM sponsor_register WHERE NOT EXISTS (SELECT 1 FROM snapshots)
"""


def synced_flags(postings_table: str, register_sql: str = REFRESHED_REGISTER) -> str:
    """Build SQL for a postings table's sponsor flags after matching it against a register."""
    return f"""
SELECT id, company, matched OR on_sponsor_register AS on_sponsor_register,
       matched AND p.on_sponsor_register IS NOT TRUE AS newly_flagged
FROM (SELECT *, coalesce({key("company")} IN (SELECT {key("organisation")} FROM ({register_sql})), false) AS matched
      FROM {postings_table}) p
"""


SYNCED_FLAGS = synced_flags("raw_jobs")

REGISTER_SUMMARY = f"""
SELECT count(*) FILTER (on_sponsor_register) AS on_register,
       count(*) FILTER (NOT on_sponsor_register) AS not_on_register,
       count(*) FILTER (newly_flagged) AS newly_flagged
FROM ({synced_flags("raw_jobs", "SELECT * FROM sponsor_register")})
"""

SPONSOR_ROUTES = f"""
SELECT r.id, count(*) AS register_rows,
       list_sort(list_distinct(list(nullif(route, '')))) AS routes,
       list_sort(list_distinct(list(nullif(type_rating, '')))) AS ratings,
       list_contains(routes, 'Skilled Worker') AS skilled_worker
FROM raw_jobs r JOIN sponsor_register ON {key("company")} = {key("organisation")}
WHERE {key("company")} <> '' GROUP BY r.id
"""

VISA_SHORTLIST = f"""
WITH {YEARLY_PAY_CTE}
SELECT id, url, title, company, location, yearly_pay, coalesce(s.stance, 'silent') AS stance
FROM yearly LEFT JOIN ({visa_stances("description")}) s USING (id)
WHERE yearly_pay >= 41700 AND s.stance IS DISTINCT FROM 'refused'
  AND {key("company")} IN (SELECT {key("organisation")} FROM sponsor_register WHERE route = 'Skilled Worker')
  AND {key("company")} <> ''
"""

_LEGAL_SUFFIX_PATTERN = r"' (ltd|ltd\.|limited|plc|llp)$'"

NEAR_MATCHES = f"""
WITH organisations AS (
    SELECT DISTINCT {key("organisation")} AS organisation_key,
           regexp_replace(organisation_key, {_LEGAL_SUFFIX_PATTERN}, '') AS b
    FROM sponsor_register),
employers AS (
    SELECT {key("company")} AS employer_key, regexp_replace(employer_key, {_LEGAL_SUFFIX_PATTERN}, '') AS a,
           count(*) AS postings
    FROM raw_jobs ANTI JOIN organisations ON {key("company")} = organisation_key GROUP BY 1)
SELECT employer_key, organisation_key, (a <> b)::INT AS distance, postings
FROM employers JOIN organisations
  ON abs(length(a) - length(b)) <= 1 AND (left(a, 2) = left(b, 2) OR right(a, 2) = right(b, 2))
WHERE least(length(a), length(b)) >= 5 AND {within_one_edit("a", "b")}
"""

REGISTER_CHANGES_SQL = f"""
WITH {_ENTRIES_CTE},
earlier AS (SELECT n + 1 AS n, organisation_key, licences AS held FROM listed)
SELECT download_id, organisation_key,
       CASE WHEN held IS NULL THEN 'added' WHEN licences IS NULL THEN 'removed' ELSE 'changed'
       END AS change_type,
       coalesce(len(held), 0)::INT AS old_licences, coalesce(len(licences), 0)::INT AS new_licences
FROM listed FULL JOIN earlier USING (n, organisation_key) JOIN snapshots USING (n)
WHERE n > 1 AND held IS DISTINCT FROM licences
"""

REGISTER_HISTORY_SQL = f"""
WITH {_ENTRIES_CTE},
runs AS (
    SELECT organisation_key, min(n) AS first_n, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY organisation_key ORDER BY n) AS run FROM listed)
    GROUP BY organisation_key, run)
SELECT organisation_key, (row_number() OVER (PARTITION BY organisation_key ORDER BY first_n))::INT AS period_no,
       opening.fetched_at AS valid_from, closing.fetched_at AS valid_to
FROM runs JOIN snapshots opening ON opening.n = first_n LEFT JOIN snapshots closing ON closing.n = last_n + 1
"""

STATUS_AS_OF_SQL = f"""
WITH {_ENTRIES_CTE},
dated AS (
    SELECT id, {key("company")} AS name, on_sponsor_register,
           (SELECT max(n) FROM snapshots WHERE fetched_at <= scraped_at) AS n_then,
           (SELECT max(n) FROM snapshots) AS n_now
    FROM raw_jobs)
SELECT id, download_id, CASE WHEN n_then IS NOT NULL THEN past.n IS NOT NULL END AS listed_then,
       present.n IS NOT NULL AS listed_now, on_sponsor_register IS TRUE AND NOT listed_now AS stale_flag
FROM dated LEFT JOIN snapshots s ON s.n = n_then
LEFT JOIN listed past ON past.n = n_then AND past.organisation_key = name
LEFT JOIN listed present ON present.n = n_now AND present.organisation_key = name
"""
