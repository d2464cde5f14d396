"""Expected results of the search queries with their default settings, in DuckDB SQL."""

from vacancylake.queries.inputs_sql import JOBS_CTE

SAVED_SEARCH_MATCHES_CTE = f"""
{JOBS_CTE},
matches AS (
    SELECT * FROM search_requests JOIN jobs
      ON (coalesce(search_term, '') = '' OR contains(lower(title), lower(search_term))
          OR contains(lower(company), lower(search_term)))
     AND CASE sponsorship WHEN 'register' THEN on_sponsor_register WHEN 'visa' THEN sponsors_visa
              WHEN 'either' THEN on_sponsor_register OR sponsors_visa ELSE true END
     AND (coalesce(len(seniorities), 0) = 0 OR seniority IS NULL OR list_contains(seniorities, seniority))
     AND (coalesce(len(work_modes), 0) = 0 OR list_contains(work_modes, work_mode))
     AND (coalesce(len(contract_types), 0) = 0 OR list_contains(contract_types, contract_type)))
"""

ENTRY_LEVEL_JOBS = f"""
WITH {JOBS_CTE}
SELECT title, company, location, salary_raw, seniority, work_mode, contract_type, sponsors_visa,
       on_sponsor_register, url
FROM jobs
WHERE coalesce(seniority, 'unknown') IN ('junior', 'unknown')
  AND work_mode IN ('remote', 'hybrid', 'onsite', 'unknown')
  AND contract_type IN ('permanent', 'contract', 'unknown')
"""

JOBS_REPORT = f"""
WITH {JOBS_CTE}
SELECT title, company, location, salary_raw AS salary, seniority, work_mode, contract_type AS contract,
       if(sponsors_visa, '✅', '❌') AS mentions_visa, if(on_sponsor_register, '✅', '❌') AS on_register
FROM jobs
WHERE (on_sponsor_register OR sponsors_visa)
  AND regexp_matches(concat(title, chr(10), company), '(?i)data.*engineer|élv')
"""

APPLY_LISTING = f"""
WITH {JOBS_CTE}
SELECT extraction_id,
       concat('**', title, '** at **', company, '** · ', location, ' · ', salary_raw, ' 🛂 ',
              if(on_sponsor_register, '✅ HO Sponsor', '')) AS label,
       CASE WHEN url LIKE 'http%' THEN url END AS apply_link
FROM jobs WHERE sponsors_visa
"""

SAVED_SEARCH_RESULTS = f"""
WITH {SAVED_SEARCH_MATCHES_CTE}
SELECT request_id, (row_number() OVER (request ORDER BY scraped_at DESC, extraction_id))::INT AS result_rank,
       extraction_id, url, count(*) OVER request AS jobs_found
FROM matches WINDOW request AS (PARTITION BY request_id) QUALIFY result_rank <= 20
"""

FACET_COUNTS = f"""
WITH {JOBS_CTE}
SELECT grouping(seniority, work_mode, contract_type)::INT AS rolled_up, seniority, work_mode, contract_type,
       count(*) AS all_jobs, count(*) FILTER (on_sponsor_register) AS register_jobs,
       count(*) FILTER (sponsors_visa) AS visa_jobs,
       count(*) FILTER (on_sponsor_register OR sponsors_visa) AS either_jobs
FROM jobs GROUP BY CUBE (seniority, work_mode, contract_type) HAVING count(*) > 0
"""

SEARCH_PAGE = f"""
WITH {JOBS_CTE}
SELECT row_number() OVER (ORDER BY scraped_at DESC, extraction_id) AS result_rank, extraction_id, title, company,
       location, salary_raw AS salary, seniority, work_mode, contract_type AS contract,
       if(sponsors_visa, '✅', '❌') AS mentions_visa, if(on_sponsor_register, '✅', '❌') AS on_register,
       concat('**', title, '** at **', company, '** · ', location, ' · ', salary_raw, ' ', if(sponsors_visa, '🛂', ''),
              ' ', if(on_sponsor_register, '✅ HO Sponsor', '')) AS label,
       CASE WHEN url LIKE 'http%' THEN url END AS apply_link, count(*) OVER () AS jobs_found
FROM jobs
WHERE coalesce(seniority, 'unknown') IN ('junior', 'unknown')
  AND work_mode IN ('remote', 'hybrid', 'onsite', 'unknown')
  AND contract_type IN ('permanent', 'contract', 'unknown')
  AND regexp_matches(concat(title, chr(10), company), '(?i)engineer|analyst')
"""
