"""Expected results of the exact (non-approximate) salary, volume and employer queries, in DuckDB SQL."""

from vacancylake.queries.inputs_sql import (
    HITS_CTE,
    JOBS_CTE,
    SKILL_SET,
    YEARLY_PAY_CTE,
    key,
    stated_pay_cte,
    rounded_mean,
)

SALARY_OUTLIERS = f"""
WITH {stated_pay_cte("processed_jobs")}
SELECT id, raw_job_id, seniority, midpoint,
       quantile_cont(midpoint, 0.25) OVER level AS q1, quantile_cont(midpoint, 0.75) OVER level AS q3,
       CASE WHEN midpoint < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN midpoint > q3 + 1.5 * (q3 - q1) THEN 'high'
       END AS side
FROM paid WINDOW level AS (PARTITION BY seniority) QUALIFY side IS NOT NULL
"""

SPONSOR_PAY_GAP = f"""
WITH {JOBS_CTE}, {stated_pay_cte("jobs")}
SELECT seniority, location, count(*) FILTER (on_sponsor_register) AS sponsor_count,
       count(*) FILTER (on_sponsor_register IS NOT TRUE) AS other_count,
       median(midpoint) FILTER (on_sponsor_register) AS sponsor_median,
       median(midpoint) FILTER (on_sponsor_register IS NOT TRUE) AS other_median,
       sponsor_median / nullif(other_median, 0) AS pay_ratio
FROM paid GROUP BY seniority, location
"""

YEARLY_SALARY_BANDS = f"""
WITH {YEARLY_PAY_CTE}
SELECT {key("seniority")} AS seniority, {key("location")} AS location_key,
       {rounded_mean("yearly_pay")} AS avg_yearly_pay, count(*) AS job_count,
       count(*) FILTER (amount < 10000) AS converted_count
FROM yearly WHERE {key("seniority")} IN ('junior', 'mid', 'senior', 'lead') AND location_key <> '' GROUP BY 1, 2
"""

ROLLING_VOLUME = """
WITH days AS (SELECT scraped_at::DATE AS day, on_sponsor_register FROM raw_jobs),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM days)
SELECT date, count(*) FILTER (day = date) AS jobs_posted, count(*) FILTER (day > date - 7) AS jobs_7d,
       count(*) FILTER (day > date - 7 AND on_sponsor_register) / nullif(jobs_7d, 0) AS sponsor_share_7d,
       count(*) AS jobs_to_date
FROM calendar JOIN days ON day <= date GROUP BY date
"""

BACKLOG_BY_DAY = """
WITH spans AS (
    SELECT scraped_at::DATE AS arrived_on,
           CASE WHEN count(processed_at) > 0 THEN greatest(min(processed_at)::DATE, arrived_on) END AS done_on
    FROM raw_jobs r LEFT JOIN processed_jobs ON raw_job_id = r.id
    WHERE description <> '' GROUP BY r.id, scraped_at),
calendar AS (
    SELECT unnest(generate_series(min(arrived_on), max(greatest(arrived_on, done_on)), INTERVAL 1 DAY))::DATE AS date
    FROM spans)
SELECT date, count(*) FILTER (arrived_on = date) AS arrived, count(*) FILTER (done_on = date) AS done,
       count(*) FILTER (done_on IS NULL OR done_on > date) AS waiting
FROM calendar JOIN spans ON arrived_on <= date GROUP BY date
"""

EMPLOYER_PROFILES = f"""
WITH keyed AS (SELECT *, {key("company")} AS employer_key FROM raw_jobs WHERE employer_key <> ''),
names AS (
    SELECT employer_key, company AS display_name FROM keyed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY employer_key ORDER BY count(*) DESC, company) = 1),
wanted AS (
    SELECT employer_key, skill AS top_skill
    FROM keyed JOIN (SELECT raw_job_id, unnest({SKILL_SET}) AS skill FROM processed_jobs) ON raw_job_id = id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY employer_key ORDER BY count(DISTINCT id) DESC, skill) = 1)
SELECT employer_key, display_name, count(*) AS postings, count(DISTINCT location) AS locations,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*) FILTER (on_sponsor_register) AS register_postings,
       count(*) FILTER (id IN (SELECT raw_job_id FROM processed_jobs WHERE sponsors_visa)) AS visa_postings,
       top_skill
FROM keyed JOIN names USING (employer_key) LEFT JOIN wanted USING (employer_key)
GROUP BY employer_key, display_name, top_skill
"""

EMPLOYER_GROUPS = f"""
WITH RECURSIVE {HITS_CTE},
named AS MATERIALIZED (
    SELECT {key("company")} AS employer_key, employer_id, job_id FROM hits WHERE employer_key <> ''),
accounts AS (SELECT DISTINCT employer_key, employer_id FROM named),
links AS MATERIALIZED (
    SELECT a.employer_key AS near, b.employer_key AS far FROM accounts a JOIN accounts b USING (employer_id)),
reached AS (
    SELECT employer_key, employer_key AS near FROM accounts
    UNION SELECT employer_key, far FROM reached JOIN links USING (near)),
members AS (SELECT employer_key, min(near) AS group_key FROM reached GROUP BY 1)
SELECT * FROM members JOIN (
    SELECT group_key, count(DISTINCT employer_key) AS group_size, count(DISTINCT job_id) AS group_jobs
    FROM named JOIN members USING (employer_key) GROUP BY 1) USING (group_key)
"""

REPOST_CHAINS = f"""
WITH keyed AS (
    SELECT id, scraped_at, [coalesce({key("name")}, '') FOR name IN [company, title, location]] AS names,
           if(list_contains(names, ''), [id::VARCHAR], names) AS advert
    FROM raw_jobs),
marked AS (
    SELECT *, coalesce(scraped_at > lag(scraped_at) OVER (PARTITION BY advert ORDER BY scraped_at, id)
                       + INTERVAL 720 HOUR, true) AS starts
    FROM keyed),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY advert ORDER BY scraped_at, id) AS chain_no FROM marked)
SELECT id, first_value(id) OVER (links ORDER BY scraped_at, id) AS chain_id,
       row_number() OVER (links ORDER BY scraped_at, id) AS chain_position, count(*) OVER links AS chain_size
FROM numbered WINDOW links AS (PARTITION BY advert, chain_no)
"""
