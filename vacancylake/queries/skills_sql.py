"""DuckDB reference SQL for the exact skill queries."""

from vacancylake.queries.inputs_sql import (
    JOBS_CTE,
    SKILL_SET,
    key,
    stated_pay_cte,
    within_one_edit,
)

_JOB_SKILLS_CTE = f"members AS MATERIALIZED (SELECT id, unnest({SKILL_SET}) AS skill FROM processed_jobs)"

CANONICAL_DEMAND = f"""
SELECT coalesce(skill, term) AS skill, count(DISTINCT raw_job_id) AS postings,
       postings / (SELECT count(DISTINCT raw_job_id) FROM processed_jobs) AS share
FROM (SELECT raw_job_id, unnest({SKILL_SET}) AS term FROM processed_jobs WHERE raw_job_id IS NOT NULL)
LEFT JOIN skill_terms USING (term) GROUP BY 1
"""

VOCABULARY_GAPS = f"""
WITH {_JOB_SKILLS_CTE},
gaps AS (
    SELECT skill AS spelling, count(*) AS job_count FROM members
    WHERE skill NOT IN (SELECT term FROM skill_terms) GROUP BY 1),
likely AS (
    SELECT spelling, min(skill) AS likely_skill FROM gaps JOIN skill_terms
      ON length(spelling) >= 5 AND {within_one_edit("spelling", "term")} GROUP BY 1)
SELECT * FROM gaps LEFT JOIN likely USING (spelling)
"""

SKILL_TRENDS = f"""
WITH {JOBS_CTE},
dated AS (
    SELECT skills, date_trunc('month', scraped_at)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS month_jobs FROM jobs),
shares AS (
    SELECT skill, month_start, count(*) AS job_count, count(*) / max(month_jobs) AS share
    FROM (SELECT *, unnest({SKILL_SET}) AS skill FROM dated) GROUP BY ALL)
SELECT s.*, coalesce(p.job_count, 0) AS previous_count, s.share / p.share AS growth
FROM shares s LEFT JOIN shares p ON p.skill = s.skill AND p.month_start + INTERVAL 1 MONTH = s.month_start
"""

TOP_SKILLS_BY_LOCATION = f"""
WITH {JOBS_CTE},
placed AS (
    SELECT skills, {key("location")} AS location_key, count(*) OVER () AS all_jobs,
           count(*) OVER (PARTITION BY location_key) AS local_jobs
    FROM jobs WHERE location_key <> ''),
counts AS (
    SELECT location_key, skill, all_jobs, local_jobs, count(*) AS job_count
    FROM (SELECT *, unnest({SKILL_SET}) AS skill FROM placed) GROUP BY ALL)
SELECT location_key,
       (row_number() OVER (PARTITION BY location_key ORDER BY job_count DESC, skill))::INT AS skill_rank,
       skill, job_count,
       (job_count / local_jobs) / (sum(job_count) OVER (PARTITION BY skill) / all_jobs) AS concentration
FROM counts QUALIFY skill_rank <= 5
"""

SALARY_PREMIUM = f"""
WITH {JOBS_CTE}, {stated_pay_cte("jobs")},
yearly AS (
    SELECT skills, midpoint, midpoint / avg(midpoint) OVER (PARTITION BY seniority, location) AS relative_pay
    FROM paid WHERE midpoint BETWEEN 10000 AND 500000)
SELECT skill, count(*) AS job_count, avg(midpoint) AS mean_salary, avg(relative_pay) AS premium
FROM (SELECT *, unnest({SKILL_SET}) AS skill FROM yearly) GROUP BY skill HAVING count(*) >= 5
"""

SKILL_PAIRS = f"""
WITH {_JOB_SKILLS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS holders FROM members)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count,
       max(a.holders) AS count_a, max(b.holders) AS count_b,
       pair_count * (SELECT count(DISTINCT id) FROM members) / (count_a * count_b) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.skill < b.skill GROUP BY 1, 2 HAVING count(*) >= 5
"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE {_JOB_SKILLS_CTE},
total AS (SELECT count(DISTINCT id) AS n FROM members),
held AS (
    SELECT id, [skill] AS skill_set FROM members
    UNION ALL
    SELECT id, list_append(skill_set, skill) AS longer FROM held JOIN members USING (id)
    WHERE skill > skill_set[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) * 100 >= greatest((SELECT n FROM total), 1000))
SELECT skill_set, len(skill_set)::INT AS set_size, count(*) AS job_count,
       count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(skill_set) > 1 GROUP BY skill_set
"""

EXACT_EMPLOYERS_PER_SKILL = f"""
WITH {JOBS_CTE}
SELECT skill, month_start, count(*) AS job_count, count(DISTINCT employer) AS employers
FROM (SELECT unnest({SKILL_SET}) AS skill, date_trunc('month', scraped_at)::DATE AS month_start,
             {key("company")} AS employer FROM jobs)
WHERE employer <> '' GROUP BY skill, ROLLUP (month_start)
"""
