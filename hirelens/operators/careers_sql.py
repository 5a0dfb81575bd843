"""Expected-result SQL (DuckDB dialect) for the job-history operators, over the raw tables."""

from __future__ import annotations

from hirelens.operators.curated_sql import WORK_EXPERIENCE_FINAL_CTE, round_half_up

CLOSE_OPEN_PERIODS = """
SELECT experience_id, start_date, COALESCE(end_date, :as_of) AS end_date, end_date IS NULL AS was_open
FROM (SELECT DISTINCT * FROM work_experience)
"""

JOB_TENURE_YEARS = f"""
SELECT experience_id,
       {round_half_up("(COALESCE(end_date, :as_of) - start_date) / 365.0", 1)} AS number_of_years
FROM (SELECT DISTINCT * FROM work_experience)
"""

EMPLOYMENT_GAP_DAYS = f"""
WITH {WORK_EXPERIENCE_FINAL_CTE}
SELECT experience_id, candidate_id, prev_end_date, gap_days_between_jobs FROM wef
"""

CLOSED_JOBS_CTE = """
cj AS (
  SELECT experience_id, candidate_id,
         CASE WHEN job_title IS NULL OR job_title = '' THEN 'Unknown' ELSE job_title END AS job_title,
         start_date, COALESCE(end_date, :as_of) AS end_date
  FROM (SELECT DISTINCT * FROM work_experience) WHERE candidate_id IS NOT NULL
)"""

LATEST_JOB_ROWS = f"""
WITH {CLOSED_JOBS_CTE}
SELECT candidate_id, experience_id, job_title, end_date FROM cj
WHERE end_date = (SELECT max(end_date) FROM cj c2 WHERE c2.candidate_id = cj.candidate_id)
"""

CURRENT_ROLE_BY_CANDIDATE = f"""
WITH {CLOSED_JOBS_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY candidate_id
                               ORDER BY end_date DESC, start_date DESC NULLS LAST, experience_id DESC) AS rn
  FROM cj
)
SELECT candidate_id, job_title AS "current_role", end_date AS latest_end_date,
       CAST(CASE WHEN end_date >= :as_of THEN 1 ELSE 0 END AS INTEGER) AS is_currently_employed
FROM r WHERE rn = 1
"""

DEGREE_YEAR_BOUNDS = """
SELECT candidate_id,
       CAST(min(year(start_year)) AS INTEGER) AS first_degree_start_year,
       CAST(max(year(completion_year)) AS INTEGER) AS highest_degree_completion_year,
       count(*) AS degree_count
FROM education WHERE candidate_id IS NOT NULL GROUP BY candidate_id
"""

DEGREE_TO_FIRST_JOB_GAP = """
WITH g AS (
  SELECT candidate_id, CAST(min(year(completion_year)) AS INTEGER) AS first_completion_year
  FROM education WHERE candidate_id IS NOT NULL AND completion_year IS NOT NULL GROUP BY 1
), s AS (
  SELECT candidate_id, CAST(year(min(start_date)) AS INTEGER) AS first_job_year
  FROM work_experience WHERE candidate_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1
)
SELECT g.candidate_id, first_completion_year, first_job_year, first_job_year - first_completion_year AS gap_years
FROM g JOIN s ON g.candidate_id = s.candidate_id
"""

# Periods, found set-wise: a period starts at a start date no earlier job
# reaches, ends at an end date no job crosses, and spans from a start to the
# first such end after it.
PERIOD_JOBS_CTE = """
pj AS (
  SELECT * FROM (
    SELECT DISTINCT experience_id, candidate_id, start_date, COALESCE(end_date, :as_of) AS end_date
    FROM work_experience WHERE candidate_id IS NOT NULL AND start_date IS NOT NULL
  ) WHERE end_date >= start_date
)"""

PERIODS_CTE = f"""
{PERIOD_JOBS_CTE},
ps AS (
  SELECT DISTINCT candidate_id, start_date AS s FROM pj a
  WHERE NOT EXISTS (SELECT 1 FROM pj b WHERE b.candidate_id = a.candidate_id
                    AND b.start_date < a.start_date AND b.end_date >= a.start_date)
),
pe AS (
  SELECT DISTINCT candidate_id, end_date AS e FROM pj a
  WHERE NOT EXISTS (SELECT 1 FROM pj b WHERE b.candidate_id = a.candidate_id
                    AND b.start_date <= a.end_date AND b.end_date > a.end_date)
),
periods AS (
  SELECT ps.candidate_id, ps.s AS period_start, min(pe.e) AS period_end
  FROM ps JOIN pe ON ps.candidate_id = pe.candidate_id AND pe.e >= ps.s
  GROUP BY ps.candidate_id, ps.s
)"""

MERGED_EMPLOYMENT_PERIODS = f"""
WITH {PERIODS_CTE}
SELECT p.candidate_id, p.period_start, p.period_end, count(*) AS jobs_in_period
FROM periods p JOIN pj ON pj.candidate_id = p.candidate_id
  AND pj.start_date >= p.period_start AND pj.start_date <= p.period_end
GROUP BY 1, 2, 3
"""

EMPLOYMENT_COVERAGE_YEARS = f"""
WITH {PERIODS_CTE},
cov AS (SELECT candidate_id, sum(period_end - period_start) AS covered_days FROM periods GROUP BY 1),
tot AS (SELECT candidate_id, sum(end_date - start_date) AS summed_days FROM pj GROUP BY 1)
SELECT cov.candidate_id, CAST(covered_days AS BIGINT) AS covered_days, CAST(summed_days AS BIGINT) AS summed_days,
       CAST(summed_days - covered_days AS BIGINT) AS overlap_days,
       {round_half_up("covered_days / 365.0", 1)} AS covered_years
FROM cov JOIN tot ON cov.candidate_id = tot.candidate_id
"""

OVERLAPPING_JOBS = f"""
WITH {PERIOD_JOBS_CTE}
SELECT a.candidate_id, a.experience_id AS experience_id_a, b.experience_id AS experience_id_b,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_days
FROM pj a JOIN pj b ON a.candidate_id = b.candidate_id AND a.experience_id < b.experience_id
WHERE least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) >= 1
"""

MONTHLY_EMPLOYED_CANDIDATES = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2019-01-01', CAST(date_trunc('month', :as_of) AS DATE), INTERVAL 1 MONTH) t(m)
), jobs AS (
  SELECT DISTINCT experience_id, candidate_id, start_date, end_date FROM work_experience
  WHERE candidate_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT months.month, count(DISTINCT jobs.candidate_id) AS employed_candidates
FROM months LEFT JOIN jobs ON jobs.start_date <= months.month
  AND (jobs.end_date IS NULL OR jobs.end_date >= months.month)
GROUP BY months.month
"""

JOB_TITLE_TRANSITIONS = """
WITH j AS (
  SELECT experience_id, candidate_id, start_date,
         CASE WHEN job_title IS NULL OR job_title = '' THEN 'Unknown' ELSE job_title END AS job_title
  FROM (SELECT DISTINCT * FROM work_experience) WHERE candidate_id IS NOT NULL
), m AS (
  SELECT candidate_id, job_title AS from_title,
         lead(job_title) OVER (PARTITION BY candidate_id ORDER BY start_date NULLS FIRST, experience_id) AS to_title
  FROM j
)
SELECT from_title, to_title, count(*) AS transitions, count(DISTINCT candidate_id) AS candidates
FROM m WHERE to_title IS NOT NULL GROUP BY 1, 2
"""

EMPLOYMENT_GAP_SUMMARY = f"""
WITH {WORK_EXPERIENCE_FINAL_CTE}
SELECT candidate_id, count(*) AS jobs,
       count(*) FILTER (WHERE gap_days_between_jobs > 0) AS n_gaps,
       count(*) FILTER (WHERE gap_days_between_jobs < 0) AS n_overlaps,
       CAST(COALESCE(max(gap_days_between_jobs) FILTER (WHERE gap_days_between_jobs > 0), 0) AS INTEGER)
         AS longest_gap_days,
       CAST(COALESCE(sum(gap_days_between_jobs) FILTER (WHERE gap_days_between_jobs > 0), 0) AS BIGINT)
         AS total_gap_days
FROM wef WHERE candidate_id IS NOT NULL GROUP BY candidate_id
"""

COMPANY_TENURE_STATS = f"""
WITH {WORK_EXPERIENCE_FINAL_CTE}
SELECT company_name, count(*) AS jobs, count(DISTINCT candidate_id) AS employees,
       avg(number_of_years) AS mean_years, median(number_of_years) AS median_years
FROM wef GROUP BY company_name
"""

TITLE_SENIORITY_PROGRESSION = """
WITH j AS (
  SELECT experience_id, candidate_id, start_date,
         CASE WHEN job_title IS NULL OR job_title = '' THEN 'Unknown' ELSE job_title END AS job_title
  FROM (SELECT DISTINCT * FROM work_experience) WHERE candidate_id IS NOT NULL
), l AS (
  SELECT *, CASE WHEN split_part(trim(lower(job_title)), ' ', 1)
                      IN ('assistant', 'junior', 'senior', 'lead', 'principal')
                 THEN split_part(trim(lower(job_title)), ' ', 1) ELSE 'none' END AS level
  FROM j
), r AS (
  SELECT *, CASE level WHEN 'assistant' THEN 0 WHEN 'junior' THEN 1 WHEN 'none' THEN 2
                       WHEN 'senior' THEN 3 WHEN 'lead' THEN 4 ELSE 5 END AS rk
  FROM l
), m AS (
  SELECT lag(level) OVER w AS from_level, rk - lag(rk) OVER w AS step
  FROM r WINDOW w AS (PARTITION BY candidate_id ORDER BY start_date NULLS FIRST, experience_id)
)
SELECT from_level, count(*) AS moves, count(*) FILTER (WHERE step > 0) AS up,
       count(*) FILTER (WHERE step = 0) AS same, count(*) FILTER (WHERE step < 0) AS down,
       count(*) FILTER (WHERE step > 0) / count(*) AS share_up
FROM m WHERE from_level IS NOT NULL GROUP BY from_level
"""
