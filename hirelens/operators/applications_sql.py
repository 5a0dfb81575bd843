"""Expected-result SQL (DuckDB dialect) for the application-flow operators, over the raw tables."""

from __future__ import annotations

from hirelens.operators.curated_sql import APPLICATIONS_FINAL_CTE

APPLICATION_AGE_DAYS = """
SELECT application_id, application_date, CAST(:as_of - application_date AS INTEGER) AS days_since_application
FROM (SELECT DISTINCT * FROM applications)
"""

ROLE_CONVERSION_FUNNEL = f"""
WITH {APPLICATIONS_FINAL_CTE},
c AS (
  SELECT job_role, count(*) AS total_applications, count(DISTINCT candidate_id) AS applicants,
         count(*) FILTER (WHERE status = 'Accepted') AS accepted,
         count(*) FILTER (WHERE status = 'Interview') AS interview,
         count(*) FILTER (WHERE status = 'Pending') AS pending,
         count(*) FILTER (WHERE status = 'Rejected') AS rejected
  FROM af GROUP BY job_role
)
SELECT job_role, total_applications, applicants, accepted, interview, pending, rejected,
       total_applications - accepted - interview - pending - rejected AS other_status,
       accepted / total_applications AS acceptance_rate
FROM c
"""

ROLE_MONTH_STATUS_ROLLUP = f"""
WITH {APPLICATIONS_FINAL_CTE},
m AS (SELECT job_role, CAST(date_trunc('month', application_date) AS DATE) AS month, status FROM af)
SELECT CASE GROUPING(job_role, month, status)
         WHEN 0 THEN 'role_month_status' WHEN 1 THEN 'role_month' WHEN 3 THEN 'role' ELSE 'all' END AS level,
       job_role, month, status, count(*) AS applications
FROM m GROUP BY ROLLUP (job_role, month, status)
"""

ROLLING_7DAY_APPLICATIONS = """
WITH d AS (
  SELECT job_role, application_date, count(*) AS applications_on_day
  FROM (SELECT DISTINCT * FROM applications) WHERE application_date IS NOT NULL
  GROUP BY job_role, application_date
)
SELECT a.job_role, a.application_date, a.applications_on_day, sum(b.applications_on_day) AS applications_7d
FROM d a JOIN d b ON a.job_role IS NOT DISTINCT FROM b.job_role
  AND b.application_date BETWEEN a.application_date - 6 AND a.application_date
GROUP BY 1, 2, 3
"""

REPEAT_APPLICATIONS = """
SELECT candidate_id, job_role, count(*) AS n_applications,
       min(application_date) AS first_date, max(application_date) AS last_date,
       COALESCE(bool_or(status = 'Accepted'), false) AS any_accepted
FROM (SELECT DISTINCT * FROM applications) WHERE candidate_id IS NOT NULL
GROUP BY candidate_id, job_role HAVING count(*) >= 2
"""

DAYS_BETWEEN_APPLICATIONS = """
WITH a AS (
  SELECT candidate_id, application_date,
         application_date - lag(application_date) OVER (PARTITION BY candidate_id
                                                        ORDER BY application_date, application_id) AS gap
  FROM (SELECT DISTINCT * FROM applications)
  WHERE candidate_id IS NOT NULL AND application_date IS NOT NULL
)
SELECT candidate_id, count(*) AS n_applications,
       (max(application_date) - min(application_date)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM a GROUP BY candidate_id HAVING count(*) >= 2
"""

LATE_ARRIVING_APPLICATIONS = """
WITH a AS (
  SELECT application_id, application_date,
         max(application_date) OVER (ORDER BY application_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_date
  FROM (SELECT DISTINCT * FROM applications) WHERE application_date IS NOT NULL
)
SELECT application_id, application_date, max_seen_date,
       CAST(max_seen_date - application_date AS INTEGER) AS lateness_days
FROM a WHERE max_seen_date - application_date > 7
"""

ROLE_DEMAND_TREND = f"""
WITH {APPLICATIONS_FINAL_CTE},
m AS (
  SELECT job_role, CAST(date_trunc('month', application_date) AS DATE) AS month, count(*) AS applications
  FROM af WHERE application_date IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(a.job_role, b.job_role) AS job_role,
       COALESCE(a.month, CAST(b.month + INTERVAL 12 MONTH AS DATE)) AS month,
       COALESCE(a.applications, 0) AS applications,
       COALESCE(b.applications, 0) AS prior_year_applications,
       COALESCE(a.applications, 0) - COALESCE(b.applications, 0) AS change
FROM m a FULL JOIN m b ON a.job_role IS NOT DISTINCT FROM b.job_role
  AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
WHERE COALESCE(a.month, CAST(b.month + INTERVAL 12 MONTH AS DATE)) <= (SELECT max(month) FROM m)
"""
