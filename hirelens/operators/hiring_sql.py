"""DuckDB statements that state what the hiring-speed queries return; ``:as_of`` is the as-of date."""

from hirelens.operators.curated_sql import round_half_up

PERIODS_CTE = """
changes AS (
  SELECT DISTINCT change_id, application_id, changed_at, COALESCE(NULLIF(status, ''), 'Unknown') AS status
  FROM status_changes WHERE application_id IS NOT NULL AND changed_at IS NOT NULL
),
marked AS (
  SELECT *, lag(status) OVER (PARTITION BY application_id ORDER BY changed_at, change_id) AS before FROM changes
),
periods AS (
  SELECT application_id, CAST(row_number() OVER w AS INTEGER) AS period_no, status, changed_at AS started_on,
         lead(changed_at) OVER w AS ended_on, lead(status) OVER w AS next_status
  FROM marked WHERE before IS DISTINCT FROM status
  WINDOW w AS (PARTITION BY application_id ORDER BY changed_at, change_id)
)
"""

APPLICATION_STAGE_PERIODS = f"""
WITH {PERIODS_CTE}
SELECT application_id, period_no, status, started_on, ended_on,
       CAST(COALESCE(ended_on, :as_of) - started_on AS INTEGER) AS days_in_status
FROM periods
"""

STAGE_CONVERSION_RATES = f"""
WITH {PERIODS_CTE},
roles AS (SELECT DISTINCT application_id, job_role FROM applications),
moves AS (
  SELECT job_role, status AS from_status, next_status AS to_status, count(*) AS moves, avg(ended_on - started_on) AS mean_days
  FROM periods JOIN roles USING (application_id) GROUP BY 1, 2, 3
)
SELECT job_role, from_status, to_status, moves,
       moves / sum(moves) OVER (PARTITION BY job_role, from_status) AS share, mean_days
FROM moves
"""

TIME_TO_DECISION_BY_ROLE = """
WITH decided AS (
  SELECT application_id, min(changed_at) AS day FROM status_changes WHERE status IN ('Accepted', 'Rejected') GROUP BY 1
),
apps AS (SELECT DISTINCT application_id, job_role, application_date FROM applications WHERE application_date IS NOT NULL)
SELECT job_role, count(*) AS applications, count(day) AS decided,
       avg(day - application_date) AS mean_days, median(CAST(day - application_date AS DOUBLE)) AS median_days
FROM apps LEFT JOIN decided USING (application_id) GROUP BY job_role
"""

COMPANY_HIRING_SUMMARY = """
WITH r AS (SELECT *, COALESCE(NULLIF(company_name, ''), 'Unknown') AS company FROM requisitions),
a AS (
  SELECT company, count(DISTINCT application_id) AS applications, count(DISTINCT candidate_id) AS applicants,
         count(DISTINCT application_id) FILTER (status = 'Accepted') AS hires
  FROM applications JOIN application_requisitions USING (application_id) JOIN r USING (requisition_id) GROUP BY 1
),
c AS (SELECT company, count(*) AS requisitions, CAST(COALESCE(sum(openings), 0) AS BIGINT) AS openings FROM r GROUP BY 1)
SELECT company AS company_name, requisitions, openings, COALESCE(applications, 0) AS applications,
       COALESCE(applicants, 0) AS applicants, COALESCE(hires, 0) AS hires, COALESCE(hires / applications, 0.0) AS acceptance_rate
FROM c LEFT JOIN a USING (company)
"""

REQUISITION_TIME_TO_FILL = """
WITH hired AS (
  SELECT requisition_id, day, row_number() OVER (PARTITION BY requisition_id ORDER BY day) AS n
  FROM application_requisitions JOIN (
    SELECT application_id, min(changed_at) AS day FROM status_changes
    WHERE status = 'Accepted' AND changed_at IS NOT NULL GROUP BY 1) USING (application_id)
),
filled AS (
  SELECT r.requisition_id, count(h.n) AS hires, min(h.day) FILTER (h.n = r.openings) AS filled_on
  FROM requisitions r LEFT JOIN hired h ON h.requisition_id = r.requisition_id GROUP BY r.requisition_id
)
SELECT requisition_id, company_name, job_role, opened_on, openings, hires, filled_on,
       CAST(filled_on - opened_on AS INTEGER) AS days_to_fill
FROM requisitions JOIN filled USING (requisition_id)
"""

MONTHLY_OPEN_APPLICATIONS = f"""
WITH {PERIODS_CTE},
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2019-01-01', date_trunc('month', :as_of), INTERVAL 1 MONTH) t(m)
)
SELECT month, count(*) FILTER (status = 'Pending') AS pending, count(*) FILTER (status = 'Interview') AS interview
FROM months LEFT JOIN periods ON started_on <= month AND (ended_on IS NULL OR ended_on > month) GROUP BY month
"""

APPLICATION_STATUS_MISMATCHES = f"""
WITH {PERIODS_CTE},
h AS (
  SELECT application_id, arg_max(status, (changed_at, change_id)) AS history_status, max(changed_at) AS changed_at
  FROM changes GROUP BY 1
),
s AS (SELECT DISTINCT application_id, COALESCE(NULLIF(status, ''), 'Unknown') AS stored_status FROM applications)
SELECT application_id, CASE WHEN history_status IS NULL THEN 'no_history' WHEN stored_status IS NULL THEN 'no_application'
         ELSE 'differs' END AS reason, stored_status, history_status, changed_at
FROM s FULL JOIN h USING (application_id) WHERE stored_status IS DISTINCT FROM history_status
"""

JOB_RETENTION_CURVE = """
WITH jobs AS (
  SELECT DISTINCT experience_id, COALESCE(NULLIF(job_title, ''), 'Unknown') AS job_title,
         COALESCE(end_date < :as_of, false) AS ended,
         CAST(floor((LEAST(COALESCE(end_date, :as_of), :as_of) - start_date) / 365) AS INTEGER) AS years
  FROM work_experience WHERE start_date <= :as_of AND (end_date IS NULL OR end_date >= start_date)
),
grid AS (SELECT job_title, unnest(range(0, max(years) + 1)) AS year FROM jobs GROUP BY 1),
c AS (
  SELECT g.job_title, g.year, count(*) AS at_risk, count(*) FILTER (ended AND years = g.year) AS ended
  FROM grid g JOIN jobs j ON j.job_title = g.job_title AND years >= g.year GROUP BY ALL
)
SELECT job_title, CAST(year AS INTEGER) AS year, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY job_title ORDER BY year) AS retention
FROM c
"""

CANDIDATE_REAPPLICATION_OUTCOMES = """
WITH a AS (
  SELECT DISTINCT * FROM applications WHERE candidate_id IS NOT NULL AND application_date IS NOT NULL
),
f AS (
  SELECT candidate_id, job_role, min((application_date, application_id)) AS first_one, min(application_date) AS day
  FROM a WHERE status = 'Rejected' GROUP BY ALL
)
SELECT a.candidate_id, a.job_role, day AS first_rejected_date, count(*) AS later_attempts,
       count(*) FILTER (status = 'Accepted') AS later_accepted,
       count(*) FILTER (status = 'Accepted') / count(*) AS later_success_rate,
       CAST(min(application_date) FILTER (status = 'Accepted') - day AS INTEGER) AS days_to_acceptance
FROM a JOIN f ON a.candidate_id = f.candidate_id AND a.job_role IS NOT DISTINCT FROM f.job_role
WHERE (application_date, application_id) > first_one GROUP BY a.candidate_id, a.job_role, day
"""

APPLICANT_PROFILE_AT_APPLICATION = f"""
WITH a AS (
  SELECT DISTINCT application_id, candidate_id, application_date AS day FROM applications
  WHERE candidate_id IS NOT NULL AND application_date IS NOT NULL
),
j AS (
  SELECT application_id, sum({round_half_up("(LEAST(end_date, day) - start_date) / 365.0", 1)}) AS years,
         bool_or(end_date IS NULL OR end_date >= day) AS employed
  FROM a JOIN (SELECT DISTINCT experience_id, candidate_id, start_date, end_date FROM work_experience) USING (candidate_id)
  WHERE start_date <= day GROUP BY 1
),
e AS (
  SELECT application_id, max(CASE WHEN starts_with(degree, 'PhD') THEN 4 WHEN starts_with(degree, 'MSc') THEN 3
    WHEN starts_with(degree, 'MBA') THEN 3 WHEN starts_with(degree, 'BSc') THEN 2 ELSE 1 END) AS level
  FROM a JOIN education USING (candidate_id) WHERE completion_year <= day GROUP BY 1
),
ok AS (SELECT application_id, min(changed_at) AS accepted FROM status_changes WHERE status = 'Accepted' GROUP BY 1),
p AS (
  SELECT a.application_id, count(*) AS n, count(*) FILTER (ok.accepted < a.day) AS n_accepted
  FROM a JOIN a b ON a.candidate_id = b.candidate_id AND b.day < a.day LEFT JOIN ok ON ok.application_id = b.application_id
  GROUP BY 1
)
SELECT application_id, candidate_id, day AS application_date, {round_half_up("years", 1)} AS years_experience,
       COALESCE(employed, false) AS is_employed, ['Other', 'Bachelor', 'Master', 'Doctorate'][level] AS highest_level,
       COALESCE(n, 0) AS prior_applications, COALESCE(n_accepted, 0) AS prior_accepted
FROM a LEFT JOIN j USING (application_id) LEFT JOIN e USING (application_id) LEFT JOIN p USING (application_id)
"""

PURGE_INACTIVE_CANDIDATES = """
WITH gone AS (
  SELECT candidate_id, max(application_date) AS last_application_date
  FROM applications JOIN candidates USING (candidate_id) GROUP BY 1 HAVING max(application_date) < :as_of - INTERVAL 24 MONTH
)
SELECT candidate_id, last_application_date,
  (SELECT count(DISTINCT experience_id) FROM work_experience w WHERE w.candidate_id = g.candidate_id) AS jobs_removed,
  (SELECT count(DISTINCT education_id) FROM education e WHERE e.candidate_id = g.candidate_id) AS degrees_removed,
  (SELECT count(DISTINCT application_id) FROM applications a WHERE a.candidate_id = g.candidate_id) AS applications_removed,
  (SELECT count(DISTINCT change_id) FROM status_changes JOIN applications a USING (application_id)
   WHERE a.candidate_id = g.candidate_id) AS status_changes_removed
FROM gone g
"""

CURRENT_STATUS = f"""
WITH {PERIODS_CTE}
SELECT application_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at, count(*) AS n_changes
FROM changes GROUP BY 1
"""

REQUISITION_SHORTLIST = f"""
WITH wef AS (
  SELECT DISTINCT experience_id, candidate_id, COALESCE(NULLIF(job_title, ''), 'Unknown') AS job_title,
         {round_half_up("(COALESCE(end_date, :as_of) - start_date) / 365.0", 1)} AS years
  FROM work_experience WHERE start_date IS NOT NULL
),
y AS (
  SELECT job_title, candidate_id, {round_half_up("sum(years)", 1)} AS years_in_role
  FROM wef JOIN candidates USING (candidate_id) GROUP BY 1, 2
),
applied AS (SELECT DISTINCT requisition_id, candidate_id FROM application_requisitions JOIN applications USING (application_id))
SELECT requisition_id, CAST(row_number() OVER w AS INTEGER) AS rank, y.candidate_id, years_in_role
FROM requisitions r JOIN y ON y.job_title = r.job_role AND r.job_role <> ''
ANTI JOIN applied a ON a.requisition_id = r.requisition_id AND a.candidate_id = y.candidate_id
WHERE closed_on IS NULL OR closed_on > :as_of
WINDOW w AS (PARTITION BY requisition_id ORDER BY years_in_role DESC, y.candidate_id)
QUALIFY rank <= 10
"""
