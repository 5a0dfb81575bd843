"""Expected-result SQL (DuckDB dialect) for the curated tables, used to test the Spark operators.

Each constant reads the raw tables as views named ``candidates``,
``work_experience``, ``education`` and ``applications``.  ``:as_of`` stands
for the as-of date; :func:`render` fills it in.
"""

from __future__ import annotations

import datetime as dt


def render(sql: str, as_of: dt.date | None = None) -> str:
    day = as_of or dt.date.today()
    return sql.replace(":as_of", f"DATE '{day.isoformat()}'")


# Round half up on the shortest decimal form of a double, as Spark's round does.
def round_half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {digits}) AS DOUBLE)"


WORK_EXPERIENCE_FINAL_CTE = f"""
wef AS (
  SELECT experience_id, candidate_id, job_title, company_name, start_date, end_date, description,
         {round_half_up("(end_date - start_date) / 365.0", 1)} AS number_of_years,
         prev_end_date,
         CAST(CASE WHEN prev_end_date IS NULL THEN 0 ELSE start_date - prev_end_date END AS INTEGER)
           AS gap_days_between_jobs
  FROM (
    SELECT *, CASE WHEN candidate_id IS NOT NULL THEN
             lag(end_date) OVER (PARTITION BY candidate_id
                                 ORDER BY start_date ASC NULLS FIRST, experience_id) END AS prev_end_date
    FROM (
      SELECT experience_id, candidate_id,
             CASE WHEN job_title IS NULL OR job_title = '' THEN 'Unknown' ELSE job_title END AS job_title,
             CASE WHEN company_name IS NULL OR company_name = '' THEN 'Unknown' ELSE company_name END
               AS company_name,
             start_date, COALESCE(end_date, :as_of) AS end_date,
             CASE WHEN description IS NULL OR description = '' THEN 'Unknown' ELSE description END
               AS description
      FROM (SELECT DISTINCT * FROM work_experience)
    )
  )
)"""

WORK_EXPERIENCE_FINAL = f"WITH {WORK_EXPERIENCE_FINAL_CTE} SELECT * FROM wef"

PROFILE_CTE = f"""
profile AS (
  SELECT candidate_id,
         {round_half_up("sum(number_of_years)", 1)} AS total_years_experience,
         max(CASE WHEN rn = 1 THEN job_title END) AS current_role,
         CASE WHEN max(end_date) >= :as_of THEN 1 ELSE 0 END AS is_currently_employed,
         count(*) AS job_changes
  FROM (
    SELECT *, row_number() OVER (PARTITION BY candidate_id
                                 ORDER BY end_date DESC, start_date DESC NULLS LAST,
                                          experience_id DESC) AS rn
    FROM wef WHERE candidate_id IS NOT NULL
  )
  GROUP BY candidate_id
)"""

CANDIDATES_FINAL_CTE = f"""
cf AS (
  SELECT c.candidate_id, c.full_name,
         CASE WHEN regexp_full_match(c.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}\\n?')
              THEN c.email ELSE 'Unknown' END AS email,
         CASE WHEN regexp_full_match(c.phone, '[0-9]{{3}}-[0-9]{{4}}\\n?') THEN c.phone ELSE 'Unknown' END
           AS phone,
         c.address, c.city, c.state, c.postal_code, c.country,
         p.total_years_experience, p.current_role AS "current_role",
         CAST(COALESCE(p.is_currently_employed, 0) AS INTEGER) AS is_currently_employed,
         CAST(p.job_changes AS BIGINT) AS job_changes,
         {round_half_up("p.total_years_experience / p.job_changes", 2)} AS average_time_per_role
  FROM candidates c LEFT JOIN profile p ON c.candidate_id = p.candidate_id
)"""

CANDIDATES_FINAL = (
    f"WITH {WORK_EXPERIENCE_FINAL_CTE}, {PROFILE_CTE}, {CANDIDATES_FINAL_CTE} SELECT * FROM cf"
)

APPLICATIONS_FINAL_CTE = """
af AS (
  SELECT application_id, candidate_id, job_role, application_date,
         CASE WHEN status IS NULL OR status = '' THEN 'Unknown' ELSE status END AS status,
         CAST(:as_of - application_date AS INTEGER) AS days_since_application
  FROM (SELECT DISTINCT * FROM applications)
)"""

APPLICATIONS_FINAL = f"WITH {APPLICATIONS_FINAL_CTE} SELECT * FROM af"

EDUCATION_FINAL_CTE = """
ef AS (
  SELECT candidate_id, education_id, degree, institution, start_year, completion_year,
         completion_year - start_year AS time_to_degree_completion,
         CASE WHEN candidate_id IS NOT NULL THEN
           min(start_year) OVER (PARTITION BY candidate_id) END AS first_degree_start_year,
         CASE WHEN candidate_id IS NOT NULL THEN
           max(completion_year) OVER (PARTITION BY candidate_id) END AS highest_degree_completion_year
  FROM (
    SELECT candidate_id, education_id,
           CASE WHEN degree IS NULL OR degree = '' THEN 'Unknown' ELSE degree END AS degree,
           CASE WHEN institution IS NULL OR institution = '' THEN 'Unknown' ELSE institution END
             AS institution,
           CAST(year(start_year) AS INTEGER) AS start_year,
           CAST(year(completion_year) AS INTEGER) AS completion_year
    FROM education
  )
)"""

EDUCATION_FINAL = f"WITH {EDUCATION_FINAL_CTE} SELECT * FROM ef"

EDUCATION_LEVEL_EXPR = """CASE WHEN starts_with({d}, 'BSc') THEN 'Bachelor'
     WHEN starts_with({d}, 'MSc') OR starts_with({d}, 'MBA') THEN 'Master'
     WHEN starts_with({d}, 'PhD') THEN 'Doctorate' ELSE 'Other' END"""


def education_level_sql(col: str) -> str:
    return "COALESCE(" + EDUCATION_LEVEL_EXPR.format(d=col) + ", 'Other')"
