"""Expected-result SQL (DuckDB dialect) for the five reports, over the raw tables."""

from __future__ import annotations

from hirelens.operators.curated_sql import (
    APPLICATIONS_FINAL_CTE,
    WORK_EXPERIENCE_FINAL_CTE,
    education_level_sql,
    round_half_up,
)

DAILY_APPLICATION_SUMMARY = f"""
WITH {APPLICATIONS_FINAL_CTE}
SELECT application_date,
       count(*) AS total_applications,
       CAST(count(*) FILTER (WHERE status = 'Accepted') AS BIGINT) AS accepted_applications,
       CAST(count(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS pending_applications,
       CAST(count(*) FILTER (WHERE status = 'Rejected') AS BIGINT) AS rejected_applications,
       CAST(count(*) FILTER (WHERE status = 'Interview') AS BIGINT) AS interview_applications
FROM af GROUP BY application_date ORDER BY application_date NULLS FIRST
"""

CANDIDATE_SUCCESS_RATE = f"""
WITH {APPLICATIONS_FINAL_CTE},
counts AS (
  SELECT candidate_id, count(*) AS total_applications,
         CAST(count(*) FILTER (WHERE status = 'Accepted') AS BIGINT) AS accepted_applications
  FROM af GROUP BY candidate_id
)
SELECT k.candidate_id, c.full_name, k.total_applications, k.accepted_applications,
       k.accepted_applications / k.total_applications AS success_rate
FROM counts k LEFT JOIN candidates c ON k.candidate_id = c.candidate_id
"""

TOP_10_CANDIDATES_BY_EXPERIENCE = f"""
WITH {WORK_EXPERIENCE_FINAL_CTE}
SELECT candidate_id, {round_half_up("sum(number_of_years)", 1)} AS total_experience_years
FROM wef WHERE candidate_id IS NOT NULL
GROUP BY candidate_id
ORDER BY total_experience_years DESC NULLS LAST, candidate_id
LIMIT 10
"""

APPLICATIONS_PER_JOB_ROLE = f"""
WITH {APPLICATIONS_FINAL_CTE}
SELECT job_role, count(*) AS total_applications
FROM af GROUP BY job_role ORDER BY total_applications DESC, job_role NULLS FIRST
"""

EDUCATION_LEVELS_BY_JOB_ROLE = f"""
WITH {APPLICATIONS_FINAL_CTE},
lv AS (
  SELECT candidate_id,
         {education_level_sql("CASE WHEN degree IS NULL OR degree = '' THEN 'Unknown' ELSE degree END")}
           AS education_level
  FROM education WHERE candidate_id IS NOT NULL
)
SELECT a.job_role, COALESCE(lv.education_level, 'Other') AS education_level,
       count(DISTINCT a.candidate_id) AS num_candidates
FROM af a LEFT JOIN lv ON a.candidate_id = lv.candidate_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""
