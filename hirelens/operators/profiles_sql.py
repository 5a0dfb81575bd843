"""Expected-result SQL (DuckDB dialect) for the profile operators, over the raw tables."""

from __future__ import annotations

from hirelens.operators.curated_sql import (
    APPLICATIONS_FINAL_CTE,
    CANDIDATES_FINAL_CTE,
    PROFILE_CTE,
    WORK_EXPERIENCE_FINAL_CTE,
    education_level_sql,
)

_CF = f"{WORK_EXPERIENCE_FINAL_CTE}, {PROFILE_CTE}, {CANDIDATES_FINAL_CTE}, {APPLICATIONS_FINAL_CTE}"

APPLICANT_PROFILE_BY_ROLE = f"""
WITH {_CF},
ra AS (SELECT DISTINCT job_role, candidate_id FROM af WHERE candidate_id IS NOT NULL)
SELECT ra.job_role, count(*) AS applicants, avg(cf.total_years_experience) AS avg_years_experience,
       sum(cf.is_currently_employed) / count(*) AS share_employed
FROM ra JOIN cf ON ra.candidate_id = cf.candidate_id
GROUP BY ra.job_role
"""

EXPERIENCE_BAND_SUCCESS_RATE = f"""
WITH {_CF},
b AS (
  SELECT af.application_id, af.status,
         CASE WHEN cf.total_years_experience IS NULL THEN 'none'
              WHEN cf.total_years_experience < 2 THEN '0-2'
              WHEN cf.total_years_experience < 5 THEN '2-5'
              WHEN cf.total_years_experience < 10 THEN '5-10' ELSE '10+' END AS band
  FROM af JOIN cf ON af.candidate_id = cf.candidate_id
)
SELECT band, count(*) AS applications, count(*) FILTER (WHERE status = 'Accepted') AS accepted,
       count(*) FILTER (WHERE status = 'Accepted') / count(*) AS success_rate
FROM b GROUP BY band
"""

TOP_5_APPLICANTS_PER_ROLE = f"""
WITH {_CF},
ra AS (
  SELECT DISTINCT af.job_role, af.candidate_id, cf.total_years_experience
  FROM af JOIN cf ON af.candidate_id = cf.candidate_id
  WHERE cf.total_years_experience IS NOT NULL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_role
                                    ORDER BY total_years_experience DESC, candidate_id) AS INTEGER) AS rank
  FROM ra
)
SELECT job_role, rank, candidate_id, total_years_experience FROM r WHERE rank <= 5
"""

INSTITUTION_SUCCESS_RATE = f"""
WITH {APPLICATIONS_FINAL_CTE},
g AS (
  SELECT DISTINCT CASE WHEN institution IS NULL OR institution = '' THEN 'Unknown' ELSE institution END
           AS institution, candidate_id
  FROM education WHERE candidate_id IS NOT NULL
),
x AS (SELECT DISTINCT g.institution, g.candidate_id, af.application_id, af.status
      FROM g JOIN af ON g.candidate_id = af.candidate_id)
SELECT institution, count(DISTINCT candidate_id) AS graduates_applying, count(*) AS applications,
       count(*) FILTER (WHERE status = 'Accepted') AS accepted,
       count(*) FILTER (WHERE status = 'Accepted') / count(*) AS success_rate
FROM x GROUP BY institution
"""

CANDIDATE_PROFILE_WIDE = f"""
WITH {_CF},
lv AS (
  SELECT candidate_id, count(*) AS degree_count,
         max(CASE {education_level_sql("CASE WHEN degree IS NULL OR degree = '' THEN 'Unknown' ELSE degree END")}
               WHEN 'Doctorate' THEN 4 WHEN 'Master' THEN 3 WHEN 'Bachelor' THEN 2 ELSE 1 END) AS lvl
  FROM education WHERE candidate_id IS NOT NULL GROUP BY candidate_id
),
ap AS (
  SELECT candidate_id, count(*) AS total_applications,
         count(*) FILTER (WHERE status = 'Accepted') AS accepted_applications,
         max(application_date) AS last_application_date
  FROM af GROUP BY candidate_id
)
SELECT cf.candidate_id, cf.full_name, cf.email, cf.phone, cf.total_years_experience, cf."current_role",
       cf.is_currently_employed, cf.job_changes, COALESCE(lv.degree_count, 0) AS degree_count,
       CASE lv.lvl WHEN 4 THEN 'Doctorate' WHEN 3 THEN 'Master' WHEN 2 THEN 'Bachelor' WHEN 1 THEN 'Other' END
         AS highest_level,
       COALESCE(ap.total_applications, 0) AS total_applications,
       COALESCE(ap.accepted_applications, 0) AS accepted_applications,
       ap.last_application_date
FROM cf LEFT JOIN lv ON cf.candidate_id = lv.candidate_id LEFT JOIN ap ON cf.candidate_id = ap.candidate_id
"""

APPLICATIONS_BY_CANDIDATE_COUNTRY = rf"""
WITH {APPLICATIONS_FINAL_CTE},
c AS (
  SELECT candidate_id,
         CASE WHEN upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) IS NULL
                OR upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) = '' THEN 'Unknown'
              ELSE upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country
  FROM candidates
)
SELECT c.country, count(DISTINCT af.candidate_id) AS applicants, count(*) AS applications,
       count(*) FILTER (WHERE af.status = 'Accepted') AS accepted,
       count(*) FILTER (WHERE af.status = 'Accepted') / count(*) AS acceptance_rate
FROM af JOIN c ON af.candidate_id = c.candidate_id
GROUP BY c.country
"""
