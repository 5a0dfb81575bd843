"""Expected-result SQL (DuckDB dialect) for the single-operator jobs defined in :mod:`hirelens.plans.jobs`."""

from __future__ import annotations

from hirelens.operators.curated_sql import education_level_sql

FILL_BLANK_VALUES = """
SELECT experience_id,
       CASE WHEN job_title IS NULL OR job_title = '' THEN 'Unknown' ELSE job_title END AS job_title,
       CASE WHEN company_name IS NULL OR company_name = '' THEN 'Unknown' ELSE company_name END AS company_name,
       CASE WHEN description IS NULL OR description = '' THEN 'Unknown' ELSE description END AS description
FROM (SELECT DISTINCT * FROM work_experience)
"""

VALIDATE_PHONE = r"""
SELECT candidate_id,
       CASE WHEN regexp_full_match(phone, '[0-9]{3}-[0-9]{4}\n?') THEN phone ELSE 'Unknown' END AS phone
FROM candidates
"""

VALIDATE_EMAIL = r"""
SELECT candidate_id,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?') THEN email
            ELSE 'Unknown' END AS email
FROM candidates
"""

EDUCATION_LEVEL = f"""
SELECT education_id, candidate_id, degree, {education_level_sql("degree")} AS education_level FROM education
"""
