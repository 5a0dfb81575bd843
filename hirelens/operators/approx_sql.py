"""Expected-result SQL (DuckDB dialect) for the approximate aggregates that have an exact answer."""

APPROX_TOP_COMPANIES = """
SELECT company_name, count(*) AS approx_jobs FROM work_experience
WHERE company_name IS NOT NULL AND company_name <> ''
GROUP BY company_name ORDER BY approx_jobs DESC, company_name LIMIT 20
"""
