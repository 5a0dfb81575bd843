"""Expected-result SQL (DuckDB dialect) for what the pipelines write, over the raw tables."""

from __future__ import annotations

from hirelens.operators import reports_sql
from hirelens.operators.curated_sql import APPLICATIONS_FINAL_CTE

_TABLE_COUNTS = [
    ("work_experience_final", "SELECT count(*) FROM (SELECT DISTINCT * FROM work_experience)"),
    ("candidates_final", "SELECT count(*) FROM candidates"),
    ("applications_final", "SELECT count(*) FROM (SELECT DISTINCT * FROM applications)"),
    ("education_final", "SELECT count(*) FROM education"),
]

_REPORT_COUNTS = [
    (name, f"SELECT count(*) FROM ({getattr(reports_sql, name.upper())})")
    for name in (
        "daily_application_summary",
        "candidate_success_rate",
        "top_10_candidates_by_experience",
        "applications_per_job_role",
        "education_levels_by_job_role",
    )
]

CURATE_ALL_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, ({q}) AS row_count" for n, q in _TABLE_COUNTS
)

GENERATE_ALL_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report_name, ({q}) AS row_count" for n, q in _REPORT_COUNTS
)

CURATE_THEN_REPORT = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS output_name, 'table' AS kind, ({q}) AS row_count" for n, q in _TABLE_COUNTS]
    + [f"SELECT '{n}', 'report', ({q})" for n, q in _REPORT_COUNTS]
)

CSV_REPORT_SINK = reports_sql.APPLICATIONS_PER_JOB_ROLE

APPLICATIONS_FINAL_PARTITION_OVERWRITE = f"""
WITH {APPLICATIONS_FINAL_CTE}
SELECT CAST(date_trunc('month', application_date) AS DATE) AS month, count(*) AS row_count
FROM af GROUP BY 1
"""
