"""Every job with an expected-result SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import inspect

import pytest
from conftest import AS_OF, assert_same_rows, duck, rows

from hirelens.operators import (
    applications_sql,
    approx_sql,
    careers_sql,
    curated_sql,
    hiring_sql,
    network_sql,
    profiles_sql,
    quality_sql,
    search_sql,
    sourcing_sql,
)
from hirelens.plans import curation_sql, jobs, jobs_sql, upkeep

CASES = {
    "fill_blank_values": jobs_sql.FILL_BLANK_VALUES,
    "validate_phone": jobs_sql.VALIDATE_PHONE,
    "validate_email": jobs_sql.VALIDATE_EMAIL,
    "education_level": jobs_sql.EDUCATION_LEVEL,
    "close_open_periods": careers_sql.CLOSE_OPEN_PERIODS,
    "job_tenure_years": careers_sql.JOB_TENURE_YEARS,
    "employment_gap_days": careers_sql.EMPLOYMENT_GAP_DAYS,
    "latest_job_rows": careers_sql.LATEST_JOB_ROWS,
    "current_role_by_candidate": careers_sql.CURRENT_ROLE_BY_CANDIDATE,
    "degree_year_bounds": careers_sql.DEGREE_YEAR_BOUNDS,
    "degree_to_first_job_gap": careers_sql.DEGREE_TO_FIRST_JOB_GAP,
    "merged_employment_periods": careers_sql.MERGED_EMPLOYMENT_PERIODS,
    "employment_coverage_years": careers_sql.EMPLOYMENT_COVERAGE_YEARS,
    "overlapping_jobs": careers_sql.OVERLAPPING_JOBS,
    "monthly_employed_candidates": careers_sql.MONTHLY_EMPLOYED_CANDIDATES,
    "job_title_transitions": careers_sql.JOB_TITLE_TRANSITIONS,
    "title_seniority_progression": careers_sql.TITLE_SENIORITY_PROGRESSION,
    "employment_gap_summary": careers_sql.EMPLOYMENT_GAP_SUMMARY,
    "company_tenure_stats": careers_sql.COMPANY_TENURE_STATS,
    "application_age_days": applications_sql.APPLICATION_AGE_DAYS,
    "role_conversion_funnel": applications_sql.ROLE_CONVERSION_FUNNEL,
    "role_month_status_rollup": applications_sql.ROLE_MONTH_STATUS_ROLLUP,
    "rolling_7day_applications": applications_sql.ROLLING_7DAY_APPLICATIONS,
    "role_demand_trend": applications_sql.ROLE_DEMAND_TREND,
    "repeat_applications": applications_sql.REPEAT_APPLICATIONS,
    "days_between_applications": applications_sql.DAYS_BETWEEN_APPLICATIONS,
    "late_arriving_applications": applications_sql.LATE_ARRIVING_APPLICATIONS,
    "application_stage_periods": hiring_sql.APPLICATION_STAGE_PERIODS,
    "stage_conversion_rates": hiring_sql.STAGE_CONVERSION_RATES,
    "time_to_decision_by_role": hiring_sql.TIME_TO_DECISION_BY_ROLE,
    "company_hiring_summary": hiring_sql.COMPANY_HIRING_SUMMARY,
    "requisition_time_to_fill": hiring_sql.REQUISITION_TIME_TO_FILL,
    "monthly_open_applications": hiring_sql.MONTHLY_OPEN_APPLICATIONS,
    "application_status_mismatches": hiring_sql.APPLICATION_STATUS_MISMATCHES,
    "job_retention_curve": hiring_sql.JOB_RETENTION_CURVE,
    "candidate_reapplication_outcomes": hiring_sql.CANDIDATE_REAPPLICATION_OUTCOMES,
    "applicant_profile_at_application": hiring_sql.APPLICANT_PROFILE_AT_APPLICATION,
    "requisition_shortlist": hiring_sql.REQUISITION_SHORTLIST,
    "hiring_channel_performance": sourcing_sql.HIRING_CHANNEL_PERFORMANCE,
    "source_of_hire_quality": sourcing_sql.SOURCE_OF_HIRE_QUALITY,
    "description_search": search_sql.DESCRIPTION_SEARCH,
    "purge_inactive_candidates": hiring_sql.PURGE_INACTIVE_CANDIDATES,
    "approx_top_companies": approx_sql.APPROX_TOP_COMPANIES,
    "applicant_profile_by_role": profiles_sql.APPLICANT_PROFILE_BY_ROLE,
    "experience_band_success_rate": profiles_sql.EXPERIENCE_BAND_SUCCESS_RATE,
    "top_5_applicants_per_role": profiles_sql.TOP_5_APPLICANTS_PER_ROLE,
    "institution_success_rate": profiles_sql.INSTITUTION_SUCCESS_RATE,
    "candidate_profile_wide": profiles_sql.CANDIDATE_PROFILE_WIDE,
    "applications_by_candidate_country": profiles_sql.APPLICATIONS_BY_CANDIDATE_COUNTRY,
    "primary_key_violations": quality_sql.PRIMARY_KEY_VIOLATIONS,
    "foreign_key_orphans": quality_sql.FOREIGN_KEY_ORPHANS,
    "schema_violations": quality_sql.SCHEMA_VIOLATIONS,
    "date_order_violations": quality_sql.DATE_ORDER_VIOLATIONS,
    "raw_quality_gate": quality_sql.RAW_QUALITY_GATE,
    "raw_column_profile": quality_sql.RAW_COLUMN_PROFILE,
    "dedupe_raw_rows": quality_sql.DEDUPE_RAW_ROWS,
    "multi_table_extract": quality_sql.MULTI_TABLE_EXTRACT,
    "quarantine_invalid_rows": quality_sql.QUARANTINE_INVALID_ROWS,
    "duplicate_candidate_emails": network_sql.DUPLICATE_CANDIDATE_EMAILS,
    "curate_all_tables": curation_sql.CURATE_ALL_TABLES,
    "generate_all_reports": curation_sql.GENERATE_ALL_REPORTS,
    "curate_then_report": curation_sql.CURATE_THEN_REPORT,
    "csv_report_sink": curation_sql.CSV_REPORT_SINK,
    "applications_final_partition_overwrite": curation_sql.APPLICATIONS_FINAL_PARTITION_OVERWRITE,
}

# The real-shaped tables and the small copy with NULLs, repeated rows and repeated keys.
DATASETS = ["sf001", "odd"]


def run_job(spark, name, data_dir, tmp_path):
    """Run a job with the fixed as-of date and, for writing jobs, a fresh target folder."""
    fn = getattr(jobs, name, None) or getattr(upkeep, name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "as_of" in params:
        kwargs["as_of"] = AS_OF
    if "target" in params:
        kwargs["target"] = str(tmp_path / name)
    return fn(spark, data_dir, **kwargs)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, request, tmp_path, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    got = rows(run_job(spark, name, data_dir, tmp_path))
    want = duck(data_dir, curated_sql.render(CASES[name], AS_OF))
    assert_same_rows(got, want)
