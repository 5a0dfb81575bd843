"""Ready-to-run jobs: each reads the raw tables from a folder and returns its result.

Every function takes ``(spark, data_dir)`` plus keyword parameters with
defaults, where ``data_dir`` holds ``candidates.parquet``,
``work_experience.parquet``, ``education.parquet`` and
``applications.parquet``.  ``as_of`` defaults to today and is fixed once per
call.  The work itself lives in :mod:`hirelens.operators`; these functions
only bind inputs and parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from hirelens.config import resolve_as_of, work_area
from hirelens.functions import cleaning
from hirelens.operators import (
    applications,
    approx,
    careers,
    curated,
    forecast,
    hiring,
    learning,
    matching,
    network,
    paths,
    privacy,
    profiles,
    quality,
    reports,
    search,
    sourcing,
)
from hirelens.operators import text as text_ops
from hirelens.plans import curation, incremental
from hirelens.sources.sinks import read_csv_report, write_csv_report, write_table
from hirelens.sources.tables import read_raw_tables, read_table

REPORT_SCHEMAS = {
    "applications_per_job_role": T.StructType(
        [T.StructField("job_role", T.StringType()), T.StructField("total_applications", T.LongType())]
    )
}

AsOf = dt.date | str | None


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


JOB_KEYS = ("experience_id", "candidate_id", "start_date", "end_date")


def _wef(
    spark: SparkSession, data_dir: str, as_of: dt.date, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """work_experience_final; with ``columns``, narrowed to the id, candidate, dates and those."""
    raw = _raw(spark, data_dir, "work_experience")
    if columns is not None:
        raw = raw.select(*JOB_KEYS, *columns)
    return curated.work_experience_final(raw, as_of)


def _jobs(spark: SparkSession, data_dir: str, as_of: dt.date, *columns: str) -> DataFrame:
    """Jobs with tenure, narrowed to the id, candidate, dates and ``columns``."""
    raw = _raw(spark, data_dir, "work_experience").select(*JOB_KEYS, *columns)
    return curated.jobs_with_tenure(raw, as_of)


def _af(spark: SparkSession, data_dir: str, as_of: dt.date, *columns: str) -> DataFrame:
    """applications_final, narrowed to application_id and ``columns`` when given."""
    raw = _raw(spark, data_dir, "applications")
    if columns:
        raw = raw.select("application_id", *columns)
    return curated.applications_final(raw, as_of)


def _cf(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return curated.candidates_final(
        _raw(spark, data_dir, "candidates"), _jobs(spark, data_dir, as_of, "job_title"), as_of
    )


# Curated tables -------------------------------------------------------------


def work_experience_final(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cleaned jobs with tenure and the gap since the candidate's previous job."""
    return _wef(spark, data_dir, resolve_as_of(as_of))


def candidates_final(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Candidates with validated contacts and their career profile."""
    return _cf(spark, data_dir, resolve_as_of(as_of))


def applications_final(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct applications with blank statuses filled and their age in days."""
    return _af(spark, data_dir, resolve_as_of(as_of))


def education_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned degrees with integer years, duration and the candidate's year bounds."""
    return curated.education_final(_raw(spark, data_dir, "education"))


# Reports -------------------------------------------------------------------


def daily_application_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Applications per date, with counts per status."""
    return reports.daily_application_summary(
        _af(spark, data_dir, resolve_as_of(as_of), "application_date", "status")
    )


def candidate_success_rate(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per applicant: applications, acceptances and the acceptance share."""
    return reports.candidate_success_rate(
        _af(spark, data_dir, resolve_as_of(as_of), "candidate_id", "status"),
        _raw(spark, data_dir, "candidates"),
    )


def top_10_candidates_by_experience(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """The ten candidates with the most summed job tenure."""
    return reports.top_candidates_by_experience(_jobs(spark, data_dir, resolve_as_of(as_of)), 10)


def applications_per_job_role(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Applications per job role, largest first."""
    return reports.applications_per_job_role(_af(spark, data_dir, resolve_as_of(as_of), "job_role"))


def education_levels_by_job_role(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Distinct applicants per job role and education level."""
    return reports.education_levels_by_job_role(
        _af(spark, data_dir, resolve_as_of(as_of), "job_role", "candidate_id"),
        _raw(spark, data_dir, "education"),
    )


# Single operators ------------------------------------------------------------------


def fill_blank_values(
    spark: SparkSession, data_dir: str, replacement: str = cleaning.PLACEHOLDER
) -> DataFrame:
    """Job titles, company names and descriptions with NULL or '' replaced."""
    jobs = curated.distinct_by_id(
        _raw(spark, data_dir, "work_experience").select("experience_id", *curated.JOB_TEXT_COLUMNS)
    )
    return cleaning.fill_blank_columns(jobs, curated.JOB_TEXT_COLUMNS, replacement).select(
        "experience_id", *curated.JOB_TEXT_COLUMNS
    )


def validate_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate phones kept only in the form 123-4567."""
    return _raw(spark, data_dir, "candidates").select(
        "candidate_id", cleaning.valid_phone("phone").alias("phone")
    )


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate emails kept only in the form local@host.tld."""
    return _raw(spark, data_dir, "candidates").select(
        "candidate_id", cleaning.valid_email("email").alias("email")
    )


def close_open_periods(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Ongoing jobs closed at the as-of date."""
    return careers.close_open_periods(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))


def job_tenure_years(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each job's length in years."""
    return careers.job_tenure_years(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))


def employment_gap_days(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The previous job's end and the gap in days, per job."""
    return careers.employment_gap_days(_wef(spark, data_dir, resolve_as_of(as_of), ()))


def latest_job_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every job ending on its candidate's latest end date."""
    return careers.latest_job_rows(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))


def current_role_by_candidate(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each candidate's latest role and employment at the as-of date."""
    return careers.current_role_by_candidate(
        _raw(spark, data_dir, "work_experience"), resolve_as_of(as_of)
    )


def degree_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: first degree start year, latest completion year, degree count."""
    return careers.degree_year_bounds(_raw(spark, data_dir, "education"))


def education_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each degree classified as Bachelor, Master, Doctorate or Other."""
    edu = _raw(spark, data_dir, "education")
    return edu.select(
        "education_id",
        "candidate_id",
        "degree",
        cleaning.education_level("degree").alias("education_level"),
    )


def application_age_days(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each application's age in days at the as-of date."""
    return applications.application_age_days(
        _raw(spark, data_dir, "applications"), resolve_as_of(as_of)
    )


# Application analytics ---------------------------------------------------------------


def role_conversion_funnel(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per role: totals, applicants, per-status counts and acceptance rate."""
    return applications.role_conversion_funnel(
        _af(spark, data_dir, resolve_as_of(as_of), "job_role", "candidate_id", "status")
    )


def role_month_status_rollup(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Counts by role, month and status with subtotals."""
    return applications.role_month_status_rollup(
        _af(spark, data_dir, resolve_as_of(as_of), "job_role", "application_date", "status")
    )


def role_demand_trend(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly applications per role against the same month a year earlier."""
    return applications.role_demand_trend(
        _af(spark, data_dir, resolve_as_of(as_of), "job_role", "application_date")
    )


def rolling_7day_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and day, the trailing seven-day application count."""
    return applications.rolling_7day_applications(_raw(spark, data_dir, "applications"))


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates who applied to one role more than once."""
    return applications.repeat_applications(_raw(spark, data_dir, "applications"))


def days_between_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, mean and longest wait between applications."""
    return applications.days_between_applications(_raw(spark, data_dir, "applications"))


def late_arriving_applications(
    spark: SparkSession, data_dir: str, allowed_days: int = 7
) -> DataFrame:
    """Applications dated well before newer-dated ones that arrived earlier."""
    return applications.late_arriving_applications(
        _raw(spark, data_dir, "applications"), allowed_days
    )


# Profiles ---------------------------------------------------------------------------


def applicant_profile_by_role(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per role: applicants, their mean experience and share employed."""
    as_of = resolve_as_of(as_of)
    return profiles.applicant_profile_by_role(
        _af(spark, data_dir, as_of, "job_role", "candidate_id"), _cf(spark, data_dir, as_of)
    )


def experience_band_success_rate(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Acceptance rate by band of the applicant's total experience."""
    as_of = resolve_as_of(as_of)
    return profiles.experience_band_success_rate(
        _af(spark, data_dir, as_of, "candidate_id", "status"), _cf(spark, data_dir, as_of)
    )


def top_5_applicants_per_role(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per role, the five most experienced distinct applicants."""
    as_of = resolve_as_of(as_of)
    return profiles.top_applicants_per_role(
        _af(spark, data_dir, as_of, "job_role", "candidate_id"), _cf(spark, data_dir, as_of), 5
    )


def institution_success_rate(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per institution: graduates applying, applications and acceptance share."""
    return profiles.institution_success_rate(
        _af(spark, data_dir, resolve_as_of(as_of), "candidate_id", "status"),
        _raw(spark, data_dir, "education"),
    )


def candidate_profile_wide(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One wide row per candidate: profile, education and applications."""
    as_of = resolve_as_of(as_of)
    return profiles.candidate_profile_wide(
        _cf(spark, data_dir, as_of),
        _raw(spark, data_dir, "education"),
        _af(spark, data_dir, as_of, "candidate_id", "application_date", "status"),
    )


def applications_by_candidate_country(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Hiring demand and acceptance per candidate country."""
    return profiles.applications_by_candidate_country(
        _af(spark, data_dir, resolve_as_of(as_of), "candidate_id", "status"),
        _raw(spark, data_dir, "candidates"),
    )


# Job history ------------------------------------------------------------------------


def merged_employment_periods(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Continuous employment periods per candidate."""
    return careers.merged_employment_periods(
        _raw(spark, data_dir, "work_experience"), resolve_as_of(as_of)
    )


def employment_coverage_years(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Days employed (overlaps once) beside summed job days."""
    return careers.employment_coverage_years(
        _raw(spark, data_dir, "work_experience"), resolve_as_of(as_of)
    )


def overlapping_jobs(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Pairs of overlapping jobs of one candidate."""
    return careers.overlapping_jobs(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))


def monthly_employed_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    from_month: AsOf = None,
    to_month: AsOf = None,
) -> DataFrame:
    """Candidates employed on the first day of each month."""
    return careers.monthly_employed_candidates(
        _raw(spark, data_dir, "work_experience"), resolve_as_of(as_of), from_month, to_month
    )


def job_title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one title follows another in a candidate's history."""
    return careers.job_title_transitions(_raw(spark, data_dir, "work_experience"))


def frequent_career_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_candidates: int = 5
) -> DataFrame:
    """Sequences of job titles that many candidates held one after another."""
    return paths.frequent_career_paths(_raw(spark, data_dir, "work_experience"), min_share, min_candidates)


def description_search(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = search.QUERIES, k: int = 10
) -> DataFrame:
    """The candidates whose job descriptions fit each query best."""
    return search.description_search(_raw(spark, data_dir, "work_experience"), queries, k)


def title_seniority_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves up, level or down the seniority ladder between consecutive jobs."""
    return careers.title_seniority_progression(_raw(spark, data_dir, "work_experience"))


def employment_gap_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per candidate: gaps, overlaps and gap lengths."""
    jobs = curated.job_gaps(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))
    return careers.employment_gap_summary(jobs)


def company_tenure_stats(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per employer: jobs, people, mean and median job length."""
    return careers.company_tenure_stats(
        _jobs(spark, data_dir, resolve_as_of(as_of), "company_name")
    )


def degree_to_first_job_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from the first completed degree to the first job."""
    return careers.degree_to_first_job_gap(
        _raw(spark, data_dir, "education"), _raw(spark, data_dir, "work_experience")
    )


def job_retention_curve(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per title, the share of people still in the job after each year."""
    return hiring.job_retention_curve(_raw(spark, data_dir, "work_experience"), resolve_as_of(as_of))


# Hiring speed -----------------------------------------------------------------------


def application_stage_periods(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Which status each application had, from when to when."""
    return hiring.application_stage_periods(_raw(spark, data_dir, "status_changes"), resolve_as_of(as_of))


def stage_conversion_rates(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per role, which status follows which, how often and how fast."""
    periods = application_stage_periods(spark, data_dir, as_of)
    return hiring.stage_conversion_rates(periods, _raw(spark, data_dir, "applications"))


def openings_assignment(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Whom to hire for which open requisition, so that nobody would rather have each other."""
    as_of = resolve_as_of(as_of)
    names = ("applications", "requisitions", "application_requisitions")
    return matching.openings_assignment(
        _raw(spark, data_dir, "candidates"),
        _jobs(spark, data_dir, as_of, "job_title"),
        *(_raw(spark, data_dir, name) for name in names),
        as_of,
    )


def hiring_channel_performance(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per hiring channel: applications, hires, how many stay a year, and what a hire cost."""
    names = ("applications", "application_channels", "hires", "channel_costs")
    return sourcing.hiring_channel_performance(*(_raw(spark, data_dir, name) for name in names), resolve_as_of(as_of))


def source_of_hire_quality(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per institution and degree level, how long its graduates stay in the jobs they are hired for."""
    names = ("applications", "education", "hires")
    return sourcing.source_of_hire_quality(*(_raw(spark, data_dir, name) for name in names), resolve_as_of(as_of))


def time_to_decision_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, how many applications were decided and how fast."""
    return hiring.time_to_decision_by_role(
        _raw(spark, data_dir, "applications"), _raw(spark, data_dir, "status_changes")
    )


def company_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hiring company, its vacancies, applicants and hires."""
    names = ("applications", "requisitions", "application_requisitions")
    return hiring.company_hiring_summary(*[_raw(spark, data_dir, n) for n in names])


def requisition_time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the last opening of each vacancy was filled."""
    names = ("requisitions", "application_requisitions", "status_changes")
    return hiring.requisition_time_to_fill(*[_raw(spark, data_dir, n) for n in names])


def time_to_fill_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date | str = dt.date(2025, 1, 1)
) -> DataFrame:
    """Days that requisitions opened since the cutoff are expected to take until they are filled."""
    names = ("requisitions", "application_requisitions", "status_changes")
    return forecast.time_to_fill_forecast(*[_raw(spark, data_dir, n) for n in names], cutoff)


def monthly_open_applications(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, from_month: AsOf = None, to_month: AsOf = None
) -> DataFrame:
    """Applications waiting for a decision on the first day of each month."""
    as_of = resolve_as_of(as_of)
    periods = application_stage_periods(spark, data_dir, as_of)
    return hiring.monthly_open_applications(periods, as_of, from_month, to_month)


def application_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose stored status disagrees with their history."""
    return hiring.application_status_mismatches(
        _raw(spark, data_dir, "applications"), _raw(spark, data_dir, "status_changes")
    )


def candidate_reapplication_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How candidates fared who applied again to a role that had rejected them."""
    return hiring.candidate_reapplication_outcomes(_raw(spark, data_dir, "applications"))


def applicant_profile_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each applicant on the day they applied."""
    names = ("applications", "work_experience", "education", "status_changes")
    return hiring.applicant_profile_at_application(*[_raw(spark, data_dir, n) for n in names])


def requisition_shortlist(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The ten most experienced candidates for each open vacancy who have not applied to it."""
    as_of = resolve_as_of(as_of)
    return hiring.requisition_shortlist(
        _raw(spark, data_dir, "candidates"),
        _jobs(spark, data_dir, as_of, "job_title"),
        *[_raw(spark, data_dir, n) for n in ("applications", "requisitions", "application_requisitions")],
        as_of,
    )


# Text -------------------------------------------------------------------------------


def normalized_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per normalised job title."""
    return text_ops.normalized_title_counts(_raw(spark, data_dir, "work_experience"))


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies across job descriptions."""
    return text_ops.description_term_counts(_raw(spark, data_dir, "work_experience"))


# Quality ----------------------------------------------------------------------------


def _all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated ids in each raw table."""
    return quality.primary_key_violations(_all_raw(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows pointing to a candidate that does not exist."""
    return quality.foreign_key_orphans(_all_raw(spark, data_dir))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values breaking declared sizes or the year range."""
    return quality.schema_violations(_all_raw(spark, data_dir))


def date_order_violations(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Impossible dates."""
    return quality.date_order_violations(_all_raw(spark, data_dir), resolve_as_of(as_of))


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and check: violations and pass or fail."""
    return quality.quality_gate(_all_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and lengths of every raw column."""
    return quality.column_profile(_all_raw(spark, data_dir))


def dedupe_raw_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each raw table without exact repeats; report rows in, out and removed."""
    base = (target or work_area(spark, "deduped")).rstrip("/")
    deduped, _ = quality.dedupe_counts(_all_raw(spark, data_dir))
    raw = _all_raw(spark, data_dir)
    rows = []
    for name, df in deduped.items():
        write_table(df, f"{base}/{name}")
        rows.append((name, raw[name].count(), spark.read.parquet(f"{base}/{name}").count()))
    return spark.createDataFrame(
        [(n, i, o, i - o) for n, i, o in rows],
        "table_name string, rows_in bigint, rows_out bigint, removed bigint",
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write clean and quarantined rows per table; return (table, row id, reason)."""
    base = (target or work_area(spark, "quarantine")).rstrip("/")
    raw = _all_raw(spark, data_dir)
    reasons = quality.quarantine_reasons(raw)
    write_table(reasons, f"{base}/_reasons")
    stored = spark.read.parquet(f"{base}/_reasons")
    for name, (clean, quarantined) in quality.split_clean_rows(raw, stored).items():
        write_table(clean, f"{base}/clean/{name}")
        write_table(quarantined, f"{base}/quarantine/{name}")
    return stored


# Approximate ------------------------------------------------------------------------


def approx_distinct_applicants_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct applicants per role."""
    return approx.approx_distinct_applicants_per_role(_raw(spark, data_dir, "applications"))


def approx_tenure_quantiles_by_title(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Approximate median and 90th percentile job length per title."""
    return approx.approx_tenure_quantiles_by_title(
        _jobs(spark, data_dir, resolve_as_of(as_of), "job_title")
    )


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty employers with the most job records."""
    return approx.approx_top_companies(_raw(spark, data_dir, "work_experience"), 20)


# Linkage and networks -----------------------------------------------------------------


def duplicate_candidate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several candidates."""
    return network.duplicate_candidate_emails(_raw(spark, data_dir, "candidates"))


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates linked through shared email or phone."""
    return network.candidate_identity_clusters(_raw(spark, data_dir, "candidates"))


def fuzzy_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs with nearly identical names."""
    return network.fuzzy_duplicate_names(_raw(spark, data_dir, "candidates"))


def company_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers connected through shared employees."""
    return network.company_network_components(_raw(spark, data_dir, "work_experience"))


def company_mobility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of employers over career moves."""
    return network.company_mobility_rank(_raw(spark, data_dir, "work_experience"))


# Models -----------------------------------------------------------------------------


def acceptance_model(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Held-out acceptance probabilities from a model of applicant features."""
    as_of = resolve_as_of(as_of)
    return learning.acceptance_model(
        _af(spark, data_dir, as_of, "candidate_id", "job_role", "status"),
        _cf(spark, data_dir, as_of),
        _raw(spark, data_dir, "education"),
    )


def role_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen roles per applicant with a hold-out."""
    return learning.role_recommendations(_raw(spark, data_dir, "applications"))


def anonymised_candidates(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 10) -> DataFrame:
    """Candidate profiles for research, each sharing its traits with at least k - 1 others."""
    education, applications = (_raw(spark, data_dir, name) for name in ("education", "applications"))
    counts = privacy.trait_counts(_cf(spark, data_dir, resolve_as_of(as_of)), education, applications)
    return privacy.anonymised_candidates(counts, k)


def candidate_segments(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """K-means candidate segments for outreach."""
    as_of = resolve_as_of(as_of)
    return learning.candidate_segments(
        _cf(spark, data_dir, as_of),
        _raw(spark, data_dir, "education"),
        _af(spark, data_dir, as_of, "candidate_id", "job_role", "status"),
    )


# Pipelines, sources and sinks ---------------------------------------------------------


def multi_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw tables by name and summarise them."""
    return curation.extract_tables(spark, data_dir)


def curate_all_tables(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """Write the four curated tables; return their row counts."""
    return curation.curate_all_tables(
        spark, data_dir, target or work_area(spark, "curated"), resolve_as_of(as_of)
    )


def generate_all_reports(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """Curate the raw tables into a fresh folder, then write the five CSV reports from it."""
    base = (target or work_area(spark, "reports")).rstrip("/")
    curation.curate_all_tables(spark, data_dir, f"{base}/curated", resolve_as_of(as_of))
    return curation.generate_all_reports(spark, f"{base}/curated", f"{base}/reports")


def curate_then_report(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """Full refresh of curated tables and reports."""
    return curation.curate_then_report(
        spark, data_dir, target or work_area(spark, "refresh"), resolve_as_of(as_of)
    )


def csv_report_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the per-role report as CSV and read it back losslessly."""
    path = target or work_area(spark, "csv")
    report = applications_per_job_role(spark, data_dir)
    write_csv_report(report, path)
    return read_csv_report(spark, path, REPORT_SCHEMAS["applications_per_job_role"])


def applications_final_partition_overwrite(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """Write applications_final partitioned by month; return rows per stored month."""
    path = target or work_area(spark, "apps-by-month")
    incremental.write_applications_by_month(spark, _af(spark, data_dir, resolve_as_of(as_of)), path)
    return incremental.stored_month_counts(spark, path)
