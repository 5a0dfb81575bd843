"""The four curated tables: cleaned raw rows plus derived career and timing columns.

Each function takes raw DataFrames and returns a lazy DataFrame, so a caller
can chain them, write them, or feed them straight into a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of
from hirelens.functions import cleaning, dates
from hirelens.operators import ordered

JOB_TEXT_COLUMNS = ("job_title", "company_name", "description")
EDUCATION_TEXT_COLUMNS = ("degree", "institution")


def distinct_by_id(df: DataFrame, key: str | None = None, joined: bool = False) -> DataFrame:
    """One row per id of ``df``, whose columns must include ``key``.

    Rows sharing an id are identical copies, so removing repeated rows over
    the columns at hand keeps exactly one row per id.  Callers project to the
    columns they need first: the de-duplication is then a hash aggregation
    over narrow rows, with copies already merged on the map side.

    With ``joined``, rows are shuffled and sorted by the id alone, which a join
    by that id then uses again.
    """
    key = key or df.columns[0]
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of the frame")
    return df.dropDuplicates([key]) if joined else df.distinct()


def gathered_by_id(df: DataFrame) -> DataFrame:
    """One row per id, the first column, for joins by that id: they need neither shuffle nor sort again.

    Rows are dealt out by id before copies are removed, so a task holds one partition's
    rows, however many rows a file has.
    """
    key = df.columns[0]
    return df.repartition(key).dropDuplicates([key])


def closed_jobs(
    work_experience: DataFrame, as_of: dt.date | str | None = None, distinct: bool = True
) -> DataFrame:
    """Jobs with blank text filled and open jobs ending at the as-of date."""
    as_of = resolve_as_of(as_of)
    jobs = distinct_by_id(work_experience, "experience_id") if distinct else work_experience
    text = [c for c in JOB_TEXT_COLUMNS if c in jobs.columns]
    return cleaning.fill_blank_columns(jobs, text).withColumn(
        "end_date", dates.close_open_end("end_date", as_of)
    )


def jobs_with_tenure(
    work_experience: DataFrame, as_of: dt.date | str | None = None, distinct: bool = True
) -> DataFrame:
    """One row per job: cleaned text, closed end date and tenure in years.

    ``work_experience`` may be narrowed to experience_id, candidate_id and the
    two dates plus whatever a consumer needs; only text columns present are
    filled.
    """
    return closed_jobs(work_experience, as_of, distinct).withColumn(
        "number_of_years", dates.tenure_years("start_date", "end_date")
    )


def job_gaps(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Ids and dates of all jobs that name a candidate, with the end of the previous job and the gap since."""
    dated = work_experience.select("experience_id", "candidate_id", "start_date", "end_date")
    known = closed_jobs(dated.where(F.col("candidate_id").isNotNull()), as_of)
    found = ordered.previous_value(
        known, ["candidate_id"], "start_date", "experience_id", "end_date", "prev_end_date"
    )
    return found.withColumn("gap_days_between_jobs", dates.gap_days("prev_end_date", "start_date"))


def work_experience_final(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The jobs of :func:`jobs_with_tenure` with the gap since the candidate's previous job.

    Only ids and dates are put in order; whole rows are shuffled once.

    Consumers that need no previous job take :func:`jobs_with_tenure` and save
    the ordering of job histories.
    """
    previous = job_gaps(work_experience, as_of).select("experience_id", "prev_end_date")
    # Copies merge before the shuffle by id, which the join then uses again.
    jobs = work_experience.dropDuplicates(["experience_id"]).join(previous, "experience_id", "left")
    return jobs_with_tenure(jobs, as_of, distinct=False).select(
        *work_experience.columns,
        "number_of_years",
        "prev_end_date",
        dates.gap_days("prev_end_date", "start_date").alias("gap_days_between_jobs"),
    )


def career_profile(jobs: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per candidate, one aggregation over the job history.

    total_years_experience, job_changes (the number of jobs), latest_end_date,
    current_role (title of the job ending last; ties go to the later start,
    then the higher experience id), is_currently_employed and
    average_time_per_role.
    """
    as_of = resolve_as_of(as_of)
    agg = (
        jobs.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.round(F.sum("number_of_years"), 1).alias("total_years_experience"),
            F.count(F.lit(1)).alias("job_changes"),
            F.max("end_date").alias("latest_end_date"),
            F.max_by("job_title", F.struct("end_date", "start_date", "experience_id")).alias(
                "current_role"
            ),
        )
    )
    return agg.withColumns(
        {
            "is_currently_employed": F.when(
                F.col("latest_end_date") >= dates.as_of_lit(as_of), 1
            ).otherwise(0),
            "average_time_per_role": F.round(
                F.col("total_years_experience") / F.col("job_changes"), 2
            ),
        }
    )


def candidates_final(
    candidates: DataFrame,
    jobs: DataFrame,
    as_of: dt.date | str | None = None,
    ties: str = "first",
) -> DataFrame:
    """Candidates with validated contacts and their career profile, from their jobs with tenure.

    With ``ties="first"`` (the default) each candidate has one row, the
    current role coming from the latest end, then latest start, then highest
    experience id.  With ``ties="keep"`` a candidate whose latest end date is
    shared by several jobs gets one row per such job, each with that job's
    title, as a join against all latest jobs would give.
    """
    as_of = resolve_as_of(as_of)
    if ties not in ("first", "keep"):
        raise ValueError("ties must be 'first' or 'keep'")
    profile = career_profile(jobs, as_of).select(
        "candidate_id",
        "total_years_experience",
        "current_role",
        "is_currently_employed",
        "job_changes",
        "average_time_per_role",
    )
    cleaned = candidates.withColumns(
        {"phone": cleaning.valid_phone("phone"), "email": cleaning.valid_email("email")}
    )
    if ties == "keep":
        latest = jobs.select(
            "candidate_id", F.col("end_date").alias("_end"), F.col("job_title").alias("_title")
        )
        ends = career_profile(jobs, as_of).select(
            "candidate_id", F.col("latest_end_date").alias("_end")
        )
        tied = latest.join(ends, ["candidate_id", "_end"]).select("candidate_id", "_title")
        profile = profile.join(tied, "candidate_id", "left").withColumn(
            "current_role", F.col("_title")
        ).drop("_title")
    out = cleaned.join(profile, "candidate_id", "left")
    return out.withColumn(
        "is_currently_employed", F.coalesce(F.col("is_currently_employed"), F.lit(0))
    ).select(*candidates.columns, *[c for c in profile.columns if c != "candidate_id"])


def applications_final(
    applications: DataFrame, as_of: dt.date | str | None = None, distinct: bool = True
) -> DataFrame:
    """One row per application: blank status is 'Unknown', plus its age in days.

    ``applications`` may be narrowed to application_id and the columns a
    consumer needs; the de-duplication then reads and shuffles only those,
    and derived columns are added only when their inputs are present.
    """
    as_of = resolve_as_of(as_of)
    apps = distinct_by_id(applications, "application_id") if distinct else applications
    derived = {}
    if "status" in apps.columns:
        derived["status"] = cleaning.fill_blank("status")
    if "application_date" in apps.columns:
        derived["days_since_application"] = dates.age_days("application_date", as_of)
    return apps.withColumns(derived) if derived else apps


def education_final(education: DataFrame) -> DataFrame:
    """One row per degree with integer years, duration and the candidate's year bounds.

    The bounds are aggregated per candidate (combined map-side) and joined
    back, so a candidate with very many rows becomes a skewed join that
    adaptive execution can split rather than one window task.  Rows without a
    candidate match nothing and keep NULL bounds.
    """
    edu = cleaning.fill_blank_columns(education, EDUCATION_TEXT_COLUMNS).withColumns(
        {
            "start_year": cleaning.year_value("start_year"),
            "completion_year": cleaning.year_value("completion_year"),
        }
    )
    bounds = (
        edu.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.min("start_year").alias("first_degree_start_year"),
            F.max("completion_year").alias("highest_degree_completion_year"),
        )
    )
    return edu.join(bounds, "candidate_id", "left").select(
        "candidate_id",
        "education_id",
        "degree",
        "institution",
        "start_year",
        "completion_year",
        (F.col("completion_year") - F.col("start_year")).alias("time_to_degree_completion"),
        "first_degree_start_year",
        "highest_degree_completion_year",
    )


def education_levels(education: DataFrame) -> DataFrame:
    """Degree rows with their education level; blank degrees are 'Other'."""
    return education.select(
        "education_id",
        "candidate_id",
        "degree",
        cleaning.education_level(cleaning.fill_blank("degree")).alias("education_level"),
    )
