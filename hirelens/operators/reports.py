"""The five recruitment reports, computed from the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import cleaning

STATUS_COLUMNS = (
    ("Accepted", "accepted_applications"),
    ("Pending", "pending_applications"),
    ("Rejected", "rejected_applications"),
    ("Interview", "interview_applications"),
)

REPORT_NAMES = (
    "daily_application_summary",
    "candidate_success_rate",
    "top_10_candidates_by_experience",
    "applications_per_job_role",
    "education_levels_by_job_role",
)


def status_count(status: str, col: str = "status"):
    """Applications whose status equals ``status`` exactly (case and spaces matter)."""
    return F.count_if(F.col(col) == F.lit(status))


def daily_application_summary(applications_final_df: DataFrame) -> DataFrame:
    """Per application date: all applications and those per status, in date order (NULL first)."""
    return (
        applications_final_df.groupBy("application_date")
        .agg(
            F.count(F.lit(1)).alias("total_applications"),
            *[status_count(s).alias(name) for s, name in STATUS_COLUMNS],
        )
        .orderBy(F.col("application_date").asc_nulls_first())
    )


def candidate_application_counts(applications_final_df: DataFrame) -> DataFrame:
    return applications_final_df.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        status_count("Accepted").alias("accepted_applications"),
    )


def candidate_success_rate(applications_final_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per applicant (NULL id included): applications, acceptances, their ratio and the name.

    Applications are aggregated before the name lookup, so the join sees one
    row per applicant rather than one per application.
    """
    counts = candidate_application_counts(applications_final_df)
    names = candidates.select("candidate_id", "full_name")
    return counts.join(names, "candidate_id", "left").select(
        "candidate_id",
        "full_name",
        "total_applications",
        "accepted_applications",
        F.coalesce(
            F.try_divide(F.col("accepted_applications"), F.col("total_applications")),
            F.lit(0.0),
        ).alias("success_rate"),
    )


def total_experience(work_experience_final_df: DataFrame) -> DataFrame:
    """Summed job tenure per non-null candidate id, rounded to one decimal."""
    return (
        work_experience_final_df.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.round(F.sum("number_of_years"), 1).alias("total_experience_years"))
    )


def top_candidates_by_experience(work_experience_final_df: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the most summed tenure; ties go to the lower id, NULL totals last."""
    return (
        total_experience(work_experience_final_df)
        .orderBy(F.col("total_experience_years").desc_nulls_last(), F.col("candidate_id").asc())
        .limit(k)
    )


def applications_per_job_role(applications_final_df: DataFrame) -> DataFrame:
    """Applications per job role as stored, largest first, then by role (NULL first)."""
    return (
        applications_final_df.groupBy("job_role")
        .agg(F.count(F.lit(1)).alias("total_applications"))
        .orderBy(F.col("total_applications").desc(), F.col("job_role").asc_nulls_first())
    )


def education_levels_by_job_role(
    applications_final_df: DataFrame, education_df: DataFrame
) -> DataFrame:
    """Distinct applicants per (job role, education level); no degree counts as Other.

    Both sides are reduced to distinct pairs before the join, so an applicant
    who applied many times to a role meets each of their levels once, and the
    joined rows are already unique (role, candidate, level) triples.
    """
    applicants = applications_final_df.select("job_role", "candidate_id").distinct()
    levels = (
        education_df.where(F.col("candidate_id").isNotNull())
        .select(
            "candidate_id",
            cleaning.education_level(cleaning.fill_blank("degree")).alias("education_level"),
        )
        .distinct()
    )
    pairs = applicants.join(levels, "candidate_id", "left").withColumn(
        "education_level", F.coalesce(F.col("education_level"), F.lit(cleaning.OTHER_LEVEL))
    )
    return (
        pairs.groupBy("job_role", "education_level")
        .agg(F.count("candidate_id").alias("num_candidates"))
        .orderBy(F.col("job_role").asc_nulls_first(), F.col("education_level").asc())
    )
