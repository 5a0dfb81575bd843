"""Operators that combine applications with candidate profiles and education."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import cleaning
from hirelens.operators.reports import status_count

EXPERIENCE_BANDS = ((2.0, "0-2"), (5.0, "2-5"), (10.0, "5-10"))
TOP_BAND = "10+"
NO_BAND = "none"


def role_applicants(applications_final_df: DataFrame, candidates_final_df: DataFrame) -> DataFrame:
    """Distinct (job_role, candidate) pairs of applicants that have a curated profile."""
    pairs = (
        applications_final_df.where(F.col("candidate_id").isNotNull())
        .select("job_role", "candidate_id")
        .distinct()
    )
    profile = candidates_final_df.select(
        "candidate_id", "total_years_experience", "is_currently_employed"
    )
    return pairs.join(profile, "candidate_id", "inner")


def applicant_profile_by_role(
    applications_final_df: DataFrame, candidates_final_df: DataFrame
) -> DataFrame:
    """Per role: number of applicants, their mean experience and the share employed."""
    return (
        role_applicants(applications_final_df, candidates_final_df)
        .groupBy("job_role")
        .agg(
            F.count(F.lit(1)).alias("applicants"),
            F.avg("total_years_experience").alias("avg_years_experience"),
            F.sum("is_currently_employed").alias("_employed"),
        )
        .select(
            "job_role",
            "applicants",
            "avg_years_experience",
            (F.col("_employed") / F.col("applicants")).alias("share_employed"),
        )
    )


def experience_band(total_years) -> F.Column:
    expr = F.when(total_years.isNull(), F.lit(NO_BAND))
    for upper, name in EXPERIENCE_BANDS:
        expr = expr.when(total_years < upper, F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND))


def experience_band_success_rate(
    applications_final_df: DataFrame, candidates_final_df: DataFrame
) -> DataFrame:
    """Acceptance rate of applications by the applicant's band of total experience.

    Applications are first counted per candidate, so the join with the
    profiles sees one row per applicant.
    """
    per_candidate = (
        applications_final_df.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("n"), status_count("Accepted").alias("acc"))
    )
    joined = per_candidate.join(
        candidates_final_df.select("candidate_id", "total_years_experience"), "candidate_id"
    )
    return (
        joined.groupBy(experience_band(F.col("total_years_experience")).alias("band"))
        .agg(F.sum("n").alias("applications"), F.sum("acc").alias("accepted"))
        .select(
            "band",
            "applications",
            "accepted",
            (F.col("accepted") / F.col("applications")).alias("success_rate"),
        )
    )


def top_applicants_per_role(
    applications_final_df: DataFrame, candidates_final_df: DataFrame, k: int = 5
) -> DataFrame:
    """Per role, the k most experienced distinct applicants (ties to the lower id).

    Applicants are taken as stored role values, NULL being one role.
    ``row_number() <= k`` lets Spark keep only k rows per role on each map
    task before the shuffle, so a hot role never moves all its applicants.
    """
    pairs = applications_final_df.select("job_role", "candidate_id").distinct()
    profile = candidates_final_df.where(F.col("total_years_experience").isNotNull()).select(
        "candidate_id", "total_years_experience"
    )
    ranked = pairs.join(profile, "candidate_id", "inner").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("job_role").orderBy(
                F.col("total_years_experience").desc(), F.col("candidate_id").asc()
            )
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "job_role", "rank", "candidate_id", "total_years_experience"
    )


def institution_success_rate(applications_final_df: DataFrame, education: DataFrame) -> DataFrame:
    """Per institution: graduates who applied, their applications and the acceptance share.

    A candidate's applications are summarised once per candidate before the
    join, so every (institution, graduate) pair carries two counts instead of
    one row per application.
    """
    grads = (
        education.where(F.col("candidate_id").isNotNull())
        .select(cleaning.fill_blank("institution").alias("institution"), "candidate_id")
        .distinct()
    )
    per_candidate = applications_final_df.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n"), status_count("Accepted").alias("acc")
    )
    joined = grads.join(per_candidate, "candidate_id", "inner")
    return joined.groupBy("institution").agg(
        F.count(F.lit(1)).alias("graduates_applying"),
        F.sum("n").alias("applications"),
        F.sum("acc").alias("accepted"),
    ).select(
        "institution",
        "graduates_applying",
        "applications",
        "accepted",
        (F.col("accepted") / F.col("applications")).alias("success_rate"),
    )


def candidate_profile_wide(
    candidates_final_df: DataFrame, education: DataFrame, applications_final_df: DataFrame
) -> DataFrame:
    """One row per candidate: curated profile, education summary and application record."""
    edu = (
        education.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count(F.lit(1)).alias("degree_count"),
            F.max(
                cleaning.level_rank(
                    cleaning.education_level(cleaning.fill_blank("degree"))
                )
            ).alias("_lvl"),
        )
    )
    apps = applications_final_df.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        status_count("Accepted").alias("accepted_applications"),
        F.max("application_date").alias("last_application_date"),
    )
    out = (
        candidates_final_df.select(
            "candidate_id",
            "full_name",
            "email",
            "phone",
            "total_years_experience",
            "current_role",
            "is_currently_employed",
            "job_changes",
        )
        .join(edu, "candidate_id", "left")
        .join(apps, "candidate_id", "left")
    )
    return out.select(
        "candidate_id",
        "full_name",
        "email",
        "phone",
        "total_years_experience",
        "current_role",
        "is_currently_employed",
        "job_changes",
        F.coalesce(F.col("degree_count"), F.lit(0)).alias("degree_count"),
        cleaning.rank_level(F.col("_lvl")).alias("highest_level"),
        F.coalesce(F.col("total_applications"), F.lit(0)).alias("total_applications"),
        F.coalesce(F.col("accepted_applications"), F.lit(0)).alias("accepted_applications"),
        "last_application_date",
    )


def country_key(col) -> F.Column:
    """Country compared without case or surrounding white space; blank becomes 'Unknown'."""
    k = F.upper(cleaning.strip_space(col))
    return F.when(k.isNull() | (k == ""), F.lit(cleaning.PLACEHOLDER)).otherwise(k)


def applications_by_candidate_country(
    applications_final_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Per candidate country: applicants, applications, acceptances and the acceptance rate.

    Applications are summarised per candidate before the join, and a few
    countries holding most candidates are combined map-side in the final
    aggregation.  Applications without a known candidate are left out.
    """
    per_candidate = (
        applications_final_df.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("n"), status_count("Accepted").alias("acc"))
    )
    located = candidates.select("candidate_id", country_key(F.col("country")).alias("country"))
    return (
        per_candidate.join(located, "candidate_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("applicants"),
            F.sum("n").alias("applications"),
            F.sum("acc").alias("accepted"),
        )
        .select(
            "country",
            "applicants",
            "applications",
            "accepted",
            (F.col("accepted") / F.col("applications")).alias("acceptance_rate"),
        )
    )
