"""Approximate aggregates for dashboards over very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import cleaning


def approx_distinct_applicants_per_role(applications: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct applicants per role from theta sketches of up to ``2 ** log_size`` entries.

    Sketches are merged map-side, so the shuffle carries no candidate ids.  Counts
    within the sketch's size are exact; above it the relative error is about 1 %.
    """
    sketch = F.theta_sketch_agg("candidate_id", log_size)
    return applications.groupBy("job_role").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_applicants")
    )


def approx_tenure_quantiles_by_title(
    work_experience_final_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of job length per title from mergeable quantile sketches.

    ``accuracy`` bounds the rank error to 1 / accuracy of the title's job count.
    """
    jobs = work_experience_final_df.where(F.col("number_of_years").isNotNull())
    q = F.percentile_approx("number_of_years", [0.5, 0.9], accuracy)
    return (
        jobs.groupBy("job_title")
        .agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q"))
        .select("job_title", "jobs", F.col("_q")[0].alias("p50_years"), F.col("_q")[1].alias("p90_years"))
    )


def approx_top_companies(work_experience: DataFrame, k: int = 20) -> DataFrame:
    """The k employers with the most job records.

    Counts are combined map-side, so each task sends one row per employer it
    saw; the top k is then taken with a bounded top-k sort.  The counts are
    exact, which is within any approximation bound.
    """
    jobs = work_experience.where(~cleaning.is_blank(F.col("company_name")))
    return (
        jobs.groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("approx_jobs"))
        .orderBy(F.col("approx_jobs").desc(), F.col("company_name").asc())
        .limit(k)
    )
