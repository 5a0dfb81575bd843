"""Application-flow operators: funnels, roll-ups, rolling counts, repeats and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of, stored
from hirelens.functions import dates
from hirelens.operators import ordered
from hirelens.operators.curated import distinct_by_id
from hirelens.operators.reports import status_count


def application_age_days(applications: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Days from each application's date to the as-of date."""
    as_of = resolve_as_of(as_of)
    return distinct_by_id(applications.select("application_id", "application_date")).select(
        "application_id",
        "application_date",
        dates.age_days("application_date", as_of).alias("days_since_application"),
    )


def role_conversion_funnel(applications_final_df: DataFrame) -> DataFrame:
    """Per job role: totals, applicants, counts per status and the acceptance rate.

    Counts are first taken per (role, candidate) and then summed per role; the
    number of non-null candidates in the first result is the distinct
    applicant count, so no separate distinct aggregation is needed.
    """
    statuses = ("Accepted", "Interview", "Pending", "Rejected")
    per_applicant = applications_final_df.groupBy("job_role", "candidate_id").agg(
        F.count(F.lit(1)).alias("n"), *[status_count(s).alias(s) for s in statuses]
    )
    counted = per_applicant.groupBy("job_role").agg(
        F.sum("n").alias("total_applications"),
        F.count("candidate_id").alias("applicants"),
        *[F.sum(s).alias(s.lower()) for s in statuses],
    )
    return counted.select(
        "job_role",
        "total_applications",
        "applicants",
        "accepted",
        "interview",
        "pending",
        "rejected",
        (
            F.col("total_applications")
            - F.col("accepted")
            - F.col("interview")
            - F.col("pending")
            - F.col("rejected")
        ).alias("other_status"),
        (F.col("accepted") / F.col("total_applications")).alias("acceptance_rate"),
    )


ROLLUP_LEVELS = {0: "role_month_status", 1: "role_month", 3: "role", 7: "all"}


def role_month_status_rollup(applications_final_df: DataFrame) -> DataFrame:
    """Counts by (role, month, status) with subtotals per (role, month), per role and overall.

    ``grouping_id`` tells a subtotal apart from a NULL role, month or status.
    """
    apps = applications_final_df.withColumn("month", dates.month_start("application_date"))
    gid = F.col("_gid")
    level = None
    for g, name in ROLLUP_LEVELS.items():
        level = F.when(gid == g, F.lit(name)) if level is None else level.when(gid == g, F.lit(name))
    return (
        apps.rollup("job_role", "month", "status")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.grouping_id("job_role", "month", "status").alias("_gid"),
        )
        .select(level.alias("level"), "job_role", "month", "status", "applications")
    )


def rolling_7day_applications(applications: DataFrame) -> DataFrame:
    """Per role and day with applications: that day's count and the trailing 7-day count.

    Applications are first counted per (role, day), so the window sorts at most
    one row per role and calendar day however many applications a hot role gets.
    """
    daily = (
        distinct_by_id(applications.select("application_id", "job_role", "application_date"))
        .where(F.col("application_date").isNotNull())
        .groupBy("job_role", "application_date")
        .agg(F.count(F.lit(1)).alias("applications_on_day"))
    )
    day_no = F.unix_date("application_date")
    w = Window.partitionBy("job_role").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "job_role",
        "application_date",
        "applications_on_day",
        F.sum("applications_on_day").over(w).alias("applications_7d"),
    )


def repeat_applications(applications: DataFrame) -> DataFrame:
    """Candidates who applied to one role more than once."""
    return (
        distinct_by_id(applications, "application_id")
        .where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id", "job_role")
        .agg(
            F.count(F.lit(1)).alias("n_applications"),
            F.min("application_date").alias("first_date"),
            F.max("application_date").alias("last_date"),
            F.bool_or(F.coalesce(F.col("status") == "Accepted", F.lit(False))).alias("any_accepted"),
        )
        .where(F.col("n_applications") >= 2)
    )


def days_between_applications(applications: DataFrame) -> DataFrame:
    """Per applicant with two or more dated applications: mean and longest wait in days."""
    apps = distinct_by_id(
        applications.select("candidate_id", "application_id", "application_date")
    ).where(F.col("candidate_id").isNotNull() & F.col("application_date").isNotNull())
    gaps = ordered.previous_value(
        apps,
        ["candidate_id"],
        "application_date",
        "application_id",
        "application_date",
        "_prev",
    ).withColumn("gap", F.datediff("application_date", "_prev"))
    per = gaps.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.datediff(F.max("application_date"), F.min("application_date")).alias("_span"),
        F.max("gap").alias("max_gap_days"),
    )
    return per.where(F.col("n_applications") >= 2).select(
        "candidate_id",
        "n_applications",
        (F.col("_span") / (F.col("n_applications") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


def late_arriving_applications(applications: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Applications dated more than ``allowed_days`` before the newest date seen earlier.

    Arrival order is ascending application id.  Spark deals the ids into ranges of
    about equal size, as many as the session has shuffle partitions.  Each range has
    its own running maximum, and that of all earlier ranges comes from their maxima.
    """
    apps = distinct_by_id(applications.select("application_id", "application_date")).where(
        F.col("application_date").isNotNull()
    )
    # Stored, so that both uses below see the same ranges.
    ranged = stored(
        apps.repartitionByRange("application_id").withColumn("range", F.spark_partition_id()), "application-ranges"
    )
    inner = Window.partitionBy("range").orderBy("application_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so ordering them in one place is bounded by the number of partitions.
    earlier = (
        ranged.groupBy("range")
        .agg(F.max("application_date").alias("latest"))
        .select("range", F.max("latest").over(before).alias("earlier"))
    )
    seen = ranged.withColumn("inner", F.max("application_date").over(inner)).join(F.broadcast(earlier), "range")
    latest = F.greatest("inner", "earlier")
    return seen.select(
        "application_id",
        "application_date",
        latest.alias("max_seen_date"),
        F.datediff(latest, "application_date").alias("lateness_days"),
    ).where(F.col("lateness_days") > allowed_days)


def role_demand_trend(applications_final_df: DataFrame) -> DataFrame:
    """Per role and month: applications, those twelve months earlier, and the change between them.

    A month appears for a role when either count is above 0, so a role that
    nobody applies to any more shows its fall to 0; months after the last one in
    the data are left out.  NULL roles are one role.

    Every count is entered twice, for its own month and for a year later, and one
    aggregation of these monthly rows pairs them.
    """
    monthly = (
        applications_final_df.where(F.col("application_date").isNotNull())
        .groupBy("job_role", dates.month_start("application_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("long")
    entries = F.array(
        F.struct(F.col("month").alias("month"), F.col("n").alias("now"), none.alias("earlier")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("now"), F.col("n").alias("earlier")),
    )
    paired = (
        monthly.select("job_role", F.inline(entries))
        .groupBy("job_role", "month")
        .agg(F.sum("now").alias("applications"), F.sum("earlier").alias("prior_year_applications"))
    )
    last = monthly.agg(F.max("month").alias("last"))
    return paired.join(F.broadcast(last), F.col("month") <= F.col("last")).select(
        "job_role",
        "month",
        "applications",
        "prior_year_applications",
        (F.col("applications") - F.col("prior_year_applications")).alias("change"),
    )
