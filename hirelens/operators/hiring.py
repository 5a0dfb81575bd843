"""Hiring speed: status histories of applications, decisions, vacancies and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of
from hirelens.functions import cleaning, dates
from hirelens.operators.careers import month_index
from hirelens.operators.curated import distinct_by_id

ACCEPTED = "Accepted"
DECIDED = (ACCEPTED, "Rejected")


def dated_changes(status_changes: DataFrame) -> DataFrame:
    """Status changes that name an application and a day; a blank status is 'Unknown'."""
    return status_changes.where(F.col("application_id").isNotNull() & F.col("changed_at").isNotNull()).withColumn(
        "status", cleaning.fill_blank("status")
    )


def application_stage_periods(status_changes: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The status of each application from day to day: one row per period of equal status.

    Changes are ordered by day, then id.  The last period is open and counts its
    days up to the as-of date.
    """
    as_of = resolve_as_of(as_of)
    history = Window.partitionBy("application_id").orderBy("changed_at", "change_id")
    before = F.lag("status").over(history)
    # Copies meet where their application's history is put in order, so rows are shuffled once.
    changes = distinct_by_id(dated_changes(status_changes).repartition("application_id"), "change_id")
    starts = changes.withColumn("_opens", before.isNull() | (before != F.col("status"))).where("_opens")
    return starts.select(
        "application_id",
        F.row_number().over(history).alias("period_no"),
        "status",
        F.col("changed_at").alias("started_on"),
        F.lead("changed_at").over(history).alias("ended_on"),
    ).withColumn("days_in_status", F.datediff(F.coalesce("ended_on", dates.as_of_lit(as_of)), "started_on"))


def stage_conversion_rates(periods: DataFrame, applications: DataFrame) -> DataFrame:
    """Per role and status: which status follows, in what share of cases and after how many days."""
    roles = distinct_by_id(applications.select("application_id", "job_role"), joined=True)
    following = F.lead("status").over(Window.partitionBy("application_id").orderBy("period_no"))
    days = F.datediff("ended_on", "started_on").alias("days")
    steps = periods.select("application_id", "period_no", "status", days)
    moves = steps.withColumn("to_status", following).join(roles, "application_id")
    counted = moves.groupBy("job_role", F.col("status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.avg("days").alias("mean_days")
    )
    of_status = Window.partitionBy("job_role", "from_status")
    return counted.select(
        "job_role",
        "from_status",
        "to_status",
        "moves",
        (F.col("moves") / F.sum("moves").over(of_status)).alias("share"),
        "mean_days",
    )


def first_days(status_changes: DataFrame, *statuses: str) -> DataFrame:
    """(application_id, decided_on): the first day on which an application got one of the statuses."""
    changes = status_changes.where(
        F.col("status").isin(*statuses) & F.col("application_id").isNotNull() & F.col("changed_at").isNotNull()
    )
    return changes.groupBy("application_id").agg(F.min("changed_at").alias("decided_on"))


def time_to_decision_by_role(applications: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Per role: applications, how many were decided, and mean and median days until then."""
    dated = distinct_by_id(
        applications.select("application_id", "job_role", "application_date").where(F.col("application_date").isNotNull()),
        joined=True,
    )
    days = F.datediff("decided_on", "application_date")
    return (
        dated.join(first_days(status_changes, *DECIDED), "application_id", "left")
        .groupBy("job_role")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count("decided_on").alias("decided"),
            F.avg(days).alias("mean_days"),
            F.median(days).alias("median_days"),
        )
    )


def company_hiring_summary(applications: DataFrame, requisitions: DataFrame, links: DataFrame) -> DataFrame:
    """Per hiring company: requisitions, openings, applications, applicants, hires and acceptance rate."""
    own = requisitions.select("requisition_id", cleaning.fill_blank("company_name").alias("company_name"), "openings")
    companies = own.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("requisitions"), F.coalesce(F.sum("openings"), F.lit(0)).alias("openings")
    )
    answers = distinct_by_id(applications.select("application_id", "candidate_id", "status"), joined=True)
    applied = (
        links.join(own.drop("openings"), "requisition_id")
        .join(answers, "application_id")
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_distinct("candidate_id").alias("applicants"),
            F.count_if(F.col("status") == ACCEPTED).alias("hires"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("applications", "applicants", "hires")]
    return (
        companies.join(applied, "company_name", "left")
        .select("company_name", "requisitions", "openings", *counts)
        .withColumn(
            "acceptance_rate",
            F.when(F.col("applications") > 0, F.col("hires") / F.col("applications")).otherwise(0.0),
        )
    )


def requisition_time_to_fill(requisitions: DataFrame, links: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Per requisition: hires, the day its last opening was filled, and the days that took.

    Hires are counted per day first, so the running count orders days, not hires.
    """
    daily = (
        links.where(F.col("requisition_id").isNotNull())
        .join(first_days(status_changes, ACCEPTED), "application_id")
        .groupBy("requisition_id", "decided_on")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    so_far = F.sum("n").over(Window.partitionBy("requisition_id").orderBy("decided_on"))
    filled = (
        daily.withColumn("so_far", so_far)
        .join(requisitions.select("requisition_id", "openings"), "requisition_id")
        .groupBy("requisition_id")
        .agg(
            F.sum("n").alias("hires"),
            F.min(F.when((F.col("openings") >= 1) & (F.col("so_far") >= F.col("openings")), F.col("decided_on"))).alias(
                "filled_on"
            ),
        )
    )
    return requisitions.join(filled, "requisition_id", "left").select(
        *("requisition_id", "company_name", "job_role", "opened_on", "openings"),
        F.coalesce("hires", F.lit(0)).alias("hires"),
        "filled_on",
        F.datediff("filled_on", "opened_on").alias("days_to_fill"),
    )


def monthly_open_applications(
    periods: DataFrame,
    as_of: dt.date | str | None = None,
    from_month: dt.date | str | None = None,
    to_month: dt.date | str | None = None,
) -> DataFrame:
    """Applications that were pending or at interview on the first day of each month.

    A period adds one at its first month and takes it away after its last, and a
    running sum over the months counts, so the work doesn't grow with their length.
    """
    first = resolve_as_of(from_month or dt.date(2019, 1, 1)).replace(day=1)
    last = resolve_as_of(to_month or as_of).replace(day=1)
    start, stop = first.year * 12 + first.month - 1, last.year * 12 + last.month
    # The first month whose first day is on or after a date.
    next_month: Column = lambda day: month_index(F.date_sub(day, 1)) + 1
    opened = F.greatest(next_month(F.col("started_on")), F.lit(start))
    closed = F.coalesce(next_month(F.col("ended_on")), F.lit(stop))
    waiting = periods.where(F.col("status").isin("Pending", "Interview")).select(
        "status", opened.alias("opened"), F.least(closed, F.lit(stop)).alias("closed")
    )
    steps = F.array(
        F.struct(F.col("opened").alias("m"), F.lit(1).alias("step")),
        F.struct(F.col("closed").alias("m"), F.lit(-1).alias("step")),
    )
    changes = (
        waiting.where("opened < closed")
        .select("status", F.inline(steps))
        .groupBy("m")
        .agg(*[F.sum(F.when(F.col("status") == s, F.col("step"))).alias(s) for s in ("Pending", "Interview")])
    )
    months = periods.sparkSession.range(start, max(stop, start)).select(F.col("id").cast("int").alias("m"))
    # One row for each month asked for, so ordering them in one place is bounded.
    so_far = Window.orderBy("m")
    count = lambda s: F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s.lower())
    return months.join(changes, "m", "left").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        count("Pending"),
        count("Interview"),
    )


def application_status_mismatches(applications: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Applications whose stored status differs from the last one in their history, or that lack either."""
    stored = distinct_by_id(applications.select("application_id", "status")).select(
        "application_id", cleaning.fill_blank("status").alias("stored_status")
    )
    last = (
        dated_changes(distinct_by_id(status_changes, "change_id"))
        .groupBy("application_id")
        .agg(F.max(F.struct("changed_at", "change_id", "status")).alias("last"))
        .select("application_id", F.col("last.status").alias("history_status"), "last.changed_at")
    )
    reason = (
        F.when(F.col("history_status").isNull(), "no_history")
        .when(F.col("stored_status").isNull(), "no_application")
        .when(F.col("stored_status") != F.col("history_status"), "differs")
    )
    return (
        stored.join(last, "application_id", "full")
        .select("application_id", reason.alias("reason"), "stored_status", "history_status", "changed_at")
        .where(F.col("reason").isNotNull())
    )


def job_retention_curve(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per job title and year: jobs that lasted as long, those that ended then, and the share retained.

    Ongoing jobs count as far as they are known (the Kaplan-Meier estimate).  Jobs
    are reduced to counts per title and length before anything is ordered.
    """
    today = dates.as_of_lit(resolve_as_of(as_of))
    jobs = distinct_by_id(work_experience.select("experience_id", "job_title", "start_date", "end_date")).where(
        (F.col("start_date") <= today) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    ended = F.coalesce(F.col("end_date") < today, F.lit(False))
    days = F.datediff(F.when(ended, F.col("end_date")).otherwise(today), "start_date")
    years = F.floor(days / dates.DAYS_PER_YEAR).cast("int").alias("year")
    lengths = jobs.groupBy(cleaning.fill_blank("job_title").alias("job_title"), years).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(ended).alias("ended")
    )
    years = (
        lengths.groupBy("job_title")
        .agg(F.max("year").alias("last"))
        .select("job_title", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("year"))
    )
    by_year = Window.partitionBy("job_title").orderBy("year")
    from_here = by_year.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = years.join(lengths, ["job_title", "year"], "left").select(
        "job_title",
        "year",
        F.sum("jobs").over(from_here).alias("at_risk"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
    )
    stays = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(by_year)
    return counted.withColumn("retention", F.aggregate(stays, F.lit(1.0), lambda a, b: a * b))


def candidate_reapplication_outcomes(applications: DataFrame) -> DataFrame:
    """Per candidate and role with applications after a first rejection: attempts, acceptances and days to one."""
    apps = distinct_by_id(applications, "application_id").where(
        F.col("candidate_id").isNotNull() & F.col("application_date").isNotNull()
    )
    order = F.struct("application_date", "application_id")
    rejected = F.min(F.when(F.col("status") == "Rejected", order)).over(Window.partitionBy("candidate_id", "job_role"))
    accepted = F.col("status") == ACCEPTED
    return (
        apps.withColumn("_first", rejected)
        .where(order > F.col("_first"))
        .groupBy("candidate_id", "job_role")
        .agg(
            F.min("_first.application_date").alias("first_rejected_date"),
            F.count(F.lit(1)).alias("later_attempts"),
            F.count_if(accepted).alias("later_accepted"),
            F.min(F.when(accepted, F.col("application_date"))).alias("_accepted_on"),
        )
        .select(
            *("candidate_id", "job_role", "first_rejected_date", "later_attempts", "later_accepted"),
            (F.col("later_accepted") / F.col("later_attempts")).alias("later_success_rate"),
            F.datediff("_accepted_on", "first_rejected_date").alias("days_to_acceptance"),
        )
    )


def applicant_profile_at_application(
    applications: DataFrame, work_experience: DataFrame, education: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """What was known of each applicant on the day they applied; nothing dated later plays a part."""
    day = F.col("application_date")
    apps = distinct_by_id(applications.select("application_id", "candidate_id", "application_date")).where(
        F.col("candidate_id").isNotNull() & day.isNotNull()
    )
    jobs = distinct_by_id(work_experience.select("experience_id", "candidate_id", "start_date", "end_date"))
    end = F.col("end_date")
    careers = (
        apps.join(jobs, "candidate_id")
        .where(F.col("start_date") <= day)
        .groupBy("application_id")
        .agg(
            F.round(F.sum(dates.tenure_years("start_date", F.least(end, day))), 1).alias("years_experience"),
            F.max(end.isNull() | (end >= day)).alias("is_employed"),
        )
    )
    level = cleaning.education_level(cleaning.fill_blank("degree"))
    degrees = (
        apps.join(education.select("candidate_id", level.alias("level"), "completion_year"), "candidate_id")
        .where(F.col("completion_year") <= day)
        .groupBy("application_id")
        .agg(F.max_by("level", cleaning.level_rank(F.col("level"))).alias("highest_level"))
    )
    # An application counts as accepted once both it and its acceptance lie in the past.
    accepted = apps.join(first_days(status_changes, ACCEPTED), "application_id").select(
        F.lit(None).cast("long").alias("application_id"),
        "candidate_id",
        F.greatest(day, "decided_on").alias("application_date"),
    )
    earlier = Window.partitionBy("candidate_id").orderBy(F.unix_date(day)).rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("application_id").isNotNull()
    before = (
        apps.unionByName(accepted)
        .withColumns(
            {
                "prior_applications": F.count_if(own).over(earlier),
                "prior_accepted": F.count_if(~own).over(earlier),
            }
        )
        .where(own)
    )
    return (
        before.join(careers, "application_id", "left")
        .join(degrees, "application_id", "left")
        .select(
            *("application_id", "candidate_id", "application_date", "years_experience"),
            F.coalesce("is_employed", F.lit(False)).alias("is_employed"),
            *("highest_level", "prior_applications", "prior_accepted"),
        )
    )


def requisition_shortlist(
    candidates: DataFrame,
    jobs: DataFrame,
    applications: DataFrame,
    requisitions: DataFrame,
    links: DataFrame,
    as_of: dt.date | str | None = None,
    k: int = 10,
) -> DataFrame:
    """For each open requisition, the ``k`` candidates with most years in its role who have not applied to it.

    ``jobs`` are jobs with tenure.  Candidates are ranked once for each role.  A
    requisition then only looks at as many of the best as it needs: ``k``, and one
    more for each of its own applicants.
    """
    today = dates.as_of_lit(resolve_as_of(as_of))
    open_ones = requisitions.where(
        (F.col("closed_on").isNull() | (F.col("closed_on") > today)) & ~cleaning.is_blank(F.col("job_role"))
    ).select("requisition_id", "job_role")
    years = (
        jobs.where(F.col("number_of_years").isNotNull())
        .groupBy(F.col("job_title").alias("job_role"), "candidate_id")
        .agg(F.round(F.sum("number_of_years"), 1).alias("years_in_role"))
        .join(candidates.select("candidate_id"), "candidate_id")
    )
    applied = (
        links.join(applications.select("application_id", "candidate_id"), "application_id")
        .select("requisition_id", "candidate_id")
        .distinct()
    )
    own = applied.groupBy("requisition_id").agg(F.count(F.lit(1)).alias("n"))
    wanted = open_ones.join(own, "requisition_id", "left").withColumn("look_at", k + F.coalesce("n", F.lit(0))).drop("n")
    # How many have more years than this: one row for each role and tenth of a year.
    longer = Window.partitionBy("job_role").orderBy(F.desc("years_in_role")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        years.groupBy("job_role", "years_in_role")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(longer), F.lit(0)))
        .join(wanted.groupBy("job_role").agg(F.max("look_at").alias("most")), "job_role")
        .where(F.col("before") < F.col("most"))
        .select("job_role", "years_in_role")
    )
    best = Window.partitionBy("job_role").orderBy(F.desc("years_in_role"), "candidate_id")
    ranked = years.join(levels, ["job_role", "years_in_role"]).withColumn("place", F.row_number().over(best))
    order = Window.partitionBy("requisition_id").orderBy("place")
    return (
        wanted.join(ranked, "job_role")
        .where(F.col("place") <= F.col("look_at"))
        .join(applied, ["requisition_id", "candidate_id"], "left_anti")
        .select("requisition_id", F.row_number().over(order).alias("rank"), "candidate_id", "years_in_role")
        .where(F.col("rank") <= k)
    )
