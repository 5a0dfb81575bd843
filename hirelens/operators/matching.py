"""Stable assignment of applicants to open requisitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of, stored
from hirelens.functions import dates
from hirelens.operators import curated

WAITING = ("Pending", "Interview")


def free_seats(
    applications: DataFrame, requisitions: DataFrame, links: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """(requisition_id, seats) of the requisitions open at the as-of date that still want people."""
    today = dates.as_of_lit(resolve_as_of(as_of))
    accepted = curated.distinct_by_id(applications.select("application_id", "status")).where("status = 'Accepted'")
    taken = links.join(accepted, "application_id").groupBy("requisition_id").agg(F.count(F.lit(1)).alias("taken"))
    return (
        requisitions.where(F.col("closed_on").isNull() | (F.col("closed_on") > today))
        .join(taken, "requisition_id", "left")
        .select("requisition_id", (F.coalesce("openings", F.lit(0)) - F.coalesce("taken", F.lit(0))).alias("seats"))
        .where("seats > 0")
    )


def openings_assignment(
    candidates: DataFrame,
    jobs: DataFrame,
    applications: DataFrame,
    requisitions: DataFrame,
    links: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Whom to hire for which open requisition: (candidate_id, requisition_id, application_id).

    Requisitions prefer the more experienced of those still waiting for a decision,
    candidates the requisition they applied to first.  ``jobs`` are jobs with tenure.
    """
    years = curated.career_profile(jobs, as_of).select("candidate_id", "total_years_experience")
    waiting = curated.distinct_by_id(
        applications.select("application_id", "candidate_id", "application_date", "status")
    ).where(F.col("status").isin(*WAITING))
    offers = (
        links.join(free_seats(applications, requisitions, links, as_of), "requisition_id")
        .join(waiting, "application_id")
        .groupBy("candidate_id", "requisition_id", "seats")
        .agg(F.min(F.struct("application_id", "application_date")).alias("first"))
        .join(candidates.select("candidate_id"), "candidate_id")
        .join(years, "candidate_id", "left")
        .select(
            *("candidate_id", "requisition_id", "seats"),
            F.col("first.application_id").alias("application_id"),
            # Unknown experience ranks last, and so does an unknown day.
            F.coalesce("total_years_experience", F.lit(float("-inf"))).alias("merit"),
            F.coalesce("first.application_date", F.lit("9999-12-31").cast("date")).alias("applied_on"),
        )
    )
    return stable_assignment(offers)


def stable_assignment(offers: DataFrame) -> DataFrame:
    """The stable assignment that all candidates like best, by rounds of offers and refusals.

    ``offers`` has one row for each candidate and requisition that would take each
    other, with the requisition's ``seats``, the candidate's ``merit`` (higher is better,
    then the smaller id) and what candidates choose by (``applied_on``, ``application_id``).

    In each round every candidate turns to their first choice left.  A requisition that
    could fill all seats from these refuses everyone below the last one it would take,
    also those who have not asked yet, since it will never do worse.  When nobody is
    refused any more, all have what they asked for.
    """
    offers = stored(offers, "offers")
    left = offers.count()
    while True:
        choice = F.struct("applied_on", "application_id")
        asked = offers.groupBy("candidate_id").agg(
            F.min_by(F.struct("requisition_id", "application_id", "seats", "merit"), choice).alias("own")
        )
        asked = asked.select("candidate_id", "own.*")
        kept = offers.join(_last_taken(asked), "requisition_id", "left").where(
            F.col("last_merit").isNull()
            | (F.col("merit") > F.col("last_merit"))
            | ((F.col("merit") == F.col("last_merit")) & (F.col("candidate_id") <= F.col("last_id")))
        )
        kept = stored(kept.select(offers.columns), "offers")
        n = kept.count()
        if n == left:
            return asked.select("candidate_id", "requisition_id", "application_id")
        offers, left = kept, n


def _last_taken(asked: DataFrame) -> DataFrame:
    """(requisition_id, last_merit, last_id): the last candidate to get a seat, where all seats can be filled.

    Candidates are counted by merit first, so only those level with the last one are put in order.
    """
    better = Window.partitionBy("requisition_id").orderBy(F.desc("merit")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        asked.groupBy("requisition_id", "seats", "merit")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(better), F.lit(0)))
        .where("before < seats AND before + n >= seats")
        .select("requisition_id", "merit", (F.col("seats") - F.col("before")).alias("wanted"))
    )
    level = Window.partitionBy("requisition_id").orderBy("candidate_id")
    return (
        asked.join(levels, ["requisition_id", "merit"])
        .withColumn("place", F.row_number().over(level))
        .where("place = wanted")
        .select("requisition_id", F.col("merit").alias("last_merit"), F.col("candidate_id").alias("last_id"))
    )
