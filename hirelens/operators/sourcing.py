"""Where hires come from: hiring channels, institutions, and how long people stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of
from hirelens.functions import cleaning, dates
from hirelens.operators.curated import distinct_by_id

YEAR_DAYS = 365

#: Room for rounding where shares that stayed are multiplied.
ROUNDING = 1e-9


def channel_name(column: str = "channel") -> Column:
    """A channel's name without differences of case and surrounding white space; 'unknown' if there is none."""
    return cleaning.fill_blank(F.lower(cleaning.strip_space(F.col(column))), "unknown")


def hiring_channel_performance(
    applications: DataFrame,
    channels: DataFrame,
    hires: DataFrame,
    costs: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Per channel: applications, acceptances, hires, how many stayed a year, and what a hire cost.

    Costs and applications are summed on their own and meet as one row per channel.
    """
    today = dates.as_of_lit(resolve_as_of(as_of))
    accepted = F.col("status") == "Accepted"
    # Only who started a year ago or earlier can have stayed for one.
    a_year = F.col("application_hired") & (F.datediff(today, "started_on") >= YEAR_DAYS)
    stayed = a_year & (F.col("left_on").isNull() | (F.datediff("left_on", "started_on") >= YEAR_DAYS))
    applied = (
        distinct_by_id(applications.select("application_id", "status"))
        .join(channels, "application_id", "left")
        .join(hires.withColumn("application_hired", F.lit(True)), "application_id", "left")
        .groupBy(channel_name().alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(accepted).alias("accepted"),
            F.count("application_hired").alias("hires"),
            F.count_if(a_year).alias("could_stay"),
            F.count_if(stayed).alias("stayed"),
        )
    )
    paid = costs.groupBy(channel_name().alias("channel")).agg(F.sum("amount_cents").alias("cost_cents"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("applications", "accepted", "hires", "cost_cents")}
    rate = F.when(F.col("applications") > 0, F.col("accepted") / F.col("applications")).otherwise(0.0)
    return (
        applied.join(paid, "channel", "full")
        .withColumns(counts)
        .select(
            *("channel", "applications", "accepted"),
            rate.alias("acceptance_rate"),
            "hires",
            F.try_divide("stayed", "could_stay").alias("one_year_retention"),
            "cost_cents",
            F.try_divide("cost_cents", "hires").alias("cost_per_hire_cents"),
        )
    )


def source_of_hire_quality(
    applications: DataFrame, education: DataFrame, hires: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per institution and degree level: hires, how many have left, and the median days they stayed.

    People still employed count as far as they are known (the Kaplan-Meier estimate).
    Stays are reduced to counts per length before anything is ordered.
    """
    today = dates.as_of_lit(resolve_as_of(as_of))
    owners = distinct_by_id(applications.select("application_id", "candidate_id")).where("candidate_id IS NOT NULL")
    began = hires.where(
        (F.col("started_on") <= today) & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("started_on")))
    ).join(owners, "application_id")
    degrees = education.select(
        "candidate_id",
        cleaning.fill_blank("institution").alias("institution"),
        cleaning.education_level(cleaning.fill_blank("degree")).alias("education_level"),
        "completion_year",
    ).where("candidate_id IS NOT NULL AND completion_year IS NOT NULL")
    # The earliest of equal degrees decides, so that each counts once for a hire.
    degrees = degrees.groupBy("candidate_id", "institution", "education_level").agg(
        F.min("completion_year").alias("completed_on")
    )
    group = ("institution", "education_level")
    left = F.coalesce(F.col("left_on") < today, F.lit(False))
    stays = (
        began.join(degrees, "candidate_id")
        .where("completed_on <= started_on")
        .groupBy(*group, F.datediff(F.when(left, F.col("left_on")).otherwise(today), "started_on").alias("days"))
        .agg(F.count(F.lit(1)).alias("hires"), F.count_if(left).alias("left_count"))
    )
    by_length = Window.partitionBy(*group).orderBy("days")
    at_least = F.sum("hires").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leaving = F.col("left_count") / F.col("at_least")
    # A product over all shorter stays, as a sum of logarithms; after the last one has left it is 0.
    log = F.when(leaving < 1, F.log1p(-leaving)).otherwise(F.lit(float("-inf")))
    staying = stays.withColumn("at_least", at_least).withColumn("staying", F.exp(F.sum(log).over(by_length)))
    half_left = (F.col("left_count") > 0) & (F.col("staying") <= 0.5 + ROUNDING)
    return staying.groupBy(*group).agg(
        F.sum("hires").alias("hires"),
        F.sum("left_count").alias("left_count"),
        F.min(F.when(half_left, F.col("days"))).alias("median_days"),
    )
