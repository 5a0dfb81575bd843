"""Facts and lists for hiring dashboards: one row per application with its milestones and clean names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import cleaning
from hirelens.functions.text import normalized_text
from hirelens.operators.curated import gathered_by_id
from hirelens.operators.hiring import DECIDED, dated_changes

#: Each clean name among the facts, and the column that keeps its spelling as stored.
NAMES = {"role": "job_role", "company": "company_name", "channel": "channel_name"}
UNKNOWN = "unknown"

FACT_COLUMNS = (
    *("application_id", "candidate_id", "requisition_id", "role", "company", "channel", "status"),
    *("applied_on", "interviewed_on", "decided_on", "started_on", "left_on"),
)


def lost_applicants(applications: DataFrame, candidates: DataFrame) -> DataFrame:
    """(application_id, lost): applications whose candidate doesn't exist any more.

    Only ids are looked up, and only these few come back, so whole applications stay where they are.
    """
    asked = applications.where(F.col("candidate_id").isNotNull()).select("application_id", "candidate_id")
    known = candidates.select("candidate_id").hint("shuffle_hash")
    lost = asked.join(known, "candidate_id", "left_anti").select("application_id").distinct()
    return lost.withColumn("lost", F.lit(True))


def milestones(status_changes: DataFrame) -> DataFrame:
    """Per application: the first day at interview and the first of a decision."""
    first: Column = lambda *statuses: F.min(F.when(F.col("status").isin(*statuses), F.col("changed_at")))
    return (
        dated_changes(status_changes)
        .where(F.col("status").isin("Interview", *DECIDED))
        .groupBy("application_id")
        .agg(first("Interview").alias("interviewed_on"), first(*DECIDED).alias("decided_on"))
    )


def application_facts(
    candidates: DataFrame,
    applications: DataFrame,
    requisitions: DataFrame,
    links: DataFrame,
    status_changes: DataFrame,
    channels: DataFrame,
    hires: DataFrame,
) -> DataFrame:
    """One row per application: FACT_COLUMNS and the spellings of its names as stored.

    Candidates and requisitions that don't exist any more are NULL.  All tables meet on
    the application's id, and whole applications are shuffled once.
    """
    facts = applications.select("application_id", "candidate_id", "job_role", "status", "application_date")
    facts = gathered_by_id(facts)
    for part in (
        lost_applicants(applications, candidates),
        links.join(requisitions.select("requisition_id", "company_name"), "requisition_id"),
        milestones(status_changes),
        channels.select("application_id", F.col("channel").alias("channel_name")),
        hires.select("application_id", "started_on", "left_on"),
    ):
        facts = facts.join(part, "application_id", "left")
    clean = {name: normalized_text(F.col(stored)) for name, stored in NAMES.items()}
    return (
        facts.withColumns(clean)
        .withColumns({n: F.when(F.col(n) != "", F.col(n)).otherwise(UNKNOWN) for n in NAMES})
        .withColumns({"status": cleaning.fill_blank("status"), "applied_on": F.col("application_date")})
        .withColumn("candidate_id", F.when(F.col("lost").isNull(), F.col("candidate_id")))
        .select(*FACT_COLUMNS, *NAMES.values())
    )


def name_list(facts: DataFrame, name: str) -> DataFrame:
    """(name, label): each clean name among the facts once, with its most frequent spelling; ties go to the smallest."""
    spellings = facts.groupBy(name, F.col(NAMES[name]).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), "label"))["label"]
    return spellings.groupBy(name).agg(best.alias("label")).withColumn(
        "label", F.when(F.col(name) == UNKNOWN, "Unknown").otherwise(F.col("label"))
    )
