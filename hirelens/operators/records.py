"""Upkeep of candidate records: merging repeated registrations and enforcing a retention period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of
from hirelens.functions import cleaning, dates
from hirelens.operators.curated import gathered_by_id

CHILD_COUNTS = {"work_experience": "jobs", "education": "degrees", "applications": "applications"}


PERSON = ("email_key", "phone_key", "single")


def _with_person(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the columns of PERSON, which are equal for the records of one person."""
    keyed = candidates.withColumns({"email_key": cleaning.email_key("email"), "phone_key": cleaning.phone_key("phone")})
    # Without both keys a record is a person of its own.
    named = F.col("email_key").isNotNull() & F.col("phone_key").isNotNull()
    own = {key: F.when(named, F.col(key)) for key in PERSON[:2]} | {"single": F.when(~named, F.col("candidate_id"))}
    return keyed.select(*candidates.columns, *[column.alias(name) for name, column in own.items()])


def replaced_ids(candidates: DataFrame) -> DataFrame:
    """(candidate_id, survivor) of the records that are merged into one with a smaller id."""
    keyed = _with_person(candidates).where(F.col("single").isNull()).select("candidate_id", *PERSON[:2])
    people = keyed.groupBy(*PERSON[:2]).agg(F.min("candidate_id").alias("survivor"), F.count(F.lit(1)).alias("n"))
    shared = people.where("n > 1").drop("n")
    return keyed.join(shared, [*PERSON[:2]]).where("candidate_id > survivor").select("candidate_id", "survivor")


def merged_candidates(candidates: DataFrame) -> DataFrame:
    """One row per person, with ``merged_records``, the number of records it stands for.

    Each column takes the value of the smallest id that has one, else what the
    surviving record holds.
    """

    def merged(column: str):
        # The first record with a value comes before all without.
        blank = cleaning.is_blank(F.col(column)).alias("blank")
        return F.min(F.struct(blank, "candidate_id", F.col(column).alias("value")))["value"].alias(column)

    values = [merged(c) for c in candidates.columns if c != "candidate_id"]
    people = _with_person(candidates).groupBy(*PERSON)
    return people.agg(F.min("candidate_id").alias("candidate_id"), *values, F.count(F.lit(1)).alias("merged_records")).drop(
        *PERSON
    )


def with_survivors(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """Distinct rows whose candidate is replaced by the surviving one; all others stay.

    Candidates are looked up by ids alone, so whole rows are shuffled once, by their own id.
    """
    key = rows.columns[0]
    moved = rows.select(key, "candidate_id").join(replaced, "candidate_id").select(key, "survivor").distinct()
    return (
        gathered_by_id(rows)
        .join(moved, key, "left")
        .withColumn("candidate_id", F.coalesce("survivor", "candidate_id"))
        .select(rows.columns)
    )


def with_child_counts(people: DataFrame, children: Mapping[str, DataFrame], suffix: str = "") -> DataFrame:
    """``people`` with the number of distinct jobs, degrees and applications of each; 0 if none."""
    own = {name: children[name] for name in CHILD_COUNTS}
    distinct = {name: df.select(df.columns[0], "candidate_id").distinct() for name, df in own.items()}
    return with_row_counts(people, distinct, suffix)


def with_row_counts(people: DataFrame, children: Mapping[str, DataFrame], suffix: str = "") -> DataFrame:
    """As :func:`with_child_counts`, for tables without copies.  People and counts meet in one join."""
    owners = [children[name].select("candidate_id", F.lit(name).alias("of")) for name in CHILD_COUNTS]
    counts = reduce(DataFrame.unionAll, owners).where(F.col("candidate_id").isNotNull()).groupBy("candidate_id")
    names = {name: count + suffix for name, count in CHILD_COUNTS.items()}
    counted = counts.agg(*[F.count_if(F.col("of") == name).alias(count) for name, count in names.items()])
    return people.join(counted, "candidate_id", "left").fillna(0, [*names.values()])


def inactive_candidates(
    candidates: DataFrame, applications: DataFrame, as_of: dt.date | str | None = None, retention_months: int = 24
) -> DataFrame:
    """(candidate_id, last_application_date) of candidates whose last application is older than the retention period.

    Candidates without a dated application stay.
    """
    cutoff = F.add_months(dates.as_of_lit(resolve_as_of(as_of)), -retention_months)
    last = applications.groupBy("candidate_id").agg(F.max("application_date").alias("last_application_date"))
    return last.where(F.col("last_application_date") < cutoff).join(candidates.select("candidate_id"), "candidate_id")


def applications_of(people: DataFrame, applications: DataFrame) -> DataFrame:
    """(application_id, candidate_id) of the applications of ``people``, each once."""
    own = applications.join(people.select("candidate_id"), "candidate_id", "left_semi")
    return own.select("application_id", "candidate_id").distinct()


def without_candidates(tables: Mapping[str, DataFrame], gone: DataFrame, applications: DataFrame) -> dict[str, DataFrame]:
    """All tables without the rows of the candidates in ``gone``, and of ``applications``, which are theirs."""

    def kept(df: DataFrame) -> DataFrame:
        removed = gone.select("candidate_id") if "candidate_id" in df.columns else applications.select("application_id")
        return df.join(removed, removed.columns, "left_anti").select(df.columns)

    return {name: kept(df) for name, df in tables.items()}


def with_status_changes(people: DataFrame, applications: DataFrame, status_changes: DataFrame) -> DataFrame:
    """``people`` with ``status_changes_removed``, the number of distinct status changes of their applications.

    ``applications`` are theirs, each once.  Copies of a change are removed after the
    changes of all other applications.
    """
    own = applications.select("application_id", "candidate_id")
    changes = status_changes.select("change_id", "application_id").join(own, "application_id")
    counts = changes.select("change_id", "candidate_id").distinct().groupBy("candidate_id").agg(F.count(F.lit(1)).alias("_n"))
    return people.join(counts, "candidate_id", "left").withColumn(
        "status_changes_removed", F.coalesce("_n", F.lit(0))
    ).drop("_n")
