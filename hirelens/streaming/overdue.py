"""Applications left undecided too long, kept current while applications and status changes stream in.

The clock is the latest day of any status change that has arrived, so replaying old
files gives the same alerts as following them live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens import schemas
from hirelens.streaming.applications import read_application_stream, read_logged_rows, start_change_log

FINAL_STATUSES = ("Accepted", "Rejected", "Withdrawn")


def overdue_stream(
    spark: SparkSession,
    applications_dir: str,
    changes_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Log the day of each application and each decision, and keep the clock.

    Rows may come late, repeated and in any order, also a change before its
    application.  So they are logged as they come, without looking anything up, and
    :func:`read_overdue` brings them together, at any time, also while the stream runs.
    Only the clock is kept in the checkpoint.
    """
    changes = (
        spark.readStream.schema(schemas.STATUS_CHANGES)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(changes_dir)
    )
    applied = read_application_stream(spark, applications_dir, max_files_per_trigger).select(
        "application_id", F.struct("application_date", "job_role").alias("applied")
    )
    decided = changes.where(F.col("status").isin(*FINAL_STATUSES)).select(
        "application_id", F.col("changed_at").alias("decided_on")
    )
    known = (
        applied.where("application_id IS NOT NULL AND applied.application_date IS NOT NULL")
        .unionByName(decided.where("application_id IS NOT NULL AND decided_on IS NOT NULL"), allowMissingColumns=True)
        .unionByName(changes.groupBy().agg(F.max("changed_at").alias("day")), allowMissingColumns=True)
    )
    return start_change_log(known, output_dir, checkpoint, available_now=available_now)


def read_overdue(spark: SparkSession, output_dir: str, max_days: int = 30) -> DataFrame:
    """The applications undecided ``max_days`` after their date, as of the last finished batch.

    Each is listed once.  A decision in time that arrives late takes it off the list, and
    a later decision is added to it.
    """
    logged = read_logged_rows(spark, output_dir)
    clock = logged.agg(F.max("day")).first()[0]
    known = (
        logged.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(F.max("applied").alias("applied"), F.min("decided_on").alias("decided_on"))
    )
    due = F.date_add("applied.application_date", max_days)
    late = (due < F.lit(clock).cast("date")) & (F.col("decided_on").isNull() | (F.col("decided_on") > due))
    return known.where(late).select(
        "application_id", "applied.job_role", due.alias("due_on"), "decided_on"
    )
