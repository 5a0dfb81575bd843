"""The history of the candidates' career profiles: every version with the days it was valid.

Each run adds a folder with the candidates whose profile changed, so a run writes
little and earlier ones stay as they are.  A folder counts once it is complete; a run
that was stopped is repeated and replaces what it left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of, stored, work_area
from hirelens.functions import dates
from hirelens.operators import curated
from hirelens.sources.sinks import write_table
from hirelens.sources.tables import read_table

TRACKED = ("current_role", "is_currently_employed", "job_changes")

RUN_DATES = tuple(dt.date(year, 1, 1) for year in range(2020, 2027))


def profiles_on(candidates: DataFrame, work_experience: DataFrame, day: dt.date) -> DataFrame:
    """The candidates' profiles as known on a day: jobs that had begun, and ends that had come."""
    today = dates.as_of_lit(day)
    jobs = work_experience.select("experience_id", "candidate_id", "job_title", "start_date", "end_date")
    known = jobs.where(F.col("start_date") <= today).withColumn(
        "end_date", F.when(F.col("end_date") <= today, F.col("end_date"))
    )
    found = curated.candidates_final(candidates, curated.jobs_with_tenure(known, day), day)
    return found.select("candidate_id", *TRACKED)


def finished_runs(spark: SparkSession, target: str) -> list[dt.date]:
    """The days of all complete runs, earliest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/run=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(dt.date.fromisoformat(f.getPath().getParent().getName().split("=")[1]) for f in found)


def _changes(spark: SparkSession, target: str, runs: list[dt.date]) -> DataFrame:
    """What these runs wrote: (candidate_id, profile, run); a profile that is gone is null."""
    base = target.rstrip("/")
    if not runs:
        empty = "candidate_id long, profile struct<current_role: string, is_currently_employed: int, job_changes: long>"
        return spark.createDataFrame([], f"{empty}, run date")
    paths = [f"{base}/run={run}" for run in runs]
    return spark.read.option("basePath", base).parquet(*paths).withColumn("run", F.col("run").cast("date"))


def _differences(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """(candidate_id, profile) where a profile differs from the latest one in ``changes``."""
    latest = changes.groupBy("candidate_id").agg(F.max_by("profile", "run").alias("old"))
    now = profiles.select("candidate_id", F.struct(*TRACKED).alias("profile"))
    both = now.join(latest, "candidate_id", "full").where(~F.col("profile").eqNullSafe(F.col("old")))
    return both.select("candidate_id", "profile")


def record_run(spark: SparkSession, profiles: DataFrame, target: str, day: dt.date | str) -> int:
    """Continue the history at ``target`` with the profiles of a day; returns the number of changed candidates.

    Days must not go back.  Repeating the latest run with the same profiles leaves the
    table as it is; with other profiles it replaces that run.
    """
    day = resolve_as_of(day)
    runs = finished_runs(spark, target)
    if runs and day < runs[-1]:
        raise ValueError(f"the history already holds a run of {runs[-1]}")
    if day in runs and _differences(profiles, _changes(spark, target, runs)).isEmpty():
        return 0
    changed = stored(_differences(profiles, _changes(spark, target, [r for r in runs if r < day])), "changed-profiles")
    write_table(changed, f"{target.rstrip('/')}/run={day}")
    return changed.count()


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Every version: (candidate_id, valid_from, valid_to, profile columns); valid_to is null while it holds."""
    following = F.lead("run").over(Window.partitionBy("candidate_id").orderBy("run"))
    versions = _changes(spark, target, finished_runs(spark, target)).withColumn("valid_to", following)
    return versions.where("profile IS NOT NULL").select(
        "candidate_id", F.col("run").alias("valid_from"), "valid_to", "profile.*"
    )


def as_known_on(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The profiles as the last run up to a day left them, one row per candidate."""
    today = dates.as_of_lit(resolve_as_of(day))
    valid = (F.col("valid_from") <= today) & (F.col("valid_to").isNull() | (F.col("valid_to") > today))
    return history.where(valid).select("candidate_id", *TRACKED)


def candidates_history(
    spark: SparkSession, data_dir: str, run_dates: Iterable[dt.date | str] = RUN_DATES, target: str | None = None
) -> DataFrame:
    """Run the history for each of the dates, in order, and return all versions."""
    target = target or work_area(spark, "history")
    candidates, jobs = (read_table(spark, data_dir, name) for name in ("candidates", "work_experience"))
    for day in sorted(map(resolve_as_of, run_dates)):
        record_run(spark, profiles_on(candidates, jobs, day), target, day)
    return read_history(spark, target)
