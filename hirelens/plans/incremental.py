"""Incremental maintenance of curated tables: append, upsert and partition overwrite.

Plain Parquet has no transactions, so each job writes whole folders it can
replace idempotently and records progress in a small marker written only
after the data is complete.  A rerun after a crash rewrites the same folder
and then sets the marker, so it never duplicates or skips rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.config import resolve_as_of, stored
from hirelens.functions import dates
from hirelens.operators import curated
from hirelens.sources.sinks import write_table

# Incremental append -----------------------------------------------------------------


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def committed_runs(spark: SparkSession, target: str) -> list[int]:
    """Run numbers whose progress marker exists."""
    marker_dir = f"{target.rstrip('/')}/_progress"
    if not _fs_exists(spark, marker_dir):
        return []
    runs = spark.read.parquet(marker_dir).select("run").distinct()
    return sorted(r["run"] for r in runs.collect())


def read_appended(spark: SparkSession, target: str) -> DataFrame | None:
    """The appended table: rows of committed runs only."""
    runs = committed_runs(spark, target)
    if not runs:
        return None
    data = spark.read.parquet(f"{target.rstrip('/')}/data")
    return data.where(F.col("run").isin(runs)).drop("run")


def append_new_applications(
    spark: SparkSession,
    raw_applications: DataFrame,
    target: str,
    as_of: dt.date | str | None = None,
) -> int:
    """Append the applications whose ids are not yet in ``target``; return the run number.

    The run number is one past the last committed run.  Data goes to
    ``data/run=<n>`` (replaced if an earlier attempt of this run left files),
    then the marker ``_progress/run=<n>`` commits it.
    """
    as_of = resolve_as_of(as_of)
    base = target.rstrip("/")
    runs = committed_runs(spark, base)
    run = (max(runs) + 1) if runs else 1
    new = curated.applications_final(curated.gathered_by_id(raw_applications), as_of, distinct=False)
    existing = read_appended(spark, base)
    if existing is not None:
        new = new.join(existing.select("application_id"), "application_id", "left_anti")
    write_table(new, f"{base}/data/run={run}")
    committed_at = dt.datetime.now(dt.timezone.utc).isoformat()
    marker = spark.createDataFrame([(run, committed_at)], "run int, committed_at string")
    marker.write.mode("overwrite").parquet(f"{base}/_progress/run={run}")
    return run


# Upsert of candidates_final ------------------------------------------------------

PROFILE_COLUMNS = [f.name for f in schemas.CANDIDATES_FINAL.fields]


def _with_null_flags(columns: list[str]) -> list[Column]:
    """Hashes skip NULLs, so each column goes with a flag: a value that moves to a neighbour then shows."""
    return [x for c in columns for x in (F.col(c), F.col(c).isNull())]


def candidate_fingerprints(candidates: DataFrame, work_experience: DataFrame, as_of: dt.date) -> DataFrame:
    """Per candidate, a hash of all that their profile depends on.

    That is their row, their jobs, and of the as-of date only what matters to
    them: the date itself while a job is ongoing, else whether the last job has
    ended by then.  Job rows are hashed one by one and summed, so their order
    doesn't matter and one aggregation with map-side combining does it.
    """
    today = dates.as_of_lit(as_of)
    jobs = curated.distinct_by_id(work_experience, "experience_id").where(F.col("candidate_id").isNotNull())
    of_jobs = jobs.groupBy("candidate_id").agg(
        F.sum(F.xxhash64(*_with_null_flags(work_experience.columns)).cast("decimal(38,0)")).alias("jobs"),
        F.max(F.when(F.col("end_date").isNull(), today)).alias("ongoing"),
        (F.max("end_date") >= today).alias("employed"),
    )
    of_candidate = candidates.select("candidate_id", F.xxhash64(*_with_null_flags(candidates.columns)).alias("row"))
    return of_candidate.join(of_jobs, "candidate_id", "left").select(
        "candidate_id", F.xxhash64(*_with_null_flags(["row", "jobs", "ongoing", "employed"])).alias("fingerprint")
    )


def _commit_version(spark: SparkSession, rows: DataFrame, target: str, complete: bool) -> None:
    """Add ``rows`` as the next version; it counts once its marker is written."""
    base = target.rstrip("/")
    version = max([v for v, _ in _versions(spark, target)], default=0) + 1
    write_table(rows, f"{base}/versions/version={version}")
    marker = spark.createDataFrame([(version, complete)], "version int, complete boolean")
    marker.write.mode("append").parquet(f"{base}/_committed")


def _versions(spark: SparkSession, target: str) -> list[tuple[int, bool]]:
    """(version, whether it holds all candidates) of the committed versions: one small row for each run."""
    path = f"{target.rstrip('/')}/_committed"
    return sorted(map(tuple, spark.read.parquet(path).collect())) if _fs_exists(spark, path) else []


def _current(spark: SparkSession, target: str) -> DataFrame:
    """Each candidate's latest row since the last complete version, removed candidates left out."""
    versions = _versions(spark, target)
    first = max(v for v, complete in versions if complete)
    rows = spark.read.parquet(f"{target.rstrip('/')}/versions").where(
        F.col("version").isin([v for v, _ in versions if v >= first])
    )
    latest = rows.groupBy("candidate_id").agg(F.max_by(F.struct(*rows.columns), "version").alias("r"))
    return latest.select("r.*").where("NOT removed").drop("removed", "version")


def _profiles(candidates: DataFrame, work_experience: DataFrame, prints: DataFrame, as_of: dt.date) -> DataFrame:
    made = curated.candidates_final(candidates, curated.jobs_with_tenure(work_experience, as_of), as_of)
    return made.join(prints, "candidate_id").select(*PROFILE_COLUMNS, "fingerprint", F.lit(False).alias("removed"))


def write_candidates_final_table(
    spark: SparkSession,
    candidates: DataFrame,
    work_experience: DataFrame,
    target: str,
    as_of: dt.date | str | None = None,
) -> None:
    """Write all of candidates_final as a complete version of the table at ``target``."""
    as_of = resolve_as_of(as_of)
    prints = candidate_fingerprints(candidates, work_experience, as_of)
    _commit_version(spark, _profiles(candidates, work_experience, prints, as_of), target, complete=True)


def upsert_candidates_final(
    spark: SparkSession,
    candidates: DataFrame,
    work_experience: DataFrame,
    target: str,
    as_of: dt.date | str | None = None,
) -> int:
    """Merge the current inputs into the target; return the number of candidates that changed.

    Only the profiles of candidates whose fingerprint is new are computed, from
    their own rows, and only these are written: as a further version, beside a mark
    for each candidate that is gone.  :func:`compact_candidates_final` folds the
    versions into one from time to time.
    """
    as_of = resolve_as_of(as_of)
    prints = candidate_fingerprints(candidates, work_experience, as_of)
    known = _current(spark, target).select("candidate_id", F.col("fingerprint").alias("known"))
    changes = stored(
        prints.join(known, "candidate_id", "full").where(~F.col("fingerprint").eqNullSafe(F.col("known"))),
        "changed-candidates",
    )
    n = changes.count()
    if not n:
        return 0
    new = changes.where(F.col("fingerprint").isNotNull()).select("candidate_id", "fingerprint")
    own = [df.join(new.select("candidate_id"), "candidate_id", "left_semi") for df in (candidates, work_experience)]
    own = [df.select(columns) for df, columns in zip(own, (candidates.columns, work_experience.columns))]
    gone = changes.where(F.col("fingerprint").isNull()).select("candidate_id", F.lit(True).alias("removed"))
    rows = _profiles(*own, new, as_of).unionByName(gone, allowMissingColumns=True)
    _commit_version(spark, rows, target, complete=False)
    return n


def compact_candidates_final(spark: SparkSession, target: str) -> None:
    """Write the current rows as one complete version, so that readers can skip all earlier ones."""
    _commit_version(spark, _current(spark, target).withColumn("removed", F.lit(False)), target, complete=True)


def read_candidates_final_table(spark: SparkSession, target: str) -> DataFrame:
    """The table as of its last committed version."""
    return _current(spark, target).select(*PROFILE_COLUMNS)


# Month-partitioned applications --------------------------------------------------


def write_applications_by_month(
    spark: SparkSession,
    applications_final_df: DataFrame,
    target: str,
) -> None:
    """Write applications_final partitioned by month; replace only the months present.

    Undated rows form their own partition.  Dynamic partition overwrite
    leaves every month absent from the input as it was.
    """
    df = applications_final_df.withColumn("month", dates.month_start("application_date"))
    # Rebalancing gathers each month in few files, and splits a month that is too large for one task.
    df.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(target)


def stored_month_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows per stored month partition (NULL for undated)."""
    return (
        spark.read.parquet(target)
        .groupBy(F.col("month").cast("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
