"""Structured Streaming jobs over a folder of arriving application files.

Every job reads the folder as a file stream with the declared schema and
removes repeated application ids with streaming deduplication, whose state
lives in the checkpoint, so a copy arriving later, even after a restart, is
never counted twice.

Sinks:

* Row streams (curated applications, de-duplicated applications) go to a
  Parquet file sink in append mode.  Its commit log makes each micro-batch
  visible exactly once, so a restart neither loses nor repeats rows.
* Running aggregates are emitted in update mode through ``foreachBatch`` as a
  change log: each micro-batch's changed rows are written to
  ``changes/batch_id=<n>``, replacing that folder if the batch is replayed
  after a failure.  The current table is the latest change per key.

State is kept by RocksDB on the executors' disks, so that it may outgrow their
memory, unless ``spark.sql.streaming.stateStore.providerClass`` names another store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens import schemas
from hirelens.config import resolve_as_of, stored
from hirelens.functions import cleaning, dates
from hirelens.operators.reports import STATUS_COLUMNS, status_count


def read_application_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The application files below ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.APPLICATIONS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_applications(stream: DataFrame) -> DataFrame:
    """The first arrival of each application id; later copies are dropped."""
    return stream.dropDuplicates(["application_id"])


def curate(stream: DataFrame, as_of: dt.date) -> DataFrame:
    """Blank statuses filled and the age in days at the as-of date, as in applications_final."""
    return stream.withColumns(
        {
            "status": cleaning.fill_blank("status"),
            "days_since_application": dates.age_days("application_date", as_of),
        }
    )


STATE_STORE = "spark.sql.streaming.stateStore."
DISK_STATE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
}


def _started(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start the query with its state on disk; a running query keeps the settings it started with."""
    own = {} if spark.conf.get(STATE_STORE + "providerClass", None) else DISK_STATE
    before = {STATE_STORE + name: spark.conf.get(STATE_STORE + name, None) for name in own}
    for name, value in own.items():
        spark.conf.set(STATE_STORE + name, value)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_row_sink(
    rows: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _started(rows.sparkSession, writer, available_now)


def curated_applications_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Curate applications as files arrive; each application id is written once."""
    stream = read_application_stream(spark, source_dir, max_files_per_trigger)
    rows = curate(distinct_applications(stream), resolve_as_of(as_of))
    return start_row_sink(rows, output_dir, checkpoint, available_now)


def deduplicated_applications_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each application id through once, with its raw columns."""
    stream = read_application_stream(spark, source_dir, max_files_per_trigger)
    return start_row_sink(distinct_applications(stream), output_dir, checkpoint, available_now)


def read_row_sink(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by a Parquet file sink (uncommitted files are ignored)."""
    return spark.read.parquet(output_dir)


# Running aggregates ------------------------------------------------------------------


def _change_log_writer(output_dir: str, enrich=None):
    base = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch) if enrich is not None else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{base}/changes/batch_id={batch_id}"
        )

    return write_batch


def start_change_log(
    aggregated: DataFrame,
    output_dir: str,
    checkpoint: str,
    enrich=None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_change_log_writer(output_dir, enrich))
        .option("checkpointLocation", checkpoint)
    )
    return _started(aggregated.sparkSession, writer, available_now)


def _snapshots(spark: SparkSession, output_dir: str) -> list[int]:
    """The last batch that each finished snapshot holds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}/snapshots/upto=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def read_logged_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows that the micro-batches have written, each with its ``batch_id``."""
    base = output_dir.rstrip("/")
    return spark.read.option("basePath", f"{base}/changes").parquet(f"{base}/changes/batch_id=*")


def _latest_rows(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """For each key, its row from the latest micro-batch that changed it, with that ``batch_id``."""
    base = output_dir.rstrip("/")
    rows = read_logged_rows(spark, output_dir)
    for upto in _snapshots(spark, output_dir)[-1:]:
        rows = rows.where(F.col("batch_id") > upto).unionByName(spark.read.parquet(f"{base}/snapshots/upto={upto}"))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def compact_change_log(spark: SparkSession, output_dir: str, keys: list[str]) -> None:
    """Write the current rows as a snapshot, so that readers skip the changes before it.

    Nothing is deleted; changes up to the snapshot may be archived by whoever owns
    the folder.
    """
    current = stored(_latest_rows(spark, output_dir, keys), "change-log")
    upto = current.agg(F.max("batch_id")).first()[0]
    if upto is not None and upto not in _snapshots(spark, output_dir):
        current.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/snapshots/upto={upto}")


def read_change_log(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest micro-batch that changed it."""
    return _latest_rows(spark, output_dir, keys).drop("batch_id")


def daily_summary_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day application counts current; late applications update their own day."""
    stream = distinct_applications(read_application_stream(spark, source_dir, max_files_per_trigger))
    agg = stream.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("total_applications"),
        *[status_count(s).alias(name) for s, name in STATUS_COLUMNS],
    )
    return start_change_log(agg, output_dir, checkpoint, available_now=available_now)


def read_daily_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_change_log(spark, output_dir, ["application_date"]).select(
        "application_date",
        "total_applications",
        *[name for _, name in STATUS_COLUMNS],
    )


def role_counts_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of distinct applications per job role."""
    stream = distinct_applications(read_application_stream(spark, source_dir, max_files_per_trigger))
    agg = stream.groupBy("job_role").agg(F.count(F.lit(1)).alias("total_applications"))
    return start_change_log(agg, output_dir, checkpoint, available_now=available_now)


def read_role_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_change_log(spark, output_dir, ["job_role"]).select("job_role", "total_applications")


def candidate_success_rate_stream(
    spark: SparkSession,
    source_dir: str,
    candidates: DataFrame,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-candidate counts and acceptance rate, with names joined from a fixed candidates table.

    The stream keeps only the counts in its state; each micro-batch joins the
    changed candidates with their names before writing, so the join sees only
    the rows that changed.
    """
    stream = distinct_applications(read_application_stream(spark, source_dir, max_files_per_trigger))
    agg = stream.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        status_count("Accepted").alias("accepted_applications"),
    )
    names = candidates.select("candidate_id", "full_name")

    def enrich(batch: DataFrame) -> DataFrame:
        return batch.join(names, "candidate_id", "left").select(
            "candidate_id",
            "full_name",
            "total_applications",
            "accepted_applications",
            (F.col("accepted_applications") / F.col("total_applications")).alias("success_rate"),
        )

    return start_change_log(agg, output_dir, checkpoint, enrich=enrich, available_now=available_now)


def read_candidate_success_rate(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_change_log(spark, output_dir, ["candidate_id"]).select(
        "candidate_id", "full_name", "total_applications", "accepted_applications", "success_rate"
    )
