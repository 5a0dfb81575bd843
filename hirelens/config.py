"""Run-wide settings: the as-of date and the shared working folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def resolve_as_of(as_of: dt.date | str | None = None) -> dt.date:
    """Return the run's as-of date: the given date, or today when None.

    One value is fixed per run and passed to every step, so a run that crosses
    midnight never mixes two dates.
    """
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, registered with the context.

    It is the folder named by ``spark.checkpoint.dir``; where that is unset, a
    folder below ``spark.sql.warehouse.dir``, which every executor can reach
    as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/hirelens-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and return that table.

    This cuts the lineage: what follows reads the written rows, however many
    executors are lost meanwhile.  Unlike ``DataFrame.checkpoint()`` it computes
    ``df`` once, and later reads can skip columns.
    """
    path = work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
