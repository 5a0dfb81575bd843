"""Relational database tables over JDBC: parallel reads and replacing writes.

Connection URL, credentials and driver options always come from the caller;
nothing is defaulted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.sources.tables import check_schema


def id_bounds(
    spark: SparkSession, url: str, table: str, column: str, options: Mapping[str, str]
) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, read with one small query."""
    row = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    num_partitions: int = 8,
    partition_column: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel id ranges.

    The ranges split [min, max] of the partition column (the table's key by
    default); Spark leaves the first and last range open, so together they
    cover every row, including NULL keys.  No filter is sent to the source.
    The result is checked against the declared schema with ids widened to
    bigint.
    """
    expected = schema if schema is not None else schemas.RAW_SCHEMAS.get(table)
    column = partition_column or (expected.fields[0].name if expected is not None else None)
    reader = spark.read.format("jdbc").options(**options).option("url", url).option("dbtable", table)
    bounds = id_bounds(spark, url, table, column, options) if column else None
    if bounds is not None and num_partitions > 1:
        lo, hi = bounds
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if expected is None:
        return df
    casted = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in expected.fields])
    return check_schema(casted, expected, table)


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str],
    batch_size: int = 10_000,
) -> None:
    """Replace ``table`` with the rows of ``df``; a failed write raises."""
    (
        df.write.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )
