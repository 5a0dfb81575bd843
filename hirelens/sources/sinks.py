"""Writers and readers for curated tables and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, RFC 4180 quote escaping,
# values spanning lines allowed.  NULL is written as an empty unquoted field
# and '' as a quoted empty field ("").
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}
# On reading, a quoted empty field comes back as this marker and is turned
# into ''; an unquoted empty field stays NULL.
EMPTY_MARKER = "\u0000"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as CSV part files with a header line."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with its declared types."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY_MARKER).csv(path)
    fixed = {
        f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixed) if fixed else df
