"""Read the raw recruitment tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelens import schemas

RAW_TABLES = tuple(schemas.RAW_SCHEMAS)


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise if columns or types differ.

    Nullability is not compared: Parquet writers mark almost every column
    nullable, and the key checks report NULL keys as data.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    if actual != wanted:
        missing = sorted(set(wanted) - set(actual))
        extra = sorted(set(actual) - set(wanted))
        wrong = sorted(c for c in set(wanted) & set(actual) if wanted[c] != actual[c])
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema: "
            f"missing={missing} unexpected={extra} wrong_type={wrong}"
        )
    return df.select(*expected.fieldNames())


def read_table(
    spark: SparkSession,
    base: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table stored as ``<base>/<name>.parquet`` and check its schema.

    A name that does not exist fails here instead of yielding an empty table.
    """
    expected = schema if schema is not None else (schemas.RAW_SCHEMAS | schemas.HIRING_SCHEMAS).get(name)
    path = table_path(base, name) if fmt == "parquet" else f"{base.rstrip('/')}/{name}"
    df = spark.read.format(fmt).load(path)
    if expected is None:
        return df
    return check_schema(df, expected, name)


def read_raw_tables(
    spark: SparkSession, base: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several raw tables by name; defaults to all four."""
    wanted = tuple(names) if names is not None else RAW_TABLES
    unknown = [n for n in wanted if n not in schemas.RAW_SCHEMAS]
    if unknown:
        raise KeyError(f"unknown raw tables: {unknown}")
    return {n: read_table(spark, base, n) for n in wanted}


def read_curated_tables(
    spark: SparkSession, base: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read curated tables written by the curation job, checked against their schemas."""
    wanted = tuple(names) if names is not None else tuple(schemas.CURATED_SCHEMAS)
    out: dict[str, DataFrame] = {}
    for n in wanted:
        df = spark.read.parquet(f"{base.rstrip('/')}/{n}")
        out[n] = check_schema(df, schemas.CURATED_SCHEMAS[n], n)
    return out


def extract_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded table: all stored rows, distinct non-null ids and declared columns.

    Each table is aggregated on its own and the four one-row results are
    unioned, so no table is ever moved whole.
    """
    from pyspark.sql import functions as F

    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(key)).alias("distinct_ids"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_ids",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
