"""End-to-end jobs: curate the raw tables, then build and write the reports.

Curated tables are written once and the reports read them back from
storage, so each report scans pruned Parquet instead of recomputing the
curation.  Any failed read, schema check or write raises at once; nothing
after it runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirelens.config import resolve_as_of
from hirelens.operators import curated, quality, reports
from hirelens.sources.sinks import write_csv_report, write_table
from hirelens.sources.tables import extract_summary, read_curated_tables, read_raw_tables

def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def curate_tables(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    target: str,
    as_of: dt.date | str | None = None,
) -> list[tuple[str, int]]:
    """Write the four curated tables below ``target`` and return their row counts.

    candidates_final reads the work_experience_final just written, so the job
    history is computed once.
    """
    as_of = resolve_as_of(as_of)
    base = target.rstrip("/")
    written: list[tuple[str, int]] = []

    def emit(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/{name}"
        write_table(df, path)
        stored = spark.read.parquet(path)
        written.append((name, stored.count()))
        return stored

    wef = emit("work_experience_final", curated.work_experience_final(raw["work_experience"], as_of))
    emit("candidates_final", curated.candidates_final(raw["candidates"], wef, as_of))
    emit("applications_final", curated.applications_final(raw["applications"], as_of))
    emit("education_final", curated.education_final(raw["education"]))
    return written


def curate_all_tables(
    spark: SparkSession,
    data_dir: str,
    target: str,
    as_of: dt.date | str | None = None,
    require_gate: bool = False,
) -> DataFrame:
    """Read the raw tables (schemas checked), write the curated tables, return (table_name, row_count).

    With ``require_gate`` the key, parent and schema checks must all pass
    before anything is written.
    """
    raw = read_raw_tables(spark, data_dir)
    if require_gate:
        quality.require_quality_gate(raw)
    return _counts(spark, curate_tables(spark, raw, target, as_of), "table_name")


def build_reports(curated_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five reports from curated tables."""
    af = curated_tables["applications_final"]
    return {
        "daily_application_summary": reports.daily_application_summary(af),
        "candidate_success_rate": reports.candidate_success_rate(
            af, curated_tables["candidates_final"]
        ),
        "top_10_candidates_by_experience": reports.top_candidates_by_experience(
            curated_tables["work_experience_final"], 10
        ),
        "applications_per_job_role": reports.applications_per_job_role(af),
        "education_levels_by_job_role": reports.education_levels_by_job_role(
            af, curated_tables["education_final"]
        ),
    }


def write_reports(spark: SparkSession, curated_dir: str, target: str) -> list[tuple[str, int]]:
    """Write each report as a CSV folder named after it and return data-row counts."""
    tables = read_curated_tables(spark, curated_dir)
    out: list[tuple[str, int]] = []
    for name, df in build_reports(tables).items():
        path = f"{target.rstrip('/')}/{name}"
        write_csv_report(df, path)
        out.append((name, spark.read.options(header="true", multiLine="true").csv(path).count()))
    return out


def generate_all_reports(spark: SparkSession, curated_dir: str, target: str) -> DataFrame:
    """Reports from the curated tables at ``curated_dir``, written below ``target``."""
    return _counts(spark, write_reports(spark, curated_dir, target), "report_name")


def curate_then_report(
    spark: SparkSession, data_dir: str, target: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Full refresh: curated tables first, then reports from exactly those tables.

    Reports are only written after all four curated writes succeeded; any
    failure propagates.  A rerun overwrites every output, so it repairs a
    partial earlier run.
    """
    base = target.rstrip("/")
    raw = read_raw_tables(spark, data_dir)
    tables = curate_tables(spark, raw, f"{base}/curated", as_of)
    rep = write_reports(spark, f"{base}/curated", f"{base}/reports")
    rows = [(n, "table", c) for n, c in tables] + [(n, "report", c) for n, c in rep]
    return spark.createDataFrame(rows, "output_name string, kind string, row_count bigint")


def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw tables by name and summarise what was loaded."""
    return extract_summary(spark, read_raw_tables(spark, data_dir))
