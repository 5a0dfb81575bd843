"""Jobs that write whole sets of tables: merged or purged records, the hiring reports and the hiring mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirelens.config import resolve_as_of, stored, work_area
from hirelens.operators import hiring, mart, records
from hirelens.sources.sinks import read_csv_report, write_csv_report, write_table
from hirelens.sources.tables import read_table

PURGED_TABLES = (
    "candidates",
    "work_experience",
    "education",
    "applications",
    "application_requisitions",
    "status_changes",
)


def merge_duplicate_candidates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge candidates registered more than once, and move their jobs, degrees and applications to one record.

    Writes the four tables below ``target`` and returns the merged candidates with
    the number of records each stands for and of the rows that are now theirs.
    """
    base = (target or work_area(spark, "merged")).rstrip("/")
    candidates = read_table(spark, data_dir, "candidates")
    replaced = stored(records.replaced_ids(candidates), "replaced-candidates")
    people = stored(records.merged_candidates(candidates), "merged-candidates")
    write_table(people.select(candidates.columns), f"{base}/candidates.parquet")
    for name in records.CHILD_COUNTS:
        moved = records.with_survivors(read_table(spark, data_dir, name), replaced)
        write_table(moved, f"{base}/{name}.parquet")
    return records.with_row_counts(people, {n: read_table(spark, base, n) for n in records.CHILD_COUNTS})


def purge_inactive_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str | None = None,
    retention_months: int = 24,
    target: str | None = None,
) -> DataFrame:
    """Write the tables without candidates who stopped applying; return who was removed, with what.

    The input stays as it is; the six tables are written below ``target``.
    """
    base = (target or work_area(spark, "purged")).rstrip("/")
    tables = {name: read_table(spark, data_dir, name) for name in PURGED_TABLES}
    gone = records.inactive_candidates(tables["candidates"], tables["applications"], as_of, retention_months)
    gone = stored(gone, "inactive-candidates")
    applications = stored(records.applications_of(gone, tables["applications"]), "removed-applications")
    for name, kept in records.without_candidates(tables, gone, applications).items():
        write_table(kept, f"{base}/{name}.parquet")
    counted = records.with_child_counts(gone, tables | {"applications": applications}, "_removed")
    return records.with_status_changes(counted, applications, tables["status_changes"])


def hiring_performance_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, target: str | None = None
) -> DataFrame:
    """Write the status history as a table and then five reports from it; any failure stops the job.

    Returns (output_name, kind, row_count) of what was written.
    """
    as_of = resolve_as_of(as_of)
    base = (target or work_area(spark, "hiring")).rstrip("/")
    names = ("applications", "requisitions", "application_requisitions", "status_changes")
    applications, requisitions, links, changes = (read_table(spark, data_dir, name) for name in names)
    path = f"{base}/application_stage_periods"
    write_table(hiring.application_stage_periods(changes, as_of), path)
    periods = spark.read.parquet(path)
    written = [("application_stage_periods", "table", periods.count())]
    reports = {
        "stage_conversion_rates": hiring.stage_conversion_rates(periods, applications),
        "time_to_decision_by_role": hiring.time_to_decision_by_role(applications, changes),
        "company_hiring_summary": hiring.company_hiring_summary(applications, requisitions, links),
        "requisition_time_to_fill": hiring.requisition_time_to_fill(requisitions, links, changes),
        "monthly_open_applications": hiring.monthly_open_applications(periods, as_of),
    }
    for name, report in reports.items():
        write_csv_report(report, f"{base}/{name}")
        written.append((name, "report", read_csv_report(spark, f"{base}/{name}", report.schema).count()))
    return spark.createDataFrame(written, "output_name string, kind string, row_count long")


MART_LISTS = {"roles": "role", "companies": "company", "channels": "channel"}


def hiring_mart_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the mart's facts and its lists of roles, companies and channels; return the facts.

    The lists are made from exactly the facts that are written.  Any failed write stops the job.
    """
    base = (target or work_area(spark, "mart")).rstrip("/")
    names = ("candidates", "applications", "requisitions", "application_requisitions", "status_changes")
    tables = [read_table(spark, data_dir, name) for name in (*names, "application_channels", "hires")]
    facts = stored(mart.application_facts(*tables), "application-facts")
    write_table(facts.select(*mart.FACT_COLUMNS), f"{base}/applications")
    for name, column in MART_LISTS.items():
        write_table(mart.name_list(facts, column), f"{base}/{name}")
    return spark.read.parquet(f"{base}/applications")
