"""Merged and purged records, the hiring reports, and the streamed current status."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import AS_OF, assert_same_rows, rows, sf_dir, shuffle_keys

from hirelens import schemas
from hirelens.operators import hiring, records
from hirelens.plans import upkeep
from hirelens.sources.tables import read_table


@pytest.fixture(scope="module")
def tiny():
    return sf_dir("sf0.001")


def test_merged_records_by_hand(spark, tmp_path):
    """1, 3 and 4 share email and phone up to spelling; 2 shares only the email, 5 has no phone."""
    people = [
        (3, "Ann B", "ann@x.org", "555-0101", None, "", "ST", None, "NO"),
        (1, None, " ANN@x.org", "555-0101", "", "Oslo", None, None, ""),
        (4, "Anne", "ann@x.org ", "555-0101", "9 Road", "Bergen", None, None, None),
        (2, "Ann", "ann@x.org", "555-0102", None, None, None, None, None),
        (5, "Ann", "ann@x.org", None, None, None, None, None, None),
    ]
    day = dt.date(2020, 1, 1)
    folder = str(tmp_path / "raw")
    made = {
        "candidates": (people, schemas.CANDIDATES),
        "work_experience": ([(1, 3, "T", "C", day, None, None), (1, 3, "T", "C", day, None, None)], schemas.WORK_EXPERIENCE),
        "education": ([(1, 4, "BSc", "U", day, day), (2, None, "BSc", "U", day, day)], schemas.EDUCATION),
        "applications": ([(1, 1, "R", day, None), (2, 4, "R", day, None), (3, 99, "R", day, None)], schemas.APPLICATIONS),
    }
    for name, (data, schema) in made.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    out = str(tmp_path / "merged")
    found = {r.candidate_id: tuple(r)[1:] for r in upkeep.merge_duplicate_candidates(spark, folder, out).collect()}
    assert found[1] == ("Ann B", " ANN@x.org", "555-0101", "9 Road", "Oslo", "ST", None, "NO", 3, 1, 1, 2)
    assert found.keys() == {1, 2, 5} and found[2][8:] == found[5][8:] == (1, 0, 0, 0)
    owners = {r.application_id: r.candidate_id for r in read_table(spark, out, "applications").collect()}
    assert owners == {1: 1, 2: 1, 3: 99}
    again = upkeep.merge_duplicate_candidates(spark, out, str(tmp_path / "again")).collect()
    assert {r.candidate_id: tuple(r)[1:9] for r in again} == {i: v[:8] for i, v in found.items()}


def test_moved_rows_are_shuffled_by_their_id_alone(spark):
    day = dt.date(2020, 1, 1)
    owners = {1: 2, 2: 1, 3: None, 4: 99, 5: 2}
    data = [(i, person, "Clerk", "Acme", day, None, "Files") for i, person in owners.items() for _ in range(2)]
    replaced = spark.createDataFrame([(2, 1)], "candidate_id long, survivor long")
    moved = records.with_survivors(spark.createDataFrame(data, schemas.WORK_EXPERIENCE), replaced)
    assert not [keys for keys in shuffle_keys(moved) if "description" in keys]
    found = {r.experience_id: r.candidate_id for r in moved.collect()}
    assert found == owners | {1: 1, 5: 1} and moved.count() == len(owners)


def test_purge_leaves_no_row_of_a_removed_candidate(spark, tiny, tmp_path):
    out = str(tmp_path / "kept")
    gone = {r.candidate_id for r in upkeep.purge_inactive_candidates(spark, tiny, AS_OF, target=out).collect()}
    assert gone
    of_gone = {r.application_id for r in read_table(spark, tiny, "applications").collect() if r.candidate_id in gone}
    for name in upkeep.PURGED_TABLES:
        raw = read_table(spark, tiny, name)
        key, ids = ("candidate_id", gone) if "candidate_id" in raw.columns else ("application_id", of_gone)
        assert_same_rows(rows(read_table(spark, out, name)), [tuple(r) for r in raw.collect() if r[key] not in ids])
    assert upkeep.purge_inactive_candidates(spark, out, AS_OF, target=str(tmp_path / "twice")).count() == 0


def test_purge_counts_copies_once_and_looks_up_applications_once(spark, tmp_path):
    """1 and 5 stopped applying; 2 still applies, 3 has no dated application, 9 is in no candidates table."""
    old, new = dt.date(2020, 1, 1), dt.date(2024, 1, 1)
    owners = [(10, 1, old), (10, 1, old), (11, 1, None), (20, 2, old), (21, 2, new), (30, 3, None), (40, None, old)]
    changes = [(1, 10, "Pending", old), (1, 10, "Pending", old), (2, 10, None, None), (3, 11, "Pending", old)]
    made = {
        "candidates": ([(i, *[None] * 8) for i in (1, 2, 3, 5)], schemas.CANDIDATES),
        "work_experience": ([(i, who, *[None] * 5) for i, who in ((1, 1), (1, 1), (2, 2), (3, None))], schemas.WORK_EXPERIENCE),
        "education": ([(1, 1, *[None] * 4), (2, 1, *[None] * 4), (3, None, *[None] * 4)], schemas.EDUCATION),
        "applications": ([(i, who, None, day, None) for i, who, day in (*owners, (50, 5, old), (90, 9, old))], schemas.APPLICATIONS),
        "application_requisitions": ([(10, 1), (21, None), (99, 1)], schemas.APPLICATION_REQUISITIONS),
        "status_changes": ([*changes, (4, 20, "Pending", old), (5, None, None, old), (6, 90, None, old)], schemas.STATUS_CHANGES),
    }
    raw, out = str(tmp_path / "raw"), str(tmp_path / "kept")
    for name, (data, schema) in made.items():
        spark.createDataFrame(data, schema).write.parquet(f"{raw}/{name}.parquet")
    gone = upkeep.purge_inactive_candidates(spark, raw, "2024-06-01", target=out)
    assert not [path for path in gone.inputFiles() if path.split("/")[-2] == "applications.parquet"]
    assert_same_rows(rows(gone), [(1, old, 1, 2, 2, 3), (5, old, 0, 0, 1, 0)])
    left = {name: sorted(r[0] for r in read_table(spark, out, name).collect()) for name in made}
    assert left == {
        "candidates": [2, 3],
        "work_experience": [2, 3],
        "education": [3],
        "applications": [20, 21, 30, 40, 90],
        "application_requisitions": [21, 99],
        "status_changes": [4, 5, 6],
    }


def test_hiring_reports_repeat_and_follow_the_table(spark, tiny, tmp_path):
    first = rows(upkeep.hiring_performance_refresh(spark, tiny, AS_OF, str(tmp_path)))
    assert len(first) == 6 and all(n > 0 for _, _, n in first)
    assert rows(upkeep.hiring_performance_refresh(spark, tiny, AS_OF, str(tmp_path))) == first


def test_status_history_is_shuffled_once(spark):
    first, last = (1, 5, "Pending", dt.date(2024, 1, 1)), (2, 5, "Accepted", dt.date(2024, 1, 9))
    changes = [first, first, last]
    periods = hiring.application_stage_periods(spark.createDataFrame(changes, schemas.STATUS_CHANGES), "2024-02-01")
    assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = sorted((r.period_no, r.status, r.days_in_status) for r in periods.collect())
    assert found == [(1, "Pending", 8), (2, "Accepted", 23)]


def test_reports_shuffle_applications_by_their_id_alone(spark):
    """Application 1 comes twice, 2 has no role, 3 no day and no candidate, 4 no history."""
    day = lambda n: dt.date(2024, 1, n)
    data = [(1, 7, "Clerk", day(1), "Accepted")] * 2
    data += [(2, 7, None, day(2), None), (3, None, "Clerk", None, "Accepted"), (4, 8, "Clerk", day(3), "Rejected")]
    applications = spark.createDataFrame(data, schemas.APPLICATIONS)
    history = [(1, 1, "Pending", day(1)), (2, 1, "Accepted", day(5)), (2, 1, "Accepted", day(5)), (3, 2, None, day(2))]
    changes = spark.createDataFrame([*history, (4, 3, "Rejected", day(9)), (5, 9, "Pending", day(9))], schemas.STATUS_CHANGES)
    opening = (1, None, "Clerk", day(1), None, 2)
    requisitions = spark.createDataFrame([opening], schemas.REQUISITIONS)
    links = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, None), (9, 1)], schemas.APPLICATION_REQUISITIONS)
    periods = hiring.application_stage_periods(changes, "2024-02-01")
    reports = {
        hiring.stage_conversion_rates(periods, applications): [
            ("Clerk", "Pending", "Accepted", 1, 1.0, 4.0),
            *[("Clerk", status, None, 1, 1.0, None) for status in ("Accepted", "Rejected")],
            (None, "Unknown", None, 1, 1.0, None),
        ],
        hiring.time_to_decision_by_role(applications, changes): [("Clerk", 2, 1, 4.0, 4.0), (None, 1, 0, None, None)],
        hiring.company_hiring_summary(applications, requisitions, links): [("Unknown", 1, 2, 3, 1, 2, 2 / 3)],
    }
    for report, want in reports.items():
        assert not [keys for keys in shuffle_keys(report) if keys.startswith("application_id, ")]
        assert_same_rows(rows(report), want)
