"""Overdue alerts over rows that arrive late, repeated and out of order, with restarts."""

from __future__ import annotations

import datetime as dt

from conftest import rows

from hirelens import schemas
from hirelens.streaming import overdue

D = dt.date


def deliver(spark, base, applications=(), changes=()):
    """Let rows arrive, and run the stream until it has caught up."""
    for name, data, schema in (
        ("applications", applications, schemas.APPLICATIONS),
        ("changes", changes, schemas.STATUS_CHANGES),
    ):
        spark.createDataFrame(list(data), schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
    folders = [f"{base}/{name}" for name in ("applications", "changes", "out", "checkpoint")]
    overdue.overdue_stream(spark, *folders).awaitTermination()
    found = rows(overdue.read_overdue(spark, f"{base}/out", max_days=30))
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


def test_alerts_as_the_days_pass(spark, tmp_path):
    base, day = str(tmp_path), D(2024, 1, 1)
    due = D(2024, 1, 31)
    applied = [(i, 1, f"R{i}", day, None) for i in (1, 2, 3)] + [(4, 1, "R4", None, None)]
    # The clock stands at the due day, which is not yet too late.
    assert deliver(spark, base, applied + applied[:1], [(1, 77, "Pending", due), (2, 2, "Accepted", D(2024, 1, 20))]) == {}
    # A change without an application moves the clock too.
    assert deliver(spark, base, [], [(3, None, "Interview", D(2024, 2, 1))]) == {1: ("R1", due, None), 3: ("R3", due, None)}
    # 1 was decided in time, which arrives late; 3 only afterwards; 5 is new and long overdue.
    late = [(4, 1, "Rejected", D(2024, 1, 5)), (5, 3, "Withdrawn", D(2024, 2, 1)), (5, 3, "Withdrawn", D(2024, 2, 1))]
    found = deliver(spark, base, [(5, None, None, D(2020, 1, 1), "")], late)
    assert found == {3: ("R3", due, D(2024, 2, 1)), 5: (None, D(2020, 1, 31), None)}
    # A restart and repeated rows change nothing.
    assert deliver(spark, base, applied, late) == found
    # A decision may arrive before its application.
    deliver(spark, base, [], [(6, 6, "Accepted", D(2024, 1, 2)), (7, 7, "accepted", D(2024, 1, 2))])
    more = deliver(spark, base, [(6, 1, "R6", day, None), (7, 1, "R7", day, None)])
    assert more == found | {7: ("R7", due, None)}


def test_state_is_kept_on_disk(spark, tmp_path):
    deliver(spark, str(tmp_path), [(1, 1, "R1", D(2024, 1, 1), None)], [(1, 1, "Accepted", D(2024, 3, 1))])
    assert list(tmp_path.glob("checkpoint/state/0/*/*.changelog")) or list(tmp_path.glob("checkpoint/state/0/*/*.zip"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_no_state_for_each_application(spark, tmp_path):
    for name, data, schema in (
        ("applications", [(i, 1, "R", D(2024, 1, 1), None) for i in range(50)], schemas.APPLICATIONS),
        ("changes", [(i, i, "Accepted", D(2024, 3, 1)) for i in range(50)], schemas.STATUS_CHANGES),
    ):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    folders = [f"{tmp_path}/{name}" for name in ("applications", "changes", "out", "checkpoint")]
    stream = overdue.overdue_stream(spark, *folders)
    stream.awaitTermination()
    assert [s["numRowsTotal"] for s in stream.lastProgress["stateOperators"]] == [1]
    assert overdue.read_overdue(spark, folders[2]).count() == 50
