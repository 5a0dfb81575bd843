"""The previous-row operator and the merged periods equal plain windows over whole histories."""

from __future__ import annotations

import datetime as dt
import random

from conftest import assert_same_rows, rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import careers, ordered


def _history(spark):
    rnd = random.Random(5)
    data, eid = [], 0
    # Candidate 1 has many jobs, 2 and 3 few; NULL and repeated start dates are included.
    for cid, n in ((1, 3000), (2, 40), (3, 1)):
        for _ in range(n):
            eid += 1
            start = None if rnd.random() < 0.02 else dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(0, 400))
            end = dt.date(2001, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3000))
            data.append((cid, eid, start, None if rnd.random() < 0.02 else end))
    data += [(4, 90001, None, dt.date(2020, 1, 1)), (4, 90002, dt.date(2019, 1, 1), dt.date(2021, 1, 1))]
    return spark.createDataFrame(data, "cid long, eid long, start date, end date")


def test_previous_value_equals_a_plain_window(spark):
    df = _history(spark)
    w = Window.partitionBy("cid").orderBy(F.col("start").asc_nulls_first(), F.col("eid"))
    want = df.withColumn("prev", F.lag("end").over(w))
    got = ordered.previous_value(df, ["cid"], "start", "eid", "end", "prev")
    assert got.columns == want.columns
    assert_same_rows(rows(got), rows(want))


def test_no_task_orders_a_whole_history(spark):
    """Windows over a candidate's history read one row for each day, not for each job."""
    df = _history(spark)
    plan = ordered.previous_value(df, ["cid"], "start", "eid", "end", "prev")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert len(windows) == 2 and sum("_day" in line.split("], [")[1] for line in windows) == 1


def test_merged_periods_equal_plain_windows(spark):
    df = _history(spark).where(F.col("start").isNotNull() & (F.col("end") >= F.col("start")))
    for adjoin in (0, 1):
        order = Window.partitionBy("cid").orderBy("start", "end", "eid")
        before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        new = F.when(before.isNull() | (F.datediff("start", before) > adjoin), 1).otherwise(0)
        want = (
            df.withColumn("new", new)
            .withColumn("no", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("cid", "no")
            .agg(F.min("start"), F.max("end"), F.count(F.lit(1)))
        )
        jobs = df.selectExpr("cid as candidate_id", "eid as experience_id", "start as start_date", "end as end_date")
        got = (
            careers.label_periods(jobs, adjoin)
            .groupBy("candidate_id", "period_no")
            .agg(F.min("start_date"), F.max("end_date"), F.sum("jobs"))
        )
        assert_same_rows(rows(got), rows(want))
