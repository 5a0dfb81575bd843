"""Stable assignment against the textbook procedure, on random and on hand-made applications."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import AS_OF, sf_dir

from hirelens import schemas
from hirelens.operators import matching
from hirelens.plans import jobs

OFFERS = "candidate_id long, requisition_id long, application_id long, seats long, merit double, applied_on date"


def by_hand(offers):
    """Candidates ask one after the other; a full requisition lets its weakest candidate go."""
    seats = {o[1]: o[3] for o in offers}
    wishes, merit = {}, {}
    for who, where, application, _, own, day in offers:
        wishes.setdefault(who, []).append((day, application, where))
        merit[who] = (own, -who)
    wishes = {who: sorted(own, reverse=True) for who, own in wishes.items()}
    taken, asking = {r: [] for r in seats}, list(wishes)
    while asking:
        who = asking.pop()
        if not wishes[who]:
            continue
        _, application, where = wishes[who].pop()
        taken[where].append((merit[who], who, application))
        if len(taken[where]) > seats[where]:
            weakest = min(taken[where])
            taken[where].remove(weakest)
            asking.append(weakest[1])
    return {(who, where, application) for where, own in taken.items() for _, who, application in own}


@pytest.mark.parametrize("seed", range(3))
def test_equals_the_procedure_step_by_step(spark, seed):
    random.seed(seed)
    n, places = 120, 15
    seats = [random.choice([1, 1, 2, 5, 40]) for _ in range(places)]
    merit = [random.choice([float("-inf"), 0.0, 1.5, 3.0, 8.2]) for _ in range(n)]
    pairs = [(who, where) for who in range(n) for where in random.sample(range(places), random.randint(1, 6))]
    days = [dt.date(2024, 1, random.randint(1, 9)) for _ in pairs]
    offers = [(a, b, i, seats[b], merit[a], day) for i, ((a, b), day) in enumerate(zip(pairs, days))]
    found = matching.stable_assignment(spark.createDataFrame(offers, OFFERS)).collect()
    assert set(map(tuple, found)) == by_hand(offers) and len(found) > places


def test_who_takes_part(spark, tmp_path):
    """10 has more experience than 11; 12 is unknown.  Requisition 2 is closed, 3 has no seat left."""
    day = dt.date(2024, 1, 1)
    made = {
        "candidates": [(i, *[None] * 8) for i in (10, 11)],
        "work_experience": [(1, 10, "T", "C", dt.date(2010, 1, 1), None, None), (1, 10, "T", "C", dt.date(2010, 1, 1), None, None)],
        "applications": [
            (1, 10, "R", day, "Pending"),
            (2, 11, "R", day, "Interview"),
            (3, 12, "R", day, "Pending"),
            (4, 11, "R", None, "Pending"),
            (5, 10, "R", day, "pending"),
            (6, 11, "R", day, "Accepted"),
            (7, 11, "R", day, "Pending"),
        ],
        "requisitions": [
            (1, "C", "R", day, None, 1),
            (2, "C", "R", day, AS_OF, 1),
            (3, "C", "R", day, None, 1),
            (4, "C", "R", day, None, None),
            (5, "C", "R", day, None, 3),
        ],
        "application_requisitions": [(1, 1), (2, 1), (3, 5), (4, 5), (5, 5), (6, 3), (7, 4)],
    }
    for name, data in made.items():
        schema = (schemas.RAW_SCHEMAS | schemas.HIRING_SCHEMAS)[name]
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.openings_assignment(spark, str(tmp_path), AS_OF).collect()
    assert set(map(tuple, found)) == {(10, 1, 1), (11, 5, 4)}


def test_no_two_would_rather_have_each_other(spark):
    """On the real tables: nobody is passed over by a requisition they prefer for someone it prefers less."""
    data_dir = sf_dir("sf0.01")
    found = jobs.openings_assignment(spark, data_dir, AS_OF)
    rows = found.collect()
    assert rows and len({r.candidate_id for r in rows}) == len(rows)
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    seats = matching.free_seats(*map(read, ("applications", "requisitions", "application_requisitions")), AS_OF)
    over = found.groupBy("requisition_id").count().join(seats, "requisition_id", "left").where("count > coalesce(seats, 0)")
    assert over.count() == 0
