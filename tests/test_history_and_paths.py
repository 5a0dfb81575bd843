"""Versions of career profiles over several runs, and career paths that many share."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from conftest import assert_same_rows, rows, sf_dir

from hirelens import schemas
from hirelens.operators import paths
from hirelens.plans import history
from hirelens.sources.tables import read_table

PROFILE = "candidate_id long, current_role string, is_currently_employed int, job_changes long"
DAYS = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)]


def test_versions_by_hand(spark, tmp_path):
    """1 changes once, 2 never, 3 comes later, 4 leaves and comes back as it was."""
    target = str(tmp_path / "history")
    runs = [
        [(1, "A", 1, 1), (2, None, 0, None), (4, "D", 1, 1)],
        [(1, "A", 1, 1), (2, None, 0, None), (3, "C", 1, 1)],
        [(1, "B", 1, 2), (2, None, 0, None), (3, "C", 1, 1), (4, "D", 1, 1)],
    ]
    changed = [history.record_run(spark, spark.createDataFrame(r, PROFILE), target, d) for r, d in zip(runs, DAYS)]
    assert changed == [3, 2, 2]
    a, b, c = DAYS
    want = [
        (1, a, c, "A", 1, 1),
        (1, c, None, "B", 1, 2),
        (2, a, None, None, 0, None),
        (3, b, None, "C", 1, 1),
        (4, a, b, "D", 1, 1),
        (4, c, None, "D", 1, 1),
    ]
    assert_same_rows(rows(history.read_history(spark, target)), want)
    for profiles, day in zip(runs, DAYS):
        assert_same_rows(rows(history.as_known_on(history.read_history(spark, target), day)), profiles)

    files = sorted(p.name for p in (tmp_path / "history").rglob("*"))
    assert history.record_run(spark, spark.createDataFrame(runs[-1], PROFILE), target, c) == 0
    assert sorted(p.name for p in (tmp_path / "history").rglob("*")) == files
    # Corrected input for the same day replaces that run only.
    assert history.record_run(spark, spark.createDataFrame(runs[1], PROFILE), target, c) == 0
    assert rows(history.as_known_on(history.read_history(spark, target), c)) == rows(
        history.as_known_on(history.read_history(spark, target), b)
    )
    with pytest.raises(ValueError):
        history.record_run(spark, spark.createDataFrame(runs[0], PROFILE), target, a)


def test_a_stopped_run_does_not_count(spark, tmp_path):
    target = str(tmp_path / "history")
    first = spark.createDataFrame([(1, "A", 1, 1)], PROFILE)
    history.record_run(spark, first, target, DAYS[0])
    history.record_run(spark, spark.createDataFrame([(1, "B", 1, 1)], PROFILE), target, DAYS[1])
    (tmp_path / "history" / f"run={DAYS[1]}" / "_SUCCESS").unlink()
    assert history.read_history(spark, target).count() == 1
    history.record_run(spark, first, target, DAYS[1])
    assert rows(history.read_history(spark, target)) == [(1, DAYS[0], None, "A", 1, 1)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_run_can_be_read_back(spark, dataset):
    folder = sf_dir(dataset)
    found = history.candidates_history(spark, folder).cache()
    candidates, work = (read_table(spark, folder, name) for name in ("candidates", "work_experience"))
    jobs = {}
    for r in {r.experience_id: r for r in work.collect() if r.start_date}.values():
        jobs.setdefault(r.candidate_id, []).append(r)
    for day in history.RUN_DATES[::3]:
        want = {r.candidate_id: (None, 0, None) for r in candidates.collect()}
        for who in want:
            own = [
                (min(r.end_date or day, day), r.start_date, r.experience_id, r.job_title or "Unknown")
                for r in jobs.get(who, [])
                if r.start_date <= day
            ]
            if own:
                last = max(own)
                want[who] = (last[3], int(last[0] >= day), len(own))
        assert {r[0]: tuple(r)[1:] for r in history.as_known_on(found, day).collect()} == want


def job(i, who, title, day):
    return (i, who, title, "C", day and dt.date(2000, 1, 1) + dt.timedelta(day), None, None)


def test_paths_equal_a_count_of_all_subsequences(spark):
    random.seed(2)
    data, careers = [], {}
    for i in range(400):
        who, title, day = random.randint(1, 90), random.choice("ABCDE"), random.randint(1, 60)
        data.append(job(i, who, random.choice([title, f" {title.lower()} "]), day))
        careers.setdefault(who, []).append((day, i, title.lower()))
    data += [data[0], job(900, None, "A", 5), job(901, 3, None, 5), job(902, 3, " ", 5), job(903, 3, "A", None)]
    counts = Counter()
    for own in careers.values():
        titles = [t for _, _, t in sorted(own)]
        counts.update({tuple(titles[i] for i in pick) for n in range(2, 6) for pick in combinations(range(len(titles)), n)})
    found = paths.frequent_career_paths(spark.createDataFrame(data, schemas.WORK_EXPERIENCE), 0.1, 7).collect()
    least = max(7, 0.1 * len(careers))
    want = {path: n for path, n in counts.items() if n >= least}
    assert {tuple(r.path): r.candidates for r in found if len(r.path) < 6} == want and len(want) > 20
    assert all(r.share == r.candidates / len(careers) for r in found)


def test_no_jobs(spark):
    assert paths.frequent_career_paths(spark.createDataFrame([], schemas.WORK_EXPERIENCE)).count() == 0
