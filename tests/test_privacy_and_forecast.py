"""Released profiles hide everyone among k, and fill times are forecast better than by role medians."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import AS_OF, duck, sf_dir

from hirelens import schemas
from hirelens.operators import forecast, hiring_sql, privacy
from hirelens.plans import jobs
from hirelens.sources.tables import read_table

COUNTS = "country string, years double, degrees long, is_currently_employed int, ever_accepted boolean, n long"


def could_be_cut(people, k):
    """Whether some value of a trait leaves at least k people on both sides."""
    return any(
        k <= sum(p[t] <= value for p in people) <= len(people) - k for t in (0, 1) for value in {p[t] for p in people}
    )


def check_release(counts, k):
    """Compare a release with the people behind it, written out one by one."""
    people = []
    for r in counts.collect():
        people += [tuple(r)[:5]] * r.n
    sizes = Counter(p[0] for p in people)
    people = [(p[0] if sizes[p[0]] >= k else privacy.REST, *p[1:]) for p in people]
    sizes = Counter(p[0] for p in people)
    people = [p for p in people if sizes[p[0]] >= k]
    released = [tuple(r) for r in privacy.anonymised_candidates(counts, k).collect()]
    assert Counter((r[0], *r[5:]) for r in released) == Counter((p[0], *p[3:]) for p in people)
    groups = Counter(r[:5] for r in released)
    members = defaultdict(list)
    for p in people:
        own = [g for g in groups if g[0] == p[0] and g[1] <= p[1] <= g[2] and g[3] <= p[2] <= g[4]]
        assert len(own) == 1
        members[own[0]].append(p[1:3])
    for group, n in groups.items():
        own = members[group]
        assert len(own) == n >= k and not could_be_cut(own, k)
        years, degrees = zip(*own)
        assert group[1:] == (min(years), max(years), min(degrees), max(degrees))
    return released


@pytest.mark.parametrize("k", [1, 3, 10])
def test_groups_hold_k_people_and_cannot_be_cut(spark, k, monkeypatch):
    monkeypatch.setattr(privacy, "COPIES", 4)
    rng = np.random.default_rng(k)
    cells = {
        (str(rng.choice(["NORWAY", "CHILE", "UNKNOWN"])), float(rng.integers(0, 30)) / 10, int(rng.integers(0, 4)), int(e), bool(a))
        for e, a in rng.integers(0, 2, (150, 2))
    }
    rows = [(*c, int(rng.integers(1, 12))) for c in sorted(cells)]
    rows += [("FIJI", 1.0, 1, 0, False, 2), ("MALTA", 2.0, 1, 1, True, 9)]
    check_release(spark.createDataFrame(rows, COUNTS), k)


def test_too_few_people_are_left_out(spark):
    few = spark.createDataFrame([("FIJI", 1.0, 1, 0, False, 2), ("MALTA", 2.0, 1, 1, True, 3)], COUNTS)
    assert privacy.anonymised_candidates(few, 6).count() == 0
    assert {r.country for r in privacy.anonymised_candidates(few, 5).collect()} == {privacy.REST}
    assert privacy.anonymised_candidates(few.where("false")).count() == 0
    with pytest.raises(ValueError):
        privacy.anonymised_candidates(few, 0)


def test_release_of_the_candidates_table(spark, odd):
    for folder in (odd, sf_dir("sf0.001")):
        tables = [read_table(spark, folder, n) for n in ("education", "applications")]
        counts = privacy.trait_counts(jobs.candidates_final(spark, folder, AS_OF), *tables)
        assert counts.groupBy().sum("n").first()[0] == read_table(spark, folder, "candidates").count()
        released = check_release(counts, 10)
        assert len(released) == jobs.anonymised_candidates(spark, folder, AS_OF).count()


def right_order(days, watched, filled):
    """Share of pairs, one filled while the other still waited, whose forecasts are in that order."""
    right = total = 0.0
    for i in np.flatnonzero(filled):
        later = watched > watched[i]
        total += later.sum()
        right += (days[later] > days[i]).sum() + (days[later] == days[i]).sum() / 2
    return right / total


def test_forecast_orders_requisitions_better_than_role_medians(spark):
    folder = sf_dir("sf0.1")
    found = {r.requisition_id: r.expected_days for r in jobs.time_to_fill_forecast(spark, folder).collect()}
    known = duck(
        folder,
        f"""WITH f AS ({hiring_sql.REQUISITION_TIME_TO_FILL}),
        m AS (SELECT job_role, median(days_to_fill) AS d FROM f WHERE filled_on < DATE '2025-01-01' GROUP BY 1)
        SELECT requisition_id, days_to_fill,
          coalesce(filled_on, least(closed_on, DATE '2026-06-30')) - f.opened_on,
          coalesce(d, (SELECT median(days_to_fill) FROM f WHERE filled_on < DATE '2025-01-01'))
        FROM f JOIN requisitions USING (requisition_id) LEFT JOIN m ON m.job_role = f.job_role
        WHERE f.opened_on >= DATE '2025-01-01' AND f.openings >= 1""",
    )
    assert found.keys() == {r[0] for r in known} and min(found.values()) >= 0
    filled, watched = np.array([r[1] is not None for r in known]), np.array([r[2] for r in known])
    ours = right_order(np.array([found[r[0]] for r in known]), watched, filled)
    medians = right_order(np.array([r[3] for r in known], float), watched, filled)
    print(f"order right: {ours:.3f}, role medians {medians:.3f}")
    assert ours >= medians + 0.1


def test_nothing_after_the_cutoff_is_learned(spark):
    day = dt.date
    asked = [
        (1, "A", "R", day(2024, 1, 1), None, 1),  # filled after 9 days
        (2, "A", "R", day(2024, 1, 1), None, 2),  # one of two hired: still open
        (3, "A", "R", day(2024, 1, 1), day(2024, 1, 31), 1),  # closed unfilled
        (4, "A", "R", day(2024, 12, 1), day(2025, 6, 1), 1),  # filled after the cutoff
        (5, "A", "R", day(2025, 1, 1), None, 1),
        (6, "A", "R", day(2024, 5, 1), day(2024, 4, 1), 1),  # closed before it opened
        (7, None, None, None, None, None),
    ]
    hired = [(1, 10, "Accepted", day(2024, 1, 10)), (2, 20, "Accepted", day(2024, 2, 1)), (3, 40, "Accepted", day(2025, 2, 1))]
    requisitions = spark.createDataFrame(asked, schemas.HIRING_SCHEMAS["requisitions"])
    links = spark.createDataFrame([(10, 1), (20, 2), (40, 4)], schemas.HIRING_SCHEMAS["application_requisitions"])
    changes = spark.createDataFrame(hired, schemas.HIRING_SCHEMAS["status_changes"])
    seen = forecast.watched_before(requisitions, links, changes, day(2025, 1, 1))
    assert {tuple(r) for r in seen.collect()} == {(1, 9, 1.0), (2, 366, 0.0), (3, 30, 0.0), (4, 31, 0.0)}
    # Without any filled one, the longest time watched is all that is known.
    none = forecast.time_to_fill_forecast(requisitions, links, changes.where("false")).collect()
    assert [tuple(r) for r in none] == [(5, 366.0)]
    assert forecast.time_to_fill_forecast(requisitions.where("false"), links, changes).count() == 0


def test_forecast_of_odd_tables(spark, odd):
    found = [r.expected_days for r in jobs.time_to_fill_forecast(spark, odd).collect()]
    assert all(d is not None and 0 <= d < 1e5 for d in found)
