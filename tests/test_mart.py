"""The hiring mart against plain Python, and jobs that stop at a failed write."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from conftest import AS_OF, assert_same_rows, rows, sf_dir, shuffle_keys

from hirelens.operators import mart
from hirelens.plans import upkeep
from hirelens.sources.tables import read_table


def clean(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").lower().split()) or "unknown"


def expected_mart(spark, folder):
    """(facts, spellings of each clean name by list)."""
    read = lambda name: {tuple(r) for r in read_table(spark, folder, name).collect()}
    people = {r[0] for r in read("candidates")}
    companies = {r[0]: r[1] for r in read("requisitions")}
    links, channels = dict(read("application_requisitions")), {r[0]: r[1] for r in read("application_channels")}
    hires = {r.application_id: (r.started_on, r.left_on) for r in read_table(spark, folder, "hires").collect()}
    days = defaultdict(list)
    for _, application, status, day in read("status_changes"):
        if day:
            days[application, status].append(day)
    facts, spelled = [], {name: defaultdict(Counter) for name in upkeep.MART_LISTS}
    for i, person, role, day, status in read("applications"):
        asked = links.get(i) if links.get(i) in companies else None
        names = dict(zip(spelled, (role, companies.get(asked), channels.get(i))))
        for name, text in names.items():
            spelled[name][clean(text)][text] += 1
        first = [min(sum((days[i, s] for s in own), []), default=None) for own in (["Interview"], ["Accepted", "Rejected"])]
        keys = (i, person if person in people else None, asked)
        facts.append((*keys, *map(clean, names.values()), status or "Unknown", day, *first, *hires.get(i, (None, None))))
    return facts, spelled


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_facts_and_lists(spark, name, tmp_path):
    folder, out = sf_dir(name), str(tmp_path)
    facts, spelled = expected_mart(spark, folder)
    upkeep.hiring_mart_refresh(spark, folder, out)
    # A second run replaces the tables.
    assert_same_rows(rows(upkeep.hiring_mart_refresh(spark, folder, out)), facts)
    for table, own in spelled.items():
        want = [
            (key, "Unknown" if key == "unknown" else min(found, key=lambda text: (-found[text], text)))
            for key, found in own.items()
        ]
        assert_same_rows(rows(spark.read.parquet(f"{out}/{table}")), want)


def test_a_failed_write_stops_the_jobs(spark, tmp_path, monkeypatch):
    write = upkeep.write_table

    def full_disk(df, path, *args):
        if path.endswith(("companies", "periods")):
            raise OSError("no space left")
        write(df, path, *args)

    monkeypatch.setattr(upkeep, "write_table", full_disk)
    with pytest.raises(OSError):
        upkeep.hiring_mart_refresh(spark, sf_dir("sf0.001"), str(tmp_path / "mart"))
    assert sorted(os.listdir(tmp_path / "mart")) == ["applications", "roles"]
    with pytest.raises(OSError):
        upkeep.hiring_performance_refresh(spark, sf_dir("sf0.001"), AS_OF, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_whole_applications_are_shuffled_once(spark):
    names = ("candidates", "applications", "requisitions", "application_requisitions", "status_changes")
    tables = [read_table(spark, sf_dir("sf0.001"), name) for name in (*names, "application_channels", "hires")]
    assert not [keys for keys in shuffle_keys(mart.application_facts(*tables)) if "job_role" in keys]
