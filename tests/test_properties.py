"""Properties that hold for any input: idempotent cleaning, bounded counts, partition independence."""

from __future__ import annotations

import pytest
from conftest import AS_OF, assert_same_rows, rows, sf_dir
from pyspark.sql import functions as F

from hirelens.functions import cleaning
from hirelens.operators import curated, reports
from hirelens.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_tables(spark, sf_dir("sf0.01"))


def test_cleaning_is_idempotent(raw):
    c = raw["candidates"]
    once = c.select("candidate_id", cleaning.valid_phone("phone").alias("p"), cleaning.valid_email("email").alias("e"))
    twice = once.select("candidate_id", cleaning.valid_phone("p").alias("p"), cleaning.valid_email("e").alias("e"))
    assert_same_rows(rows(once), rows(twice))
    w = raw["work_experience"]
    cols = list(curated.JOB_TEXT_COLUMNS)
    one = cleaning.fill_blank_columns(w, cols).select("experience_id", *cols)
    two = cleaning.fill_blank_columns(one, cols)
    assert_same_rows(rows(one), rows(two))


def test_counts_and_rates_are_bounded(raw):
    af = curated.applications_final(raw["applications"], AS_OF)
    daily = reports.daily_application_summary(af)
    parts = sum(F.col(c) for c in (
        "accepted_applications", "pending_applications", "rejected_applications", "interview_applications"
    ))
    assert daily.where(parts > F.col("total_applications")).count() == 0
    rate = reports.candidate_success_rate(af, raw["candidates"])
    assert rate.where((F.col("success_rate") < 0) | (F.col("success_rate") > 1)).count() == 0
    assert daily.agg(F.sum("total_applications")).first()[0] == af.count()


def test_row_counts_are_preserved(raw):
    wef = curated.work_experience_final(raw["work_experience"], AS_OF)
    assert wef.count() == raw["work_experience"].select("experience_id").distinct().count()
    assert curated.candidates_final(raw["candidates"], wef, AS_OF).count() == raw["candidates"].count()
    assert curated.education_final(raw["education"]).count() == raw["education"].count()


def test_repartitioned_input_gives_the_same_results(raw):
    shuffled = {name: df.repartition(7) for name, df in raw.items()}

    def build(t):
        wef = curated.work_experience_final(t["work_experience"], AS_OF)
        af = curated.applications_final(t["applications"], AS_OF)
        return [
            wef,
            curated.candidates_final(t["candidates"], wef, AS_OF),
            curated.education_final(t["education"]),
            reports.daily_application_summary(af),
            reports.candidate_success_rate(af, t["candidates"]),
            reports.top_candidates_by_experience(wef),
            reports.applications_per_job_role(af),
            reports.education_levels_by_job_role(af, t["education"]),
        ]

    for a, b in zip(build(raw), build(shuffled)):
        assert_same_rows(rows(a), rows(b))
