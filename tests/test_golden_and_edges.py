"""Small hand-built tables: four candidates with reports worked out by hand, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens import schemas
from hirelens.operators import careers, curated, reports

D = dt.date.fromisoformat
AS_OF = D("2024-07-01")

# Made up for the test.  Job lengths by hand: 730 and 717 days (2.0 + 2.0 years),
# 3652 days (10.0), 365 and 182 days (1.0 + 0.5); candidate 4 never had a job.
JOBS = [
    (1, "2020-07-01", "2022-07-01"),
    (1, "2022-07-15", None),
    (2, "2013-01-01", "2023-01-01"),
    (3, "2021-01-01", "2022-01-01"),
    (3, "2024-01-01", None),
]
DEGREES = [(1, "MSc Finance"), (2, "PhD Biology"), (2, "BSc Biology"), (3, "Diploma of Nursing")]
APPLICATIONS = [
    (1, "Teacher", "2024-03-05", "Accepted"),
    (1, "Teacher", "2024-03-05", "Rejected"),
    (2, "Teacher", "2024-03-05", "Pending"),
    (2, "Nurse", "2024-04-10", "Interview"),
    (3, "Nurse", "2024-04-10", None),
    (4, "Teacher", "2024-05-01", "Accepted"),
]


@pytest.fixture(scope="module")
def example(spark):
    people = [(i, f"Person {i}", *["x"] * 7) for i in (1, 2, 3, 4)]
    jobs = [(i, c, "Title", "Firm", D(s), D(e) if e else None, "duties") for i, (c, s, e) in enumerate(JOBS)]
    degrees = [(i, c, name, "College", D("2005-01-01"), D("2009-01-01")) for i, (c, name) in enumerate(DEGREES)]
    applications = [(i, c, role, D(day), status) for i, (c, role, day, status) in enumerate(APPLICATIONS)]
    return {
        "candidates": spark.createDataFrame(people, schemas.CANDIDATES),
        "jobs": curated.jobs_with_tenure(spark.createDataFrame(jobs, schemas.WORK_EXPERIENCE), AS_OF),
        "education": spark.createDataFrame(degrees, schemas.EDUCATION),
        "applications": curated.applications_final(spark.createDataFrame(applications, schemas.APPLICATIONS), AS_OF),
    }


def test_daily_summary(example):
    """Total, accepted, pending, rejected and interviewed applications of each day."""
    found = reports.daily_application_summary(example["applications"]).collect()
    assert [tuple(r) for r in found] == [
        (D("2024-03-05"), 3, 1, 1, 1, 0),
        (D("2024-04-10"), 2, 0, 0, 0, 1),
        (D("2024-05-01"), 1, 1, 0, 0, 0),
    ]


def test_success_rate(example):
    found = reports.candidate_success_rate(example["applications"], example["candidates"]).collect()
    assert {r[0]: tuple(r)[2:] for r in found} == {1: (2, 1, 0.5), 2: (2, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 1, 1.0)}


def test_top_candidates_by_experience(example):
    found = reports.top_candidates_by_experience(example["jobs"], 10).collect()
    assert [tuple(r) for r in found] == [(2, 10.0), (1, 4.0), (3, 1.5)]


def test_applications_per_role(example):
    found = reports.applications_per_job_role(example["applications"]).collect()
    assert [tuple(r) for r in found] == [("Teacher", 4), ("Nurse", 2)]


def test_education_levels_by_role(example):
    """Candidate 4, who has no degree, counts as 'Other'."""
    found = reports.education_levels_by_job_role(example["applications"], example["education"]).collect()
    assert [tuple(r) for r in found] == [
        ("Nurse", "Bachelor", 1),
        ("Nurse", "Doctorate", 1),
        ("Nurse", "Other", 1),
        ("Teacher", "Bachelor", 1),
        ("Teacher", "Doctorate", 1),
        ("Teacher", "Master", 1),
        ("Teacher", "Other", 1),
    ]


# Edge cases ---------------------------------------------------------------------

EDGE_AS_OF = D("2024-02-01")


def _jobs(spark, rows):
    return spark.createDataFrame(rows, schemas.WORK_EXPERIENCE)


def test_employment_flag_and_ties(spark):
    work = _jobs(
        spark,
        [
            (1, 1, "A", "X", D("2020-01-01"), D("2024-01-31"), None),
            (2, 2, "A", "X", D("2020-01-01"), D("2024-02-01"), None),
            (3, 3, "A", "X", D("2020-01-01"), None, None),
            # two ongoing jobs: the later start wins
            (4, 4, "Old", "X", D("2020-01-01"), None, None),
            (5, 4, "New", "X", D("2022-01-01"), None, None),
            # a fixed-term end after the as-of date outranks an ongoing job
            (6, 5, "Open", "X", D("2020-01-01"), None, None),
            (7, 5, "Contract", "X", D("2021-01-01"), D("2025-01-01"), None),
        ],
    )
    got = {r[0]: (r[1], r[3]) for r in careers.current_role_by_candidate(work, EDGE_AS_OF).collect()}
    assert got[1][1] == 0 and got[2][1] == 1 and got[3][1] == 1
    assert got[4][0] == "New"
    assert got[5][0] == "Contract"
    latest = careers.latest_job_rows(work, EDGE_AS_OF).where("candidate_id = 4").count()
    assert latest == 2


def test_candidate_without_jobs(spark):
    cands = spark.createDataFrame([(9, "N", None, None, None, None, None, None, None)], schemas.CANDIDATES)
    wef = curated.work_experience_final(_jobs(spark, []), EDGE_AS_OF)
    row = curated.candidates_final(cands, wef, EDGE_AS_OF).first()
    assert row["is_currently_employed"] == 0
    assert row["total_years_experience"] is None and row["current_role"] is None
    assert row["job_changes"] is None and row["average_time_per_role"] is None
    assert row["email"] == "Unknown" and row["phone"] == "Unknown"


def test_short_jobs_round_to_zero_and_gaps(spark):
    work = _jobs(
        spark,
        [
            (1, 1, "A", "X", D("2020-01-01"), D("2020-01-19"), None),
            (2, 1, "A", "X", D("2020-02-01"), D("2020-02-19"), None),
            (3, 1, "A", "X", D("2020-03-01"), D("2020-03-19"), None),
            (4, 2, "A", "X", D("2020-01-01"), D("2020-12-31"), None),
            (5, 2, "A", "X", D("2020-06-01"), D("2020-06-30"), None),
            (6, 2, "A", "X", D("2021-01-01"), None, None),
        ],
    )
    wef = curated.work_experience_final(work, EDGE_AS_OF)
    years = {r[0]: r[1] for r in wef.select("experience_id", "number_of_years").collect()}
    assert years[1] == years[2] == years[3] == 0.0
    top = dict(tuple(r) for r in reports.top_candidates_by_experience(wef, 10).collect())
    assert top[1] == 0.0
    gaps = {r[0]: r[1] for r in wef.where("candidate_id = 2").select("experience_id", "gap_days_between_jobs").collect()}
    assert gaps == {4: 0, 5: -213, 6: 185}


def test_average_time_per_role_rounding(spark):
    rows, eid = [], 0
    # 2.3 years over 4 jobs and 0.3 years over 12 jobs
    for cid, n, days in ((1, 4, [219, 219, 219, 183]), (2, 12, [0] * 11 + [110])):
        for i in range(n):
            eid += 1
            start = D("2000-01-01") + dt.timedelta(days=400 * i)
            rows.append((eid, cid, "T", "C", start, start + dt.timedelta(days=days[i]), None))
    wef = curated.work_experience_final(_jobs(spark, rows), EDGE_AS_OF)
    cands = spark.createDataFrame(
        [(c, "N", None, None, None, None, None, None, None) for c in (1, 2)], schemas.CANDIDATES
    )
    got = {r[0]: (r[1], r[2]) for r in curated.candidates_final(cands, wef, EDGE_AS_OF).select(
        "candidate_id", "total_years_experience", "average_time_per_role").collect()}
    assert got[1] == (2.3, 0.58)
    assert got[2] == (0.3, 0.02)


def test_contact_validation(spark):
    from pyspark.sql import functions as F

    from hirelens.functions import cleaning

    phones = ["123-4567", "1234567", None, "123-4567\n", "123-4567\n\n", "١٢٣-٤٥٦٧"]
    emails = ["a.b+c@x.org", "a@x", "a@x.c", "a@", "A@B.CO\n", "a@@x.org", "é@x.org", " a@x.org"]
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    assert [r[0] for r in df.select(cleaning.valid_phone(F.col("phone"))).collect()] == [
        "123-4567", "Unknown", "Unknown", "123-4567\n", "Unknown", "Unknown"]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    assert [r[0] for r in df.select(cleaning.valid_email(F.col("email"))).collect()] == [
        "a.b+c@x.org", "Unknown", "Unknown", "Unknown", "A@B.CO\n", "Unknown", "Unknown", "Unknown"]


def test_status_counts_are_exact_and_never_null(spark):
    apps = spark.createDataFrame(
        [(1, 1, "R", D("2024-01-01"), "Accepted"), (2, 1, "R", D("2024-01-01"), "accepted"),
         (3, 1, "R", D("2024-01-01"), None), (3, 1, "R", D("2024-01-01"), None)],
        schemas.APPLICATIONS,
    )
    r = reports.daily_application_summary(curated.applications_final(apps, EDGE_AS_OF)).first()
    assert tuple(r)[1:] == (3, 1, 0, 0, 0)


def test_levels_multiple_degrees_and_other(spark):
    apps = spark.createDataFrame(
        [(1, 1, "R", D("2024-01-01"), "Pending"), (2, 1, "R", D("2024-01-02"), "Pending"),
         (3, 2, "R", D("2024-01-01"), "Pending"), (4, 3, "R", D("2024-01-01"), "Pending"),
         (5, 4, "R", D("2024-01-01"), "Pending")],
        schemas.APPLICATIONS,
    )
    edu = spark.createDataFrame(
        [(1, 1, "BSc A", None, None, None), (2, 1, "BSc B", None, None, None), (3, 1, "PhD C", None, None, None),
         (4, 2, "BA History", None, None, None), (5, 3, "bsc Maths", None, None, None)],
        schemas.EDUCATION,
    )
    out = [tuple(r) for r in reports.education_levels_by_job_role(apps, edu).collect()]
    assert out == [("R", "Bachelor", 1), ("R", "Doctorate", 1), ("R", "Other", 3)]


def test_year_bounds_ignore_null_candidates(spark):
    edu = spark.createDataFrame(
        [(1, None, "BSc", None, D("2010-01-01"), D("2013-01-01")),
         (2, None, "MSc", None, D("2014-01-01"), D("2015-01-01")),
         (3, 7, "BSc", "", None, D("2020-01-01"))],
        schemas.EDUCATION,
    )
    out = {r["education_id"]: r for r in curated.education_final(edu).collect()}
    assert out[1]["first_degree_start_year"] is None and out[2]["highest_degree_completion_year"] is None
    assert out[3]["start_year"] is None and out[3]["time_to_degree_completion"] is None
    assert out[3]["highest_degree_completion_year"] == 2020 and out[3]["institution"] == "Unknown"


def test_candidates_final_ties(spark):
    work = _jobs(
        spark,
        [
            (1, 1, "A", "X", D("2020-01-01"), None, None),
            (2, 1, "B", "X", D("2022-01-01"), None, None),
        ],
    )
    cands = spark.createDataFrame([(1, "N", None, None, None, None, None, None, None)], schemas.CANDIDATES)
    wef = curated.work_experience_final(work, EDGE_AS_OF)
    one = curated.candidates_final(cands, wef, EDGE_AS_OF).collect()
    assert [r["current_role"] for r in one] == ["B"]
    kept = curated.candidates_final(cands, wef, EDGE_AS_OF, ties="keep").collect()
    assert sorted(r["current_role"] for r in kept) == ["A", "B"]
    assert all(r["job_changes"] == 2 for r in kept)
