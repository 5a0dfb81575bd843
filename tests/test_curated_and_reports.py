"""The curated tables and reports agree with their expected-result SQL on real and odd inputs."""

from __future__ import annotations

import pytest
from conftest import AS_OF, assert_same_rows, duck, rows

from hirelens.operators import curated_sql, reports_sql
from hirelens.plans import jobs

CASES = [
    ("work_experience_final", curated_sql.WORK_EXPERIENCE_FINAL, False),
    ("candidates_final", curated_sql.CANDIDATES_FINAL, False),
    ("applications_final", curated_sql.APPLICATIONS_FINAL, False),
    ("education_final", curated_sql.EDUCATION_FINAL, False),
    ("daily_application_summary", reports_sql.DAILY_APPLICATION_SUMMARY, True),
    ("candidate_success_rate", reports_sql.CANDIDATE_SUCCESS_RATE, False),
    ("top_10_candidates_by_experience", reports_sql.TOP_10_CANDIDATES_BY_EXPERIENCE, True),
    ("applications_per_job_role", reports_sql.APPLICATIONS_PER_JOB_ROLE, True),
    ("education_levels_by_job_role", reports_sql.EDUCATION_LEVELS_BY_JOB_ROLE, True),
]


def _run(spark, name, data_dir):
    fn = getattr(jobs, name)
    if name == "education_final":
        return fn(spark, data_dir)
    return fn(spark, data_dir, as_of=AS_OF)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, dataset, name, sql, ordered):
    data_dir = request.getfixturevalue(dataset)
    got = rows(_run(spark, name, data_dir))
    want = duck(data_dir, curated_sql.render(sql, AS_OF))
    assert_same_rows(got, want, ordered=ordered)


def test_curated_row_counts(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/work_experience.parquet")
    wef = jobs.work_experience_final(spark, sf001, as_of=AS_OF)
    assert wef.count() == raw.select("experience_id").distinct().count()
    cands = spark.read.parquet(f"{sf001}/candidates.parquet")
    assert jobs.candidates_final(spark, sf001, as_of=AS_OF).count() == cands.count()
