"""Pipelines, sinks, incremental maintenance and streams: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import AS_OF, assert_same_rows, rows, sf_dir, shuffle_keys
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import applications, curated, reports
from hirelens.plans import curation, incremental, jobs
from hirelens.sources import sinks
from hirelens.sources.tables import SchemaMismatch, read_raw_tables, read_table
from hirelens.streaming import applications as st


@pytest.fixture(scope="module")
def tiny():
    return sf_dir("sf0.001")


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Roles made up for the test: NULL, '', spaces, non-breaking space, quotes, newline, accents.
    data = [
        (None, 3), ("", 2), (" Lead ", 1), ("Lead ", 4), ('say "hi", ok', 5),
        ("two\nlines", 6), ("Ingénieur", 7), ("lead", 8),
    ]
    schema = jobs.REPORT_SCHEMAS["applications_per_job_role"]
    df = spark.createDataFrame(data, schema)
    path = str(tmp_path / "csv")
    sinks.write_csv_report(df, path)
    sinks.write_csv_report(df, path)
    back = sinks.read_csv_report(spark, path, schema)
    assert_same_rows(rows(back), data)
    assert any(open(os.path.join(path, f)).readline().startswith("job_role") for f in os.listdir(path) if f.endswith(".csv"))


def test_curate_then_report_and_rerun(spark, tiny, tmp_path):
    target = str(tmp_path / "refresh")
    first = {(r[0], r[1]): r[2] for r in curation.curate_then_report(spark, tiny, target, AS_OF).collect()}
    assert len(first) == 9
    second = {(r[0], r[1]): r[2] for r in curation.curate_then_report(spark, tiny, target, AS_OF).collect()}
    assert first == second
    raw = read_raw_tables(spark, tiny)
    assert first[("applications_final", "table")] == raw["applications"].select("application_id").distinct().count()
    stored = spark.read.parquet(f"{target}/curated/work_experience_final")
    assert stored.schema.fieldNames() == schemas.WORK_EXPERIENCE_FINAL.fieldNames()
    summary = spark.read.options(header="true", multiLine="true").csv(f"{target}/reports/daily_application_summary")
    assert summary.count() == first[("daily_application_summary", "report")]


def test_schema_mismatch_stops_before_any_write(spark, tiny, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    for name in ("candidates", "work_experience", "education"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(str(bad / f"{name}.parquet"))
    # applications with a date stored as text: a type the schema does not declare
    spark.read.parquet(f"{tiny}/applications.parquet").withColumn(
        "application_date", F.col("application_date").cast("string")
    ).write.parquet(str(bad / "applications.parquet"))
    target = tmp_path / "out"
    with pytest.raises(SchemaMismatch):
        curation.curate_then_report(spark, str(bad), str(target), AS_OF)
    assert not (target / "reports").exists()
    with pytest.raises(Exception):
        read_table(spark, tiny, "no_such_table")


def test_incremental_append_survives_a_stopped_run(spark, tiny, tmp_path):
    raw = read_table(spark, tiny, "applications")
    ids = sorted(r[0] for r in raw.select("application_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    target = str(tmp_path / "append")
    first = raw.where(F.col("application_id") <= cut1)
    incremental.append_new_applications(spark, first, target, AS_OF)
    second = raw.where(F.col("application_id") <= cut2)
    # a stopped attempt left data for run 2 without committing it
    sinks.write_table(curated.applications_final(second, AS_OF), f"{target}/data/run=2")
    incremental.append_new_applications(spark, second, target, AS_OF)
    incremental.append_new_applications(spark, raw, target, AS_OF)
    incremental.append_new_applications(spark, raw, target, AS_OF)
    got = incremental.read_appended(spark, target)
    assert_same_rows(rows(got), rows(curated.applications_final(raw, AS_OF)))


def test_appended_rows_are_shuffled_by_their_id_alone(spark, tmp_path, monkeypatch):
    written, write = [], incremental.write_table
    monkeypatch.setattr(incremental, "write_table", lambda df, path: written.append(df) or write(df, path))
    data = [(i, 1, "Clerk", AS_OF, None) for i in (1, 2, 2, 3)]
    for n in (3, 4):
        incremental.append_new_applications(spark, spark.createDataFrame(data[:n], schemas.APPLICATIONS), str(tmp_path), AS_OF)
    assert not [keys for df in written for keys in shuffle_keys(df) if "job_role" in keys]
    assert sorted(r.application_id for r in incremental.read_appended(spark, str(tmp_path)).collect()) == [1, 2, 3]


def test_upsert_equals_a_full_rebuild(spark, tiny, tmp_path):
    cands, work = (read_table(spark, tiny, name) for name in ("candidates", "work_experience"))
    target = str(tmp_path / "upsert")
    incremental.write_candidates_final_table(spark, cands, work.where("experience_id % 2 = 0"), target, AS_OF)

    def check(cands, work, as_of, changed):
        n = incremental.upsert_candidates_final(spark, cands, work, target, as_of)
        assert changed(n)
        want = curated.candidates_final(cands, curated.jobs_with_tenure(work, as_of), as_of)
        assert_same_rows(rows(incremental.read_candidates_final_table(spark, target)), rows(want))

    total = cands.count()
    check(cands, work, AS_OF, lambda n: 0 < n < total)
    check(cands, work, AS_OF, lambda n: n == 0)
    # A day later, only those with an ongoing job, or one that ended meanwhile, change.
    ongoing = work.where("end_date IS NULL").select("candidate_id").distinct().count()
    check(cands, work, AS_OF + dt.timedelta(1), lambda n: ongoing * 0.9 < n < ongoing + 20 < total)
    check(cands.where("candidate_id % 10 != 0"), work, AS_OF + dt.timedelta(1), lambda n: 0 < n < total / 5)
    incremental.compact_candidates_final(spark, target)
    check(cands, work, AS_OF + dt.timedelta(1), lambda n: 0 < n < total / 5)


def test_upsert_sees_a_value_that_moves_to_the_next_column(spark, tiny, tmp_path):
    cands = read_table(spark, tiny, "candidates").limit(1)
    cid, day = cands.first().candidate_id, dt.date(2020, 1, 1)
    job = lambda start, end: spark.createDataFrame([(1, cid, "T", "C", start, end, None)], schemas.WORK_EXPERIENCE)
    target = str(tmp_path / "moved")
    incremental.write_candidates_final_table(spark, cands, job(day, None), target, AS_OF)
    assert incremental.read_candidates_final_table(spark, target).first().is_currently_employed == 1
    assert incremental.upsert_candidates_final(spark, cands, job(None, day), target, AS_OF) == 1
    row = incremental.read_candidates_final_table(spark, target).first()
    assert (row.is_currently_employed, row.total_years_experience) == (0, None)


def test_partition_overwrite_replaces_only_given_months(spark, tiny, tmp_path):
    af = curated.applications_final(read_table(spark, tiny, "applications"), AS_OF)
    target = str(tmp_path / "by_month")
    incremental.write_applications_by_month(spark, af, target)
    full = {r[0]: r[1] for r in incremental.stored_month_counts(spark, target).collect()}
    months = sorted(m for m in full if m is not None)
    last = months[-1]
    subset = af.where(F.trunc("application_date", "month") == F.lit(last)).limit(1)
    incremental.write_applications_by_month(spark, subset, target)
    after = {r[0]: r[1] for r in incremental.stored_month_counts(spark, target).collect()}
    assert after[last] == 1
    assert {m: c for m, c in after.items() if m != last} == {m: c for m, c in full.items() if m != last}
    assert None in full


def _write_arrivals(spark, raw, dest, n):
    ids = sorted(r[0] for r in raw.select("application_id").distinct().collect())
    bounds = [ids[i * len(ids) // n] for i in range(n)] + [ids[-1] + 1]
    paths = []
    for i in range(n):
        part = raw.where((F.col("application_id") >= bounds[i]) & (F.col("application_id") < bounds[i + 1]))
        p = os.path.join(dest, f"arrival_{i:02d}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_streams_restart_without_loss_or_repeats(spark, tiny, tmp_path):
    raw = read_table(spark, tiny, "applications")
    # every copy of the first 50 ids arrives again in the last file
    repeats = raw.orderBy("application_id").limit(50)
    staged = tmp_path / "staged"
    staged.mkdir()
    _write_arrivals(spark, raw, str(staged), 4)
    repeats.coalesce(1).write.parquet(str(staged / "arrival_99"))
    src = tmp_path / "src"
    src.mkdir()
    arrivals = sorted(os.listdir(staged))
    out = {k: str(tmp_path / k) for k in ("curated", "roles", "daily", "success")}
    cands = read_table(spark, tiny, "candidates")

    def run():
        for q in (
            st.curated_applications_stream(spark, str(src), out["curated"], out["curated"] + "_ck", AS_OF, 1),
            st.role_counts_stream(spark, str(src), out["roles"], out["roles"] + "_ck", 1),
            st.daily_summary_stream(spark, str(src), out["daily"], out["daily"] + "_ck", 1),
            st.candidate_success_rate_stream(spark, str(src), cands, out["success"], out["success"] + "_ck", 1),
        ):
            q.awaitTermination()

    for phase in (arrivals[:2], arrivals[2:]):
        for a in phase:
            spark.read.parquet(str(staged / a)).write.parquet(str(src / a))
        run()
    af = curated.applications_final(raw, AS_OF)
    assert_same_rows(rows(st.read_row_sink(spark, out["curated"])), rows(af))
    assert_same_rows(rows(st.read_role_counts(spark, out["roles"])), rows(reports.applications_per_job_role(af)))
    assert_same_rows(rows(st.read_daily_summary(spark, out["daily"])), rows(reports.daily_application_summary(af)))
    assert_same_rows(
        rows(st.read_candidate_success_rate(spark, out["success"])),
        rows(reports.candidate_success_rate(af, cands)),
    )


def test_extract_counts(spark, tiny):
    got = {r[0]: (r[1], r[2], r[3]) for r in curation.extract_tables(spark, tiny).collect()}
    assert got["candidates"][2] == 9 and got["applications"][2] == 5
    assert got["work_experience"][2] == 7 and got["education"][2] == 6


def test_as_of_defaults_to_today(spark, tiny):
    row = jobs.application_age_days(spark, tiny).where(F.col("application_date").isNotNull()).first()
    assert row["days_since_application"] == (dt.date.today() - row["application_date"]).days


def test_quarantine_splits_every_table_without_loss(spark, tiny, tmp_path):
    found = jobs.quarantine_invalid_rows(spark, tiny, target=str(tmp_path)).collect()
    for name, raw in read_raw_tables(spark, tiny).items():
        clean, bad = (spark.read.parquet(f"{tmp_path}/{kind}/{name}") for kind in ("clean", "quarantine"))
        reasons = {r[1] for r in found if r[0] == name}
        ids = lambda df: {r[0] for r in df.select(raw.columns[0]).collect()}
        assert ids(bad) == reasons and not ids(clean) & reasons
        assert_same_rows(rows(clean.select(raw.columns).unionByName(bad.select(raw.columns)).distinct()), rows(raw.distinct()))


def test_deduplicated_tables_hold_each_row_once(spark, tiny, tmp_path):
    jobs.dedupe_raw_rows(spark, tiny, target=str(tmp_path / "once"))
    for name, raw in read_raw_tables(spark, tiny).items():
        written = spark.read.parquet(f"{tmp_path}/once/{name}")
        assert_same_rows(rows(written), rows(raw.distinct()))
        written.write.parquet(f"{tmp_path}/again/{name}.parquet")
    again = jobs.dedupe_raw_rows(spark, str(tmp_path / "again"), target=str(tmp_path / "twice")).collect()
    assert all(r.removed == 0 for r in again)


def test_curation_stops_at_the_first_failed_write(spark, tiny, tmp_path):
    target = tmp_path / "curated"
    target.mkdir()
    (target / "blocked").write_text("")
    (target / "candidates_final").symlink_to(target / "blocked" / "nowhere")  # a path that can't be written
    with pytest.raises(Exception):
        curation.curate_all_tables(spark, tiny, str(target), AS_OF)
    assert (target / "work_experience_final").exists()
    assert not (target / "applications_final").exists() and not (target / "education_final").exists()


def test_role_demand_shows_roles_that_vanish(spark):
    """By hand: 'gains' goes from 1 to 2, 'loses' from 2 to 1, and 'gone' from 1 to none."""
    day = dt.date
    counts = [("gains", day(2023, 5, 3), 1), ("gains", day(2024, 5, 9), 2), ("loses", day(2023, 5, 1), 2)]
    counts += [("loses", day(2024, 5, 31), 1), ("gone", day(2023, 5, 8), 1), (None, day(2024, 6, 1), 1)]
    each = [(role, when) for role, when, n in counts for _ in range(n)]
    table = spark.createDataFrame([(i, i, role, when, None) for i, (role, when) in enumerate(each)], schemas.APPLICATIONS)
    found = {(r.job_role, r.month): tuple(r)[2:] for r in applications.role_demand_trend(table).collect()}
    may = day(2024, 5, 1)
    assert {role: found[role, may] for role in ("gains", "loses", "gone")} == {
        "gains": (2, 1, 1),
        "loses": (1, 2, -1),
        "gone": (0, 1, -1),
    }
    assert found[None, day(2024, 6, 1)] == (1, 0, 1) and len(found) == 7


def test_a_far_id_does_not_gather_applications_in_one_range(spark):
    table = spark.range(2000).selectExpr("id as application_id", "date_add(date'2020-01-01', cast(id % 90 as int)) as application_date")
    far = spark.createDataFrame([(10**15, dt.date(2020, 1, 1))], table.schema)
    found = applications.late_arriving_applications(table.unionByName(far)).collect()
    latest, want = None, {}
    for i in [*range(2000), 10**15]:
        own = dt.date(2020, 1, 1) + dt.timedelta(i % 90 if i < 2000 else 0)
        if latest and (latest - own).days > 7:
            want[i] = latest
        latest = max(latest or own, own)
    assert {r.application_id: r.max_seen_date for r in found} == want
