"""Job-history operators: periods, gaps, overlaps, current roles and transitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of
from hirelens.functions import cleaning, dates
from hirelens.operators import ordered
from hirelens.operators.curated import closed_jobs, distinct_by_id


def close_open_periods(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Ongoing jobs end at the as-of date; ``was_open`` marks them."""
    as_of = resolve_as_of(as_of)
    jobs = distinct_by_id(work_experience.select("experience_id", "start_date", "end_date"))
    return jobs.select(
        "experience_id",
        "start_date",
        dates.close_open_end("end_date", as_of).alias("end_date"),
        F.col("end_date").isNull().alias("was_open"),
    )


def job_tenure_years(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each job's length in 365-day years, rounded to one decimal."""
    as_of = resolve_as_of(as_of)
    jobs = distinct_by_id(work_experience.select("experience_id", "start_date", "end_date"))
    return jobs.select(
        "experience_id",
        dates.tenure_years("start_date", dates.close_open_end("end_date", as_of)).alias(
            "number_of_years"
        ),
    )


def employment_gap_days(work_experience_final_df: DataFrame) -> DataFrame:
    """The previous job's end and the gap in days, per job."""
    return work_experience_final_df.select(
        "experience_id", "candidate_id", "prev_end_date", "gap_days_between_jobs"
    )


def latest_job_rows(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every job whose end equals its candidate's latest end; ties are all kept.

    The latest end is aggregated per candidate (combined map-side) and joined
    back on (candidate, end date), so no task orders one candidate's whole
    history.
    """
    jobs = closed_jobs(
        work_experience.select("experience_id", "candidate_id", "job_title", "end_date"), as_of
    ).where(F.col("candidate_id").isNotNull())
    latest = jobs.groupBy("candidate_id").agg(F.max("end_date").alias("end_date"))
    return jobs.join(latest, ["candidate_id", "end_date"], "left_semi").select(
        "candidate_id", "experience_id", "job_title", "end_date"
    )


def current_role_by_candidate(
    work_experience: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Each candidate's latest role and whether they are employed at the as-of date."""
    as_of = resolve_as_of(as_of)
    jobs = closed_jobs(
        work_experience.select(
            "experience_id", "candidate_id", "job_title", "start_date", "end_date"
        ),
        as_of,
    ).where(F.col("candidate_id").isNotNull())
    return (
        jobs.groupBy("candidate_id")
        .agg(
            F.max_by("job_title", F.struct("end_date", "start_date", "experience_id")).alias(
                "current_role"
            ),
            F.max("end_date").alias("latest_end_date"),
        )
        .withColumn(
            "is_currently_employed",
            F.when(F.col("latest_end_date") >= dates.as_of_lit(as_of), 1).otherwise(0),
        )
        .select("candidate_id", "current_role", "latest_end_date", "is_currently_employed")
    )


def degree_year_bounds(education: DataFrame) -> DataFrame:
    """Per candidate: first start year, latest completion year and number of degrees."""
    return (
        education.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.min(cleaning.year_value("start_year")).alias("first_degree_start_year"),
            F.max(cleaning.year_value("completion_year")).alias("highest_degree_completion_year"),
            F.count(F.lit(1)).alias("degree_count"),
        )
    )


def degree_to_first_job_gap(education: DataFrame, work_experience: DataFrame) -> DataFrame:
    """Years from the first completed degree to the first job's start year."""
    grads = (
        education.where(F.col("candidate_id").isNotNull() & F.col("completion_year").isNotNull())
        .groupBy("candidate_id")
        .agg(F.min(cleaning.year_value("completion_year")).alias("first_completion_year"))
    )
    starts = (
        work_experience.where(F.col("candidate_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("candidate_id")
        .agg(F.year(F.min("start_date")).alias("first_job_year"))
    )
    return grads.join(starts, "candidate_id", "inner").select(
        "candidate_id",
        "first_completion_year",
        "first_job_year",
        (F.col("first_job_year") - F.col("first_completion_year")).alias("gap_years"),
    )


# Merged employment periods ---------------------------------------------------


def period_jobs(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Jobs usable as periods: distinct, with a candidate and a start, closed, not reversed."""
    as_of = resolve_as_of(as_of)
    jobs = distinct_by_id(
        work_experience.select("experience_id", "candidate_id", "start_date", "end_date")
    ).where(F.col("candidate_id").isNotNull() & F.col("start_date").isNotNull())
    jobs = jobs.withColumn("end_date", dates.close_open_end("end_date", as_of))
    return jobs.where(F.col("end_date") >= F.col("start_date")).select(
        "experience_id", "candidate_id", "start_date", "end_date"
    )


def label_periods(jobs: DataFrame, adjoin_days: int = 0) -> DataFrame:
    """Each candidate's jobs by start date, numbered by merged period (gaps-and-islands).

    One row for each candidate and start date: the latest end, how many jobs
    start then, and their summed days.
    """
    days = jobs.groupBy("candidate_id", "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("jobs"),
        F.sum(F.datediff("end_date", "start_date")).alias("days"),
    )
    return ordered.number_islands(days, ["candidate_id"], "start_date", "end_date", adjoin_days)


def merged_employment_periods(
    work_experience: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Maximal periods of continuous employment per candidate.

    Jobs cover the half-open range [start, end); jobs that overlap or meet are
    merged.
    """
    labelled = label_periods(period_jobs(work_experience, as_of))
    return labelled.groupBy("candidate_id", "period_no").agg(
        F.min("start_date").alias("period_start"),
        F.max("end_date").alias("period_end"),
        F.sum("jobs").alias("jobs_in_period"),
    ).select("candidate_id", "period_start", "period_end", "jobs_in_period")


def employment_coverage_years(
    work_experience: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Days actually employed (overlaps once) beside summed job days, per candidate."""
    labelled = label_periods(period_jobs(work_experience, as_of))
    periods = labelled.groupBy("candidate_id", "period_no").agg(
        F.datediff(F.max("end_date"), F.min("start_date")).alias("covered"),
        F.sum("days").alias("summed"),
    )
    per = periods.groupBy("candidate_id").agg(
        F.sum("covered").cast("long").alias("covered_days"),
        F.sum("summed").cast("long").alias("summed_days"),
    )
    return per.select(
        "candidate_id",
        "covered_days",
        "summed_days",
        (F.col("summed_days") - F.col("covered_days")).alias("overlap_days"),
        F.round(F.col("covered_days") / F.lit(float(dates.DAYS_PER_YEAR)), 1).alias("covered_years"),
    )


def overlapping_jobs(work_experience: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Pairs of one candidate's jobs whose half-open ranges share at least one day.

    Jobs are binned by the calendar years they touch and joined on
    (candidate, year), so only jobs active in a common year are compared.
    A pair is emitted only in the year holding its first shared day, so each
    overlapping pair appears once.
    """
    jobs = period_jobs(work_experience, as_of).where(F.col("end_date") > F.col("start_date"))
    last_day = F.date_sub("end_date", 1)
    binned = jobs.withColumn(
        "bin", F.explode(F.sequence(F.year("start_date"), F.year(last_day)))
    )
    a = binned.alias("a")
    b = binned.alias("b")
    cond = (
        (F.col("a.candidate_id") == F.col("b.candidate_id"))
        & (F.col("a.bin") == F.col("b.bin"))
        & (F.col("a.experience_id") < F.col("b.experience_id"))
    )
    pairs = a.join(b, cond, "inner")
    first_shared = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    overlap = F.datediff(F.least(F.col("a.end_date"), F.col("b.end_date")), first_shared)
    return pairs.where((overlap >= 1) & (F.year(first_shared) == F.col("a.bin"))).select(
        F.col("a.candidate_id").alias("candidate_id"),
        F.col("a.experience_id").alias("experience_id_a"),
        F.col("b.experience_id").alias("experience_id_b"),
        overlap.alias("overlap_days"),
    )


def monthly_employed_candidates(
    work_experience: DataFrame,
    as_of: dt.date | str | None = None,
    from_month: dt.date | str | None = None,
    to_month: dt.date | str | None = None,
) -> DataFrame:
    """Per month, the candidates holding at least one job on its first day.

    Each candidate's jobs are merged into disjoint day ranges first, so a
    person counts once per month.  Every range then adds +1 at its first
    covered month and -1 after its last one; a running sum over the month
    calendar turns these into counts.  Work grows with the number of ranges,
    not with their length in months.
    """
    as_of = resolve_as_of(as_of)
    first = resolve_as_of(from_month or dt.date(2019, 1, 1)).replace(day=1)
    last = resolve_as_of(to_month or as_of).replace(day=1)
    far = dt.date(9999, 12, 1)
    jobs = (
        distinct_by_id(work_experience.select("experience_id", "candidate_id", "start_date", "end_date"))
        .where(F.col("candidate_id").isNotNull() & F.col("start_date").isNotNull())
        .withColumn("end_date", F.coalesce(F.col("end_date"), F.lit(far).cast("date")))
        .where(F.col("end_date") >= F.col("start_date"))
        .select("experience_id", "candidate_id", "start_date", "end_date")
    )
    # Inclusive day ranges: a job ending on day d and one starting on d + 1 meet.
    labelled = label_periods(jobs, adjoin_days=1)
    periods = labelled.groupBy("candidate_id", "period_no").agg(
        F.min("start_date").alias("s"), F.max("end_date").alias("e")
    )
    first_idx = month_index(F.lit(first))
    last_idx = month_index(F.lit(last))
    m1 = month_index(F.col("s")) + F.when(F.dayofmonth("s") == 1, 0).otherwise(1)
    m2 = month_index(F.col("e"))
    spans = periods.select(
        F.greatest(m1, first_idx).alias("m1"), F.least(m2, last_idx).alias("m2")
    ).where(F.col("m1") <= F.col("m2"))
    events = (
        spans.select(F.col("m1").alias("m"), F.lit(1).alias("d"))
        .unionByName(spans.select((F.col("m2") + 1).alias("m"), F.lit(-1).alias("d")))
        .groupBy("m")
        .agg(F.sum("d").alias("delta"))
    )
    spark = work_experience.sparkSession
    n_months = (last.year * 12 + last.month) - (first.year * 12 + first.month) + 1
    calendar = spark.range(max(n_months, 0)).select(
        (F.col("id") + F.lit(first.year * 12 + first.month - 1)).cast("int").alias("m")
    )
    # The calendar has one row per month of the requested range, so ordering it
    # in a single window partition is bounded by the parameters, not the data.
    counted = calendar.join(events, "m", "left").withColumn(
        "employed_candidates",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
            Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return counted.select(
        F.make_date(
            (F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)
        ).alias("month"),
        F.col("employed_candidates").cast("long").alias("employed_candidates"),
    )


def month_index(d):
    """Months since year 0, so consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def job_title_transitions(work_experience: DataFrame) -> DataFrame:
    """How often each title is followed by each title over a candidate's consecutive jobs."""
    jobs = cleaning.fill_blank_columns(
        distinct_by_id(
            work_experience.select("experience_id", "candidate_id", "job_title", "start_date")
        ).where(F.col("candidate_id").isNotNull()),
        ["job_title"],
    )
    # Each job paired with the previous one of its candidate.
    moves = ordered.previous_value(
        jobs,
        ["candidate_id"],
        "start_date",
        "experience_id",
        "job_title",
        "from_title",
    ).select("candidate_id", "from_title", F.col("job_title").alias("to_title")).where(
        F.col("from_title").isNotNull()
    )
    per_candidate = moves.groupBy("from_title", "to_title", "candidate_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_candidate.groupBy("from_title", "to_title").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("candidates")
    )


def employment_gap_summary(job_gaps: DataFrame) -> DataFrame:
    """Per candidate: jobs, gaps, overlaps and the length of the gaps."""
    gap = F.col("gap_days_between_jobs")
    return (
        job_gaps.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(gap > 0).alias("n_gaps"),
            F.count_if(gap < 0).alias("n_overlaps"),
            F.coalesce(F.max(F.when(gap > 0, gap)), F.lit(0)).alias("longest_gap_days"),
            F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)).cast("long").alias("total_gap_days"),
        )
    )


def company_tenure_stats(jobs: DataFrame) -> DataFrame:
    """Per employer: jobs, people, and mean and median job length in years.

    The median is exact.  Job lengths are rounded to 0.1 year, so each
    company's value histogram stays small even for a very large employer.
    """
    return jobs.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("candidate_id").alias("employees"),
        F.avg("number_of_years").alias("mean_years"),
        F.median("number_of_years").alias("median_years"),
    )


# Seniority words that may open a job title, lowest first; a title opening
# with none of them sits between "junior" and "senior".
SENIORITY_LADDER = ("assistant", "junior", "none", "senior", "lead", "principal")


def seniority_word(title) -> F.Column:
    """The title's opening seniority word (case-insensitive), or 'none'."""
    first = F.split_part(F.trim(F.lower(title)), F.lit(" "), F.lit(1))
    known = [w for w in SENIORITY_LADDER if w != "none"]
    return F.when(first.isin(known), first).otherwise(F.lit("none"))


def seniority_rank(word) -> F.Column:
    expr = None
    for i, w in enumerate(SENIORITY_LADDER):
        expr = F.when(word == w, i) if expr is None else expr.when(word == w, i)
    return expr


def title_seniority_progression(work_experience: DataFrame) -> DataFrame:
    """Per starting seniority level: consecutive job moves and how many went up, stayed or went down.

    Jobs and their order are those of the title transitions (distinct jobs of
    non-null candidates, by start date with NULL first, then id; blank titles
    are 'Unknown').
    """
    jobs = cleaning.fill_blank_columns(
        distinct_by_id(
            work_experience.select("experience_id", "candidate_id", "job_title", "start_date")
        ).where(F.col("candidate_id").isNotNull()),
        ["job_title"],
    ).withColumn("_level", seniority_word(F.col("job_title")))
    moves = ordered.previous_value(
        jobs,
        ["candidate_id"],
        "start_date",
        "experience_id",
        "_level",
        "from_level",
    ).where(F.col("from_level").isNotNull())
    step = seniority_rank(F.col("_level")) - seniority_rank(F.col("from_level"))
    return (
        moves.groupBy("from_level")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count_if(step > 0).alias("up"),
            F.count_if(step == 0).alias("same"),
            F.count_if(step < 0).alias("down"),
        )
        .withColumn("share_up", F.col("up") / F.col("moves"))
    )
