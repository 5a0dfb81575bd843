"""Forecast of the days that new requisitions take to fill, from filled and from open ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import resolve_as_of, stored
from hirelens.functions import cleaning, dates
from hirelens.operators.graph import look_up
from hirelens.operators.hiring import requisition_time_to_fill

#: Text columns whose own speed of filling is learned.
GROUPS = ("job_role", "company_name")
FEATURES = ("size", "since", *GROUPS)

#: Filled requisitions of average speed that every role and company starts with, so that a few don't say much.
PRIOR = 20.0


def described(requisitions: DataFrame) -> DataFrame:
    """What is known of a requisition on its first day, for those that want anybody."""
    clean: dict[str, Column] = {c: F.lower(cleaning.strip_space(F.coalesce(c, F.lit("")))) for c in GROUPS}
    return requisitions.where("opened_on IS NOT NULL AND openings >= 1").select(
        "requisition_id",
        "opened_on",
        F.log("openings").alias("size"),
        (F.datediff("opened_on", F.lit("2000-01-01").cast("date")) / dates.DAYS_PER_YEAR).alias("since"),
        *[c.alias(name) for name, c in clean.items()],
    )


def watched_before(
    requisitions: DataFrame, links: DataFrame, status_changes: DataFrame, cutoff: dt.date
) -> DataFrame:
    """(requisition_id, days, filled): how long each was watched before ``cutoff``, and whether it was filled by then.

    One that closed unfilled, or was still open, tells only that it takes longer.
    """
    end = dates.as_of_lit(cutoff)
    known = requisition_time_to_fill(requisitions, links, status_changes.where(F.col("changed_at") < end))
    closed = requisitions.select("requisition_id", "closed_on")
    # least() passes over a missing closing day.
    days = F.datediff(F.coalesce("filled_on", F.least("closed_on", end)), "opened_on")
    filled = F.col("filled_on").isNotNull()
    return (
        known.where(F.col("opened_on") < end)
        .join(closed, "requisition_id")
        .select("requisition_id", F.greatest(days, F.lit(0)).alias("days"), filled.cast("double").alias("filled"))
        .where("filled = 1 OR days > 0")
    )


def time_to_fill_forecast(
    requisitions: DataFrame,
    links: DataFrame,
    status_changes: DataFrame,
    cutoff: dt.date | str = dt.date(2025, 1, 1),
) -> DataFrame:
    """(requisition_id, expected_days) of the requisitions opened on or after ``cutoff``.

    A Weibull survival regression learns from everything dated before the cutoff.
    Its inputs are the openings, the opening day, and how fast the role and the
    company filled their requisitions so far.  Where none was filled before the
    cutoff, the forecast is the longest time that one was watched, or 0.
    """
    cutoff = resolve_as_of(cutoff)
    watched = watched_before(requisitions, links, status_changes, cutoff)
    asked = stored(described(requisitions).join(watched, "requisition_id", "left"), "requisitions-watched")
    is_new = F.col("opened_on") >= dates.as_of_lit(cutoff)
    filled, days, longest = asked.agg(F.sum("filled"), F.sum(F.col("days") + 1), F.max("days")).first()
    if not filled:
        return asked.where(is_new).select("requisition_id", F.lit(float(longest or 0)).alias("expected_days"))

    rows = asked
    for name in GROUPS:
        own_filled, own_days = (F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("filled"), F.col("days") + 1))
        speed = (own_filled + PRIOR) / (own_days + PRIOR * days / filled)
        speeds = asked.groupBy(F.col(name).alias("node")).agg(F.log(speed).alias("label"))
        # One company may have opened a third of all requisitions.
        rows = look_up(rows, name, "requisition_id", speeds, "speed").drop(name).withColumnRenamed("speed", name)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    # A requisition can be filled on its first day, and the model needs times above 0.
    examples = rows.where("days IS NOT NULL").select("features", "filled", (F.col("days") + 1.0).alias("label"))
    model = AFTSurvivalRegression(censorCol="filled").fit(examples)
    mean = F.col("prediction") * math.gamma(1 + model.scale) - 1
    return model.transform(rows.where(is_new)).select(
        "requisition_id", F.greatest(mean, F.lit(0.0)).alias("expected_days")
    )
