"""Date arithmetic over periods and dated facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def as_of_lit(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def close_open_end(end: Column | str, as_of: dt.date) -> Column:
    """An open period (NULL end) ends at the as-of date."""
    e = F.col(end) if isinstance(end, str) else end
    return F.coalesce(e, as_of_lit(as_of))


def tenure_years(start: Column | str, end: Column | str, digits: int = 1) -> Column:
    """Days from start to end over 365, rounded half up; NULL when either end is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.round(F.datediff(e, s) / F.lit(float(DAYS_PER_YEAR)), digits)


def age_days(date: Column | str, as_of: dt.date) -> Column:
    """Whole days from ``date`` to the as-of date; negative for future dates."""
    d = F.col(date) if isinstance(date, str) else date
    return F.datediff(as_of_lit(as_of), d)


def gap_days(prev_end: Column | str, start: Column | str) -> Column:
    """Days from the previous end to this start; 0 without a previous period."""
    p = F.col(prev_end) if isinstance(prev_end, str) else prev_end
    s = F.col(start) if isinstance(start, str) else start
    return F.when(p.isNull(), F.lit(0)).otherwise(F.datediff(s, p))


def month_start(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")
