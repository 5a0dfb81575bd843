"""Ordered per-key operators whose tasks stay small however many rows a key has.

A window per key sorts all rows of a key in one task.  These operators first
reduce each key to one row per calendar day, so what is ordered in one place has no
more rows than there are days, and what remains is ordered within a day.  All keys
are treated alike and nothing runs before the result is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_DAY = -(2**31)


def previous_value(
    df: DataFrame, keys: Sequence[str], order_date: str, tiebreak: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key, ordered by
    ``order_date`` (NULL first) then ``tiebreak``; NULL for a key's first row.

    The first row of a day takes the last row of the nearest earlier day.
    ``keys`` must not be NULL.
    """
    dated = df.withColumn("_day", F.coalesce(F.unix_date(order_date), F.lit(NO_DAY)))
    within = Window.partitionBy(*keys, "_day").orderBy(tiebreak)
    across = Window.partitionBy(*keys).orderBy("_day")
    last = (
        dated.groupBy(*keys, "_day")
        .agg(F.max_by(value, tiebreak).alias("_last"))
        .select(*keys, "_day", F.lag("_last").over(across).alias("_before"))
    )
    ranked = dated.withColumns({"_inner": F.lag(value).over(within), "_n": F.row_number().over(within)})
    return (
        ranked.join(last, [*keys, "_day"])
        .withColumn(out, F.when(F.col("_n") == 1, F.col("_before")).otherwise(F.col("_inner")))
        .select(*df.columns, out)
    )


def number_islands(
    days: DataFrame, keys: Sequence[str], start: str, end: str, adjoin_days: int = 0, out: str = "period_no"
) -> DataFrame:
    """Number the merged periods of each key (gaps and islands).

    ``days`` has one row for each key and start date, with the latest end of the
    periods that start then.  A period opens when it starts more than
    ``adjoin_days`` after the latest end of all that started earlier.
    """
    ordered = Window.partitionBy(*keys).orderBy(start)
    latest = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.datediff(F.col(start), latest) > adjoin_days)
    return (
        days.withColumn("_opens", F.when(opens, 1).otherwise(0))
        .withColumn(out, F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_opens")
    )
