"""Text analytics over job titles and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import text
from hirelens.operators.curated import distinct_by_id


def normalized_title_counts(work_experience: DataFrame) -> DataFrame:
    """Jobs per title after removing differences of case, spacing and Unicode form.

    Jobs are first counted per raw title (with map-side combining); only the
    distinct raw titles pass through the Python normaliser.
    """
    per_title = (
        distinct_by_id(work_experience.select("experience_id", "job_title"))
        .where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = per_title.withColumn("normalized_title", text.normalized_text("job_title"))
    return (
        keyed.where(F.col("normalized_title") != "")
        .groupBy("normalized_title")
        .agg(F.sum("n").alias("jobs"), F.count(F.lit(1)).alias("spellings"))
    )


def description_term_counts(work_experience: DataFrame) -> DataFrame:
    """Occurrences of every term across job descriptions, and how many descriptions hold it.

    Each description gives all its terms and, beside them, each of them once, so both
    numbers come from one aggregation by term.  It combines map-side and holds no more
    than the vocabulary.
    """
    docs = distinct_by_id(work_experience.select("experience_id", "description")).where(
        F.col("description").isNotNull() & (F.col("description") != "")
    )
    one, none = F.lit(1), F.lit(0)
    both = F.array(
        F.struct(F.col("terms"), one.alias("occurrences"), none.alias("documents")),
        F.struct(F.array_distinct("terms").alias("terms"), none.alias("occurrences"), one.alias("documents")),
    )
    return (
        docs.select(text.terms(F.col("description")).alias("terms"))
        .select(F.inline(both))
        .select(F.explode("terms").alias("term"), "occurrences", "documents")
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    )
