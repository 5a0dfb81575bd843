"""Career paths that many candidates share."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.functions import text
from hirelens.operators.curated import distinct_by_id

#: Paths may have any length.
ANY_LENGTH = 2**31 - 1


def title_sequences(work_experience: DataFrame) -> DataFrame:
    """(candidate_id, titles): the normalised titles of each candidate's jobs in the order they began."""
    jobs = distinct_by_id(
        work_experience.select("experience_id", "candidate_id", "job_title", "start_date")
    ).dropna()
    titles = jobs.select("job_title").distinct().withColumn("title", text.normalized_text("job_title"))
    jobs = jobs.join(titles.where("title != ''"), "job_title")
    order = F.array_sort(F.collect_list(F.struct("start_date", "experience_id", "title")))
    return jobs.groupBy("candidate_id").agg(order["title"].alias("titles"))


def frequent_career_paths(
    work_experience: DataFrame, min_share: float = 0.001, min_candidates: int = 5
) -> DataFrame:
    """Sequences of two or more titles that enough candidates held one after another: (path, candidates, share).

    Other jobs may lie in between.  The search is Spark's PrefixSpan, which extends
    frequent paths only and splits its work by what they start with.
    """
    careers = stored(title_sequences(work_experience), "title-sequences")
    total = careers.count()
    # The share is compared exactly below; half a candidate less keeps rounding out of the search.
    least = max(min_candidates, math.floor(min_share * total), 1) - 0.5
    search = PrefixSpan(
        minSupport=min(1.0, least / max(total, 1)), maxPatternLength=ANY_LENGTH, sequenceCol="steps"
    )
    steps = careers.select(F.transform("titles", lambda t: F.array(t)).alias("steps"))
    share = F.col("freq") / F.lit(max(total, 1))
    return (
        search.findFrequentSequentialPatterns(steps)
        .where((F.size("sequence") > 1) & (F.col("freq") >= min_candidates) & (share >= min_share))
        .select(F.flatten("sequence").alias("path"), F.col("freq").alias("candidates"), share.alias("share"))
    )
