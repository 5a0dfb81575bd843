"""Search over job descriptions, ranked by BM25."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.functions import text
from hirelens.operators.curated import distinct_by_id

QUERIES = ("sales dashboards", "patient scheduling for two hospitals", "migrated backup procedures")

#: How soon repeats of a term stop adding to the score, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def description_search(work_experience: DataFrame, queries: Sequence[str] = QUERIES, k: int = 10) -> DataFrame:
    """For each query, the ``k`` candidates whose job descriptions fit best: (query, rank, candidate_id, score).

    A candidate's document is the text of all their jobs.  Descriptions are read once:
    of each job, only its number of terms and those terms stay that a query asks for.
    """
    spark = work_experience.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(text.terms(F.col("query")))).alias("term")
    )
    wanted = [r.term for r in asked.select("term").distinct().collect()]
    jobs = distinct_by_id(work_experience.select("experience_id", "candidate_id", "description"))
    found = text.terms(F.col("description"))
    jobs = stored(
        jobs.where("candidate_id IS NOT NULL AND description IS NOT NULL")
        .select("candidate_id", found.alias("terms"))
        .where(F.size("terms") > 0)
        .select("candidate_id", F.size("terms").alias("n"), F.filter("terms", lambda t: t.isin(wanted)).alias("hits")),
        "search-terms",
    )
    lengths = jobs.groupBy("candidate_id").agg(F.sum("n").alias("length"))
    documents, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    hits = jobs.select("candidate_id", F.explode("hits").alias("term"))
    hits = hits.groupBy("term", "candidate_id").agg(F.count(F.lit(1)).alias("f"))
    holding = hits.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (documents - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    scores = (
        asked.join(hits, "term")
        .join(holding, "term")
        .join(lengths, "candidate_id")
        .groupBy("query", "candidate_id")
        .agg(F.round(F.sum(rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + damping)), 6).alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "candidate_id")
    ranked = scores.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "candidate_id", "score")
