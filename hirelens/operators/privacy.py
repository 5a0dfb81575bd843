"""Release of candidate profiles in which nobody can be singled out (k-anonymity)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import cleaning

TRAITS = ("years", "degrees")
REST = "OTHER"

#: Rows that one counted row is written out to at a time, before they are dealt to all tasks.
COPIES = 1 << 14


def trait_counts(candidates_final_df: DataFrame, education: DataFrame, applications: DataFrame) -> DataFrame:
    """How many candidates share each country, years of experience, degrees, employment and success: column n."""
    degrees = education.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("degrees"))
    accepted = applications.where("status = 'Accepted'").select("candidate_id", F.lit(True).alias("accepted")).distinct()
    country = F.upper(cleaning.strip_space(F.col("country")))
    return (
        candidates_final_df.join(degrees, "candidate_id", "left")
        .join(accepted, "candidate_id", "left")
        .groupBy(
            F.when(country != "", country).otherwise("UNKNOWN").alias("country"),
            F.coalesce("total_years_experience", F.lit(0.0)).alias("years"),
            F.coalesce("degrees", F.lit(0)).alias("degrees"),
            "is_currently_employed",
            F.coalesce("accepted", F.lit(False)).alias("ever_accepted"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def best_cut(values: np.ndarray, n: np.ndarray, k: int) -> tuple[int, float] | None:
    """(people in the smaller part, largest value of the lower part) of the most even cut, or None.

    Both parts must hold at least ``k`` people; those with equal values stay together.
    """
    own, at = np.unique(values, return_inverse=True)
    below = np.bincount(at, n).cumsum()[:-1].astype(np.int64)
    smaller = np.minimum(below, n.sum() - below)
    if not len(own[1:]) or smaller.max() < k:
        return None
    best = int(smaller.argmax())
    return int(smaller[best]), float(own[best])


def number_groups(traits: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """The group of each row of ``traits``, which ``n`` people share: halved until no cut leaves k on both sides."""
    groups, waiting, made = np.zeros(len(n), np.int64), [np.arange(len(n))], 0
    while waiting:
        own = waiting.pop()
        cuts = [(cut, t) for t in range(traits.shape[1]) if (cut := best_cut(traits[own, t], n[own], k))]
        if not cuts:
            groups[own], made = made, made + 1
            continue
        (_, value), trait = max(cuts, key=lambda c: c[0][0])
        low = traits[own, trait] <= value
        waiting += [own[low], own[~low]]
    return groups


def _generalise(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def ranges(cells: pd.DataFrame) -> pd.DataFrame:
        group = number_groups(cells[list(TRAITS)].to_numpy(float), cells["n"].to_numpy(), k)
        for trait in TRAITS:
            by_group = cells[trait].groupby(group)
            cells[f"{trait}_from"], cells[f"{trait}_to"] = by_group.transform("min"), by_group.transform("max")
        return cells.drop(columns=list(TRAITS))

    return ranges


def anonymised_candidates(counts: DataFrame, k: int = 10) -> DataFrame:
    """One row per candidate, with ranges of traits that at least ``k`` candidates of the country share.

    ``counts`` are those of :func:`trait_counts`.  People are grouped as counts of equal
    traits, so a country's task grows with its distinct traits and not with its people, and
    the rows written out at the end bear no relation to any candidate's id.  Countries with
    fewer than ``k`` people are taken together, and left out if that is still too few.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    people = F.sum("n").over(Window.partitionBy("country"))
    shared = (
        counts.withColumn("people", people)
        .withColumn("country", F.when(F.col("people") < k, REST).otherwise(F.col("country")))
        .withColumn("people", people)
        .where(F.col("people") >= k)
        .drop("people")
    )
    schema = "country string, is_currently_employed int, ever_accepted boolean, n long"
    schema += ", years_from double, years_to double, degrees_from long, degrees_to long"
    grouped = shared.groupBy("country").applyInPandas(_generalise(k), schema)
    # Large counts are split and dealt out before they become rows.
    parts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES).cast("long"))
    dealt = grouped.withColumn("at", F.explode(parts)).repartition("country", "years_from", "degrees_from", "at")
    copies = F.array_repeat(F.lit(0), F.least(F.lit(COPIES), F.col("n") - F.col("at")).cast("int"))
    return dealt.withColumn("copy", F.explode(copies)).select(
        *("country", "years_from", "years_to", "degrees_from", "degrees_to", "is_currently_employed", "ever_accepted")
    )
