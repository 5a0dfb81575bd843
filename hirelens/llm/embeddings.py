"""Near-duplicate embeddings: exact cosine links within each label, compared tile by tile.

Vectors are turned into the directions in which all of them vary most.  Two tiles
are then compared a few leading directions at a time: what the others can still add
is bounded by the norms of the rest, and a pair is dropped as soon as it cannot
reach the threshold any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged
from hirelens.operators.graph import connected_components

#: Vectors of one tile, and of the blocks that it is compared in.
TILE = 8192
BLOCK = 512

#: Room for rounding in the bound that drops pairs; the threshold itself has none.
EPSILON = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(a: np.ndarray, b: np.ndarray, threshold: float, stages: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors with a[i] @ b[j] >= threshold, leading dimensions first."""
    first = stages[0]
    rest = lambda x, k: np.sqrt(np.maximum(1 - (x[:, :k] ** 2).sum(axis=1), 0)) if k < x.shape[1] else np.zeros(len(x))
    so_far = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(so_far + np.outer(rest(a, first), rest(b, first)) >= threshold - EPSILON)
    value = so_far[i, j]
    for k, upto in zip(stages, stages[1:]):
        value = value + np.einsum("ij,ij->i", a[i, k:upto], b[j, k:upto])
        keep = value + rest(a, upto)[i] * rest(b, upto)[j] >= threshold - EPSILON
        i, j, value = i[keep], j[keep], value[keep]
    near = value >= threshold
    return i[near], j[near]


def compare_tiles(
    vectors: np.ndarray, copies: np.ndarray, tile: np.ndarray, threshold: float
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """(links of each vector, pairs that connect what is linked) for one tile or two.

    Of two tiles, only pairs across them are compared.  Both are walked through in
    order of the leading direction, in which linked vectors lie close together.
    """
    by = np.lexsort((vectors[:, 0], tile))
    own = [by[tile[by] == t] for t in np.unique(tile)]
    left, right = own[0], own[-1]
    links, joined, pairs = np.zeros(len(vectors), np.int64), np.arange(len(vectors)), []
    rank = np.empty(len(by), np.int64)
    rank[by] = np.arange(len(by))
    dim = vectors.shape[1]
    stages = sorted({min(dim, k) for k in (8, 32, dim)})
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + EPSILON
    lead = vectors[right, 0]
    for at in range(0, len(left), BLOCK):
        rows = left[at : at + BLOCK]
        start = np.searchsorted(lead, vectors[rows[0], 0] - reach)
        stop = np.searchsorted(lead, vectors[rows[-1], 0] + reach, "right")
        for to in range(max(start, at) if len(own) == 1 else start, stop, BLOCK):
            others = right[to : min(to + BLOCK, stop)]
            i, j = linked(vectors[rows], vectors[others], threshold, stages)
            i, j = rows[i], others[j]
            if len(own) == 1:  # each pair of one tile once, and no vector with itself
                once = rank[i] < rank[j]
                i, j = i[once], j[once]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while len(i):
                apart = joined[i] != joined[j]
                i, j = i[apart], j[apart]
                if not len(i):
                    break
                # Join two groups, and drop the pairs that this connects as well.
                pairs.append((i[0], j[0]))
                joined[joined == joined[j[0]]] = joined[i[0]]
    return links, pairs


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    tile: int = TILE,
) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Vectors link when their labels are equal and their cosine in double precision
    is at least ``threshold``.  A vector without a label, or that is null, empty,
    zero, or holds a null or non-finite number, links with nothing, as do vectors of
    different length.  Equal vectors are compared once, and count as links of each
    other.  ``kept`` marks the smallest id of each component.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label_col).isNotNull() & (F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0)
    keys = {"k1": F.xxhash64(label_col, vector_col), "k2": F.xxhash64(F.lit(1), vector_col)}
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        *[k.alias(n) for n, k in keys.items()],
    )
    distinct = stored(
        rows.where("usable")
        .groupBy("k1", "k2")
        .agg(
            F.min("id").alias("id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumn("size", F.size("vector")),
        "distinct-vectors",
    )
    longest = distinct.agg(F.max("size")).first()[0] or 1

    def padded(column: pa.Array) -> np.ndarray:
        out = np.zeros((len(column), longest))
        sizes = np.diff(column.offsets.to_numpy())
        places = np.repeat(np.arange(len(column)), sizes), ragged.spread(np.zeros(len(sizes), int), sizes)
        out[places] = column.flatten().to_numpy()
        return _unit(out / np.abs(out).max(axis=1, keepdims=True))

    moments = ragged.summed_products(distinct.select("vector"), lambda batch: padded(batch.column(0)))
    axes = np.linalg.eigh(moments)[1][:, ::-1].copy() if len(moments) else np.eye(longest)
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pair = F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")
    dealt = (
        distinct.join(tiles, ["label", "size"])
        .withColumn("tile", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "size", *pair, "tile", "id", "copies", "vector")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, tile_of = (group[c].to_numpy() for c in ("id", "copies", "tile"))
        links, pairs = np.zeros(0, np.int64), []
        if group["a"][0].as_py() == group["b"][0].as_py() or len(np.unique(tile_of)) == 2:
            turned = padded(group["vector"].combine_chunks()) @ shared.value
            links, pairs = compare_tiles(turned, copies, tile_of, threshold)
        some = np.flatnonzero(links)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        none = pa.nulls(len(some), pa.int64())
        return pa.table(
            {
                "id": pa.chunked_array([pa.array(ids[some]), pa.array(ids[ends[:, 0]])]),
                "other": pa.chunked_array([none, pa.array(ids[ends[:, 1]])]),
                "links": pa.chunked_array([pa.array(links[some]), pa.array(np.zeros(len(ends), np.int64))]),
            }
        )

    found = stored(
        dealt.groupBy("label", "size", "a", "b").applyInArrow(compare, "id long, other long, links long"), "vector-links"
    )
    counts = found.groupBy(F.col("id").alias("of")).agg(F.sum("links").alias("links"))
    edges = found.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    groups = (
        distinct.select("k1", "k2", "id", "copies")
        .join(counts, F.col("id") == F.col("of"), "left")
        .join(connected_components(edges), F.col("id") == F.col("node"), "left")
        .select(
            "k1",
            "k2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    # Rows that link with nothing get no partner here, whatever their hashes.
    single = F.when(F.col("usable"), F.lit(0)).otherwise(1)
    return (
        rows.withColumn("single", single)
        .join(groups.withColumn("single", F.lit(0)), ["k1", "k2", "single"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "id")).alias("kept"),
        )
    )
