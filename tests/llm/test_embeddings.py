from __future__ import annotations

import numpy as np
import pytest

from hirelens.llm import embeddings

from conftest import sf_dir


def brute(rows, threshold=0.93):
    """(n_links, component) of each id by comparing all pairs in double precision."""
    good = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            good[i] = (np.array(v, float), label)
    near = {i: {i} for i, _, _ in rows}
    for i, (v, label) in good.items():
        for j, (w, other) in good.items():
            if i != j and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                near[i].add(j)
    component = {i: i for i in near}
    for _ in near:
        new = {i: min(component[j] for j in own) for i, own in near.items()}
        if new == component:
            break
        component = new
    return {i: (len(own) - 1, component[i], component[i] == i) for i, own in near.items()}


def check(vectors, **options):
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = embeddings.near_duplicates(vectors, **options).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute(rows)


@pytest.mark.parametrize("tile", [50, embeddings.TILE])
def test_vectors_equal_brute_force(spark, tile):
    check(spark.read.parquet(sf_dir("sf0.01") + "/embeddings.parquet"), tile=tile)


@pytest.mark.parametrize("tile", [7, 1000])
def test_odd_vectors(spark, tile):
    chance = np.random.default_rng(3)
    rows = []
    for group in range(6):
        centre = chance.normal(size=12)
        for _ in range(15):
            rows.append(((centre + chance.normal(scale=0.12, size=12)).tolist(), group % 3))
    rows += [(rows[0][0], 0)] * 9 + [(rows[0][0], 1), (rows[0][0], None), ([2 * x for x in rows[0][0]], 0)]
    rows += [(None, 0), ([], 0), ([0.0] * 12, 0), ([0.0] * 12, 0), ([float("nan")] * 12, 0), ([float("inf")] * 12, 0)]
    rows += [([None, *rows[0][0][1:]], 0), (rows[0][0][:5], 0), (rows[0][0][:5], 0), ([1e30] * 12, 0), ([1e30] * 12, 0)]
    schema = "vec_id long, embedding array<float>, label int, id string, links int"
    table = spark.createDataFrame([(i, v, label, "own", 1) for i, (v, label) in enumerate(rows)], schema)
    check(table, tile=tile)
    assert embeddings.near_duplicates(table.where("vec_id < 0")).count() == 0
