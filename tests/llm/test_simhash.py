from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hirelens.llm import simhash

from conftest import sf_dir


def fingerprint(text):
    words = [w for w in re.split(rb"[ \t-\r]+", (text or "").encode().lower()) if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    """Brute force: compare all pairs and spread the smallest id."""
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= most
    label = ids.copy()
    while True:
        new = np.where(near, label[None, :], 1 << 60).min(axis=1)
        if (new == label).all():
            return dict(zip(ids.tolist(), label.tolist()))
        label = new


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == components(prints, 3)
    assert all(len(r.fingerprint) == 16 for r in found) and len(found) == len(texts)


def test_odd_texts_equal_brute_force(odd_documents, no_documents):
    check(odd_documents)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_documents_equal_brute_force(spark):
    check(spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet"))


def test_links_find_every_pair_at_each_distance(spark):
    random = np.random.default_rng(1)
    for most in (1, 3, 5):
        values, near = [], random.integers(0, 1 << 63, 40, dtype=np.uint64)
        for v in near:
            values.append(v)
            for _ in range(12):  # a chain and a cloud around each value
                bits = random.choice(64, random.integers(1, most + 3), replace=False)
                values.append(values[random.integers(max(0, len(values) - 5), len(values))] ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64)))
        own = dict(enumerate(np.unique(np.array(values, np.uint64)).tolist()))
        rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in own.items()]
        links = simhash.links(spark.createDataFrame(rows, "id long, fingerprint long"), most).collect()
        assert len(links) < 2 * len(simhash.candidate_keys(most)) * len(own)
        assert all(bin(own[a] ^ own[b]).count("1") <= most for a, b in links)
        label = dict(zip(own, own))
        for _ in own:
            new = dict(label)
            for a, b in links:
                new[a] = new[b] = min(new[a], new[b])
            if new == label:
                break
            label = new
        assert label == components(own, most)


def test_repeated_rows_stay_one_group(documents):
    docs = documents(["some words that stand here"] * 2)
    again = simhash.near_duplicates(docs.unionByName(docs)).groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert [(r.component_id, r.n) for r in again] == [(0, 4)]
