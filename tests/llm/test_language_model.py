from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import maxent

from conftest import sf_dir

END = object()


def split(text):
    return [w for w in re.split(rb"[ \t-\r]+", (text or "").encode().lower()) if w] + [END]


def check(docs, learn_from, held):
    texts = {r.doc_id: split(r.text) for r in docs.collect()}
    learned = {r.doc_id for r in docs.where(learn_from).collect()}
    counts = Counter(w for i, own in texts.items() if i in learned for w in own)
    total = sum(counts.values())
    found = {r.doc_id: r for r in maxent.scored(docs, learn_from).collect()}
    assert found.keys() == texts.keys()
    for i, own in texts.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), total)
        assert found[i].n_known == sum(counts[w] > 0 for w in own)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    return [sum(found[i][k] for i in texts if i not in learned) / held for k in ("score", "base_score")]


def test_frequencies_are_exact_and_the_model_beats_them(spark, monkeypatch):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    score, base = check(docs, ~maxent.held_out(), 1)
    assert score > base
    # With hardly any counts shared, nearly all tokens take the way over the join.
    monkeypatch.setattr(maxent, "SHARED", 300)
    check(docs.where("doc_id < 300"), ~maxent.held_out(), 1)


def test_odd_texts(odd_documents, no_documents):
    check(odd_documents, F.lit(True), 1)
    assert maxent.scored(no_documents, F.lit(True)).count() == 0
    for row in maxent.scored(odd_documents, F.lit(False)).join(odd_documents.select("doc_id", "text"), "doc_id").collect():
        assert row.n_tokens == len(split(row.text)) and row.score == row.base_score == row.n_known == 0


def test_word_classes_are_learned_from_all_texts(spark, monkeypatch):
    seen, order = [], maxent._similar_order
    monkeypatch.setattr(maxent, "_similar_order", lambda neighbours: seen.append(neighbours) or order(neighbours))
    texts = spark.range(9000).select(F.concat(F.lit("one two "), "id", F.lit(" ")).alias("text"))
    maxent.learn(texts, maxent.count_tokens(texts).cache())
    assert seen[0].max() == 9000


def test_both_factors_are_distributions(spark):
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet").select("text")
    texts = docs.select(F.concat("text", F.lit(" ")).alias("text"))
    model = maxent.learn(texts, maxent.count_tokens(texts).cache())
    # After any context, the frequent tokens and the classes of rare ones share a probability of one.
    for first, second in np.random.default_rng(0).integers(0, maxent.TYPES, (20, 2)):
        kinds = np.arange(maxent.TYPES)
        odds = model.log_probabilities(kinds, np.full(len(kinds), first), np.full(len(kinds), second))
        assert np.exp(odds).sum() == pytest.approx(1, abs=1e-4)
