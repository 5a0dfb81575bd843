from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import language, quality, toxicity

from conftest import sf_dir


@pytest.fixture(scope="module")
def corpus(spark):
    folder = sf_dir("sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def models(corpus):
    return language.learn(corpus[0].where(~language.held_out()))


def test_languages_of_held_out_documents(corpus, models):
    docs = corpus[0].where(language.held_out() & F.col("lang").isNotNull())
    found = language.identified(docs, models).join(docs, "doc_id")
    right, n, rejected = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.count_if("rejected")).first()
    assert n > 200 and right / n > 0.97 and rejected == 0


def test_character_probabilities_sum_to_one(models):
    """After any context, the letters and the rest of all symbols share a probability of one."""
    letters = np.unique(np.array([ord(c) for c in "abcdefghijklmnopqrstuvwxyzäöüßéèêçñíóá"] + [0]))
    for context in ("th", "zz", "qx"):
        rows = np.array([[0, ord(context[0]), ord(context[1]), x] for x in letters])
        sums = np.exp(models.log_probabilities(rows)).sum(axis=0)
        assert (sums > 0.95).all() and (sums < 1.001).all()


def test_odd_texts_get_a_language_only_with_letters(models, odd_documents, no_documents, documents):
    found = {r.doc_id: r for r in language.identified(odd_documents, models).collect()}
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert (r.lang_pred == language.UNKNOWN) == (not letters) and 0 <= r.score <= 1
        assert letters or r.rejected
    assert language.identified(no_documents, models).count() == 0
    other = documents(["Это предложение написано по-русски и не похоже ни на что известное."])
    assert language.identified(other, models).first().rejected
    assert language.accepted(other, models).count() == 0
    assert language.accepted(odd_documents, models).columns == odd_documents.columns


def test_without_labels_every_text_fits_the_one_language(odd_documents, no_documents):
    models = language.learn(no_documents)
    found = language.identified(odd_documents, models).collect()
    assert len(found) == odd_documents.count() and {r.lang_pred for r in found} == {language.UNKNOWN}
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").collect()}
    assert all(r.rejected != any(c.isalpha() for c in texts[r.doc_id] or "") for r in found)


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    found = quality.scored(docs, labels, ~quality.held_out())
    assert found.count() == docs.count()
    held = found.where(quality.held_out()).join(labels, "doc_id")
    right, n = held.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert n > 50 and right / n > 0.95


def test_quality_of_odd_texts(odd_documents, no_documents, corpus, spark):
    docs, labels = corpus
    both = odd_documents.select("doc_id", "text").withColumn("doc_id", F.col("doc_id") - 100).unionByName(docs.select("doc_id", "text"))
    found = quality.scored(both, labels, ~quality.held_out()).where("doc_id < 0").collect()
    assert len(found) == odd_documents.count() and all(0 <= r.score <= 1 for r in found)
    assert quality.scored(no_documents, labels, ~quality.held_out()).count() == 0
    unlabelled = quality.scored(odd_documents, labels, F.lit(False)).collect()
    assert len(unlabelled) == odd_documents.count() and {r.score for r in unlabelled} == {0.5}


def test_isotonic_steps():
    at, value = quality.isotonic(np.arange(5.0), np.array([0, 0.6, 0.2, 0.9, 1]), np.ones(5))
    assert np.allclose(np.interp(np.arange(5), at, value), [0, 0.4, 0.4, 0.9, 1])


def test_toxicity_of_held_out_documents(corpus):
    docs, labels = corpus
    found = toxicity.scored(docs, labels, ~toxicity.held_out())
    assert found.count() == docs.count()
    held = found.where(toxicity.held_out()).join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("lang = 'en'")
    count = lambda predicted, toxic: held.where(f"predicted = {predicted} AND toxic = {toxic}").count()
    caught, wrong, toxic, clean = count(1, 1), count(1, 0), held.where("toxic = 1").count(), held.where("toxic = 0").count()
    assert toxic and caught / toxic > 0.7 and wrong / clean < 0.05


def test_toxicity_learns_stems_and_scores_odd_texts(spark, documents, odd_documents, no_documents):
    # Texts made up for the test: "grumble..." stands for an insult with many endings.
    random = np.random.default_rng(2)
    filler = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su") for b in ("nar", "bel", "dos", "kin", "pav", "tem")]
    texts, labels = [], []
    for i in range(400):
        words = random.choice(filler, 30).tolist()
        if i % 4 == 0:
            words[random.integers(30)] = "grumble" + random.choice(filler)
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs, known = documents(texts, ["en"] * 400), spark.createDataFrame(labels, "doc_id long, toxic int")
    odd = odd_documents.withColumn("doc_id", F.col("doc_id") + 1000)
    found = toxicity.scored(docs.unionByName(odd), known, F.col("doc_id") < 300)
    held = found.where("doc_id between 300 and 399").join(known, "doc_id")
    assert held.where("predicted != toxic").count() <= 3
    odd_scores = found.where("doc_id >= 1000").collect()
    assert len(odd_scores) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd_scores)
    assert toxicity.scored(no_documents, known, F.lit(True)).count() == 0
    unlabelled = toxicity.scored(odd_documents, known, F.lit(False)).collect()
    assert len(unlabelled) == odd_documents.count() and {(r.score, r.predicted) for r in unlabelled} == {(0, 0)}


def test_toxicity_learns_from_every_labelled_text(spark, documents):
    # Texts made up for the test: only those last in order of their hash hold "grumble", which stands for an insult.
    ids = [r.id for r in spark.range(5000).orderBy(F.xxhash64("id")).collect()]
    toxic = set(ids[4000:])
    texts = [f"lonar {'grumble' if i in toxic else 'midos'} tabel" for i in range(5000)]
    docs = documents([*texts, "lonar grumble tabel", "lonar midos tabel"], ["en"] * 5002)
    known = spark.createDataFrame([(i, int(i in toxic)) for i in range(5000)], "doc_id long, toxic int")
    found = toxicity.scored(docs, known, F.lit(True)).where("doc_id >= 5000").collect()
    assert {r.doc_id: (r.predicted, r.flagged) for r in found} == {5000: (1, True), 5001: (0, False)}


def test_texts_are_not_sorted_to_find_their_labels(documents, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "learn", lambda rows: seen.append(rows) or toxicity.WordFilters.unlearned())
    docs = documents([f"text {i}" for i in range(40)])
    toxicity.scored(docs, docs.selectExpr("doc_id", "1 AS toxic"), F.col("doc_id") < 7)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan
    assert seen[0].count() == 7
