from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from conftest import sf_dir


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")


def test_stages_keep_the_columns_and_drop_what_they_should(spark, corpus, documents):
    folder = sf_dir("sf0.01")
    good = corpus.where("length(text) > 800").orderBy("doc_id").first().text
    item = spark.read.parquet(folder + "/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # Junk, copies and a test passage, made up for the test.
    junk = " ".join(f"{w}{s}" for w, s in zip(good.split()[:150], ["###", "$$$", "%%%", "&&&"] * 40))
    own = {"no letters": "12 34", "junk": junk, "copy": good, "passage": f"{good[:700]} {item} {good[700:]}"}
    extra = documents(list(own.values()), first=10**6).select(corpus.columns)
    ids = dict(zip(own, range(10**6, 10**6 + len(own))))
    docs = corpus.unionByName(extra)
    gone = {"language id": "no letters", "quality classifier": "junk", "simhash near-dedup": "copy", "benchmark decontamination": "passage"}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        if name in gone:
            assert kept.columns == corpus.columns
            left = {r.doc_id for r in kept.select("doc_id").collect()}
            assert ids[gone[name]] not in left
            assert len(left) > 0.6 * docs.count()


def test_run_encodes_what_is_left(spark, corpus):
    done = corpus_pipeline.run(spark, sf_dir("sf0.01"))
    assert done.columns == [*corpus.columns, "token_ids", "n_tokens"]
    assert 0.5 * corpus.count() < done.count() < corpus.count()
    assert done.where(F.size("token_ids") != F.col("n_tokens")).count() == 0


def test_tables_without_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
