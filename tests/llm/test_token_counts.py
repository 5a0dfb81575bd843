from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelens.llm import token_counts


def as_set(df):
    return {tuple(r) for r in df.select("source", "lang", "tokenizer", "documents", "tokens").collect()}


def test_totals_follow_all_changes(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([(1, "a", "en", "t", 10), (2, "a", "en", "t", 5), (3, None, None, "t", 7), (4, "b", "de", "t", 0)], schema)
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    assert totals.add("first", token_counts.inserted(old))
    assert as_set(totals.totals()) == {("a", "en", "t", 2, 15), (None, None, "t", 1, 7), ("b", "de", "t", 1, 0)}
    new = old.where("doc_id = 1").withColumns({"tokens": F.lit(12), "lang": F.lit("fr")})
    assert totals.add("second", token_counts.revised(old.where("doc_id = 1"), new))
    assert not totals.add("second", token_counts.revised(old.where("doc_id = 1"), new))
    assert totals.add("third", token_counts.deleted(old.where("doc_id > 2")))
    assert totals.add("none", token_counts.deleted(old.where("doc_id > 9")))
    again = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    assert as_set(again.totals()) == {("a", "en", "t", 1, 5), ("a", "fr", "t", 1, 12)}


def test_batches_without_a_commit_and_double_commits_do_not_count(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, tokens long"
    own = token_counts.inserted(spark.createDataFrame([("a", "en", "t", 10)], schema))
    totals = token_counts.TokenTotals(spark, str(tmp_path))
    # What a writer leaves that stopped before its commit, and one that committed at the same time as another.
    for attempt in ("stopped", "slow"):
        own.selectExpr("'x' as batch", f"'{attempt}' as attempt", *own.columns).write.mode("append").parquet(totals.changes)
    assert totals.totals().count() == 0
    totals.add("x", own)
    late = "timestamp'2999-01-01'"
    spark.range(1).selectExpr("'x' as batch", "'slow' as attempt", f"{late} as at").write.mode("append").parquet(totals.commits)
    assert as_set(totals.totals()) == {("a", "en", "t", 1, 10)}


def test_counts_by_tokenizer(odd_documents, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    files = {name: os.path.join(folder, f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k")}
    counts = token_counts.counted(odd_documents, files).collect()
    assert len(counts) == 2 * odd_documents.count()
    assert {r.tokens for r in counts if r.doc_id in (0, 1)} == {0}
    assert token_counts.counted(no_documents, files).count() == 0
