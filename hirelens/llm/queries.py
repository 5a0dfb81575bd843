"""One function per text query: (spark, data_dir) to a DataFrame over the whole tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import (
    bpe,
    contamination,
    embeddings,
    infill,
    language,
    licenses,
    maxent,
    merkle,
    pieces,
    quality,
    simhash,
    toxicity,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the token ranks in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to BPE token ids and back; digests of the ids and of the decoded bytes."""
    return bpe.digests(table(spark, data_dir, "documents"), rank_file(tokenizer_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group that it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones outside a held-out fifth."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.scored(docs, labels, ~quality.held_out()).withColumn("held_out", quality.held_out())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, learned from the labelled ones outside a held-out quarter."""
    docs = table(spark, data_dir, "documents")
    models = language.learn(docs.where(~language.held_out()))
    return language.identified(docs, models).withColumn("held_out", language.held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learned from the labelled ones outside a held-out quarter."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.scored(docs, labels, ~toxicity.held_out()).withColumn("held_out", toxicity.held_out())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices that every document holds."""
    return licenses.scanned(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold passages of benchmark items, so that they can be left out of training."""
    return contamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-equal embeddings of one label, and name the component and the kept vector of each."""
    return embeddings.near_duplicates(table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    scores = maxent.scored(table(spark, data_dir, "documents"), ~maxent.held_out())
    return scores.withColumn("held_out", maxent.held_out())


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document for fill-in-the-middle training; digests of the result and of the text restored from it."""
    return infill.digests(table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove for every document that it is, or is no longer, the one that the table's manifest vouches for."""
    return merkle.proofs(table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to sentencepiece ids and back; digests of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    return pieces.digests(table(spark, data_dir, "documents"), path)
