"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the
``documents`` table, and returns what it keeps with the same columns; the last one
adds the token ids.  ``run`` writes every stage to the shared folder and reads it
back as the next one's input, so that no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import bpe, contamination, language, quality, simhash
from hirelens.llm.queries import rank_file, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, or in a language unlike all that the corpus is labelled with."""
    return language.accepted(docs, language.learn(docs.where(~language.held_out())))


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    return quality.accepted(docs, table(spark, data_dir, "labels"), ~quality.held_out())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near-equal SimHash fingerprints."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination.contaminated(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the BPE token ids of every text, and their number; ``bpe.decoded`` turns them back into the text."""
    return bpe.encoded(docs, rank_file()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language id", identify_language),
    ("quality classifier", classify_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
