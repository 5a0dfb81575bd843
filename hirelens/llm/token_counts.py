"""Token counts by source, language and tokenizer, kept up to date from changes alone.

A change adds documents and tokens or takes them away, so totals follow from the
sum of all committed changes.  Batches are only ever appended: first their changes,
already summed for each key, then one row that commits them.  A batch that failed
halfway was never committed, and of a batch sent again only the first commit counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe, ragged

KEYS = ("source", "lang", "tokenizer")
CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"


def counted(docs: DataFrame, rank_files: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, lang, tokenizer, tokens) of every whole text under each of the named rank files.

    A null text has no tokens; null sources and languages stay null.
    """
    names = {version: bpe.send_ranks(docs, path) for version, path in rank_files.items()}
    columns = ["id", "source", "lang", "tokenizer", "tokens"]

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ragged.chunks(batch.column(3), bpe.CHUNK_BYTES):
            for version, name in names.items():
                _, at = bpe.vocabulary(name).encode(data, bounds)
                own = [c[rows] for c in batch.columns[:3]]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([version] * len(own[0])), pa.array(np.diff(at).astype(np.int64))], columns
                )

    texts = docs.select(
        F.col(id_col).alias("id"), *[F.col(c).cast("string") for c in KEYS[:2]], F.col(text_col).cast("string")
    )
    schema = f"id {dict(docs.dtypes)[id_col]}, source string, lang string, tokenizer string, tokens long"
    return ragged.map_texts(texts, schema, work).withColumnRenamed("id", id_col)


def inserted(counts: DataFrame) -> DataFrame:
    """The changes that new documents bring; ``counts`` has the keys and ``tokens``."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """The changes that undo :func:`inserted` for the same documents."""
    return inserted(counts).withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes for documents whose counts, or keys, are no longer ``old`` but ``new``."""
    return deleted(old).unionByName(inserted(new))


class TokenTotals:
    """Totals in a folder that all executors share; several writers may append to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.changes, self.commits = f"{folder}/changes", f"{folder}/commits"
        self.schemas = {
            self.changes: f"batch string, attempt string, {CHANGES}",
            self.commits: "batch string, attempt string, at timestamp",
        }
        for path, schema in self.schemas.items():
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[path]).parquet(path)

    def add(self, batch: str, changes: DataFrame) -> bool:
        """Commit the changes under the name ``batch``; False if that name is committed already.

        They are summed for each key before they are written.
        """
        if self._read(self.commits).where(F.col("batch") == batch).limit(1).count():
            return False
        attempt = uuid.uuid4().hex
        own = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
        summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        summed.select(*own, *summed.columns).write.mode("append").parquet(self.changes)
        commit = self.spark.range(1).select(*own, F.current_timestamp().alias("at"))
        commit.write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches; keys without documents are gone."""
        attempt = F.min_by("attempt", F.struct("at", "attempt")).alias("attempt")
        first = self._read(self.commits).groupBy("batch").agg(attempt)
        return (
            self._read(self.changes)
            .join(first, ["batch", "attempt"])
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0))
        )
