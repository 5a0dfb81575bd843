"""Quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Every text is reduced to a few statistics of its characters and words.  Random
Fourier features of these approximate a Gaussian kernel, so that a ridge
regression on them, fitted from sums over all labelled rows, separates what a
linear rule cannot.  Isotonic regression turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged

STATISTICS = (
    "log_bytes",
    "upper",
    "digits",
    "non_ascii",
    "white_space",
    "new_lines",
    "full_stops",
    "commas",
    "exclamations",
    "other_signs",
    "word_bytes",
    "word_bytes_spread",
    "signs_in_words",
    "signs_only",
    "repeats_last",
    "distinct_words",
    "distinct_share",
    "most_frequent",
)

_CLASSES = np.full(256, 9)
_CLASSES[[*range(97, 123)]] = 0
for _name, _bytes in (
    ("upper", range(65, 91)),
    ("digits", range(48, 58)),
    ("non_ascii", range(128, 256)),
    ("white_space", (32, 9, 11, 12, 13)),
    ("new_lines", (10,)),
    ("full_stops", b".?:;"),
    ("commas", b",'-"),
    ("exclamations", b"!"),
):
    _CLASSES[[*_bytes]] = STATISTICS.index(_name)


def statistics_chunk(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The statistics of each text of a chunk, one row a text."""
    n, size = len(bounds) - 1, int(bounds[-1])
    row = np.repeat(np.arange(n), np.diff(bounds))
    kinds = _CLASSES[data[:size]]
    by_kind = np.bincount(row * 10 + kinds, minlength=10 * n).reshape(n, 10)
    total = np.maximum(np.diff(bounds) - 1, 1)[:, None]  # without the space that ends every row
    out = np.zeros((n, len(STATISTICS)))
    out[:, 0] = np.log1p(np.diff(bounds))
    out[:, 1:10] = by_kind[:, 1:] / total
    starts, ends, words = ragged.word_spans(data, bounds)
    count = np.maximum(np.diff(words), 1)
    if len(starts):
        own = np.repeat(np.arange(n), np.diff(words))
        length = (ends - starts).astype(float)
        mean = ragged.sums(length, words) / count
        spread = np.sqrt(np.maximum(ragged.sums(length**2, words) / count - mean**2, 0))
        signs = np.concatenate([[0], np.cumsum((kinds == 9) | (kinds == 8))])
        signs = signs[ends] - signs[starts]
        hashes = ragged.xxh64(data, starts, ends - starts)
        same = np.zeros(len(starts))
        same[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
        keys = np.sort((own.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        of = (keys[first] >> np.uint64(40)).astype(np.int64)
        distinct = np.bincount(of, minlength=n)
        most = np.zeros(n)
        np.maximum.at(most, of, np.diff(np.append(first, len(keys))))
        out[:, 10:] = np.stack(
            [
                np.log1p(mean),
                np.log1p(spread),
                ragged.sums((signs > 0).astype(float), words) / count,
                ragged.sums((signs == length).astype(float), words) / count,
                ragged.sums(same, words) / count,
                np.log1p(distinct),
                distinct / count,
                most / count,
            ],
            axis=1,
        )
    return out


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics array<double>) of every whole text; a null text counts as empty."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            made = statistics_chunk(data, bounds)
            at = pa.array(np.arange(0, made.size + 1, made.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], pa.ListArray.from_arrays(at, pa.array(made.ravel()))], ["id", "statistics"]
            )

    texts = docs.select(F.col(id_col).alias("id"), ragged.text_column(text_col))
    made = ragged.map_texts(texts, f"id {dict(docs.dtypes)[id_col]}, statistics array<double>", work)
    return made.withColumnRenamed("id", id_col)


@dataclass
class KernelRidge:
    """Fourier features, ridge weights and the calibration that maps their product to 0..1."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, these themselves, and a constant."""
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.frequencies + self.phases)
        return np.concatenate([waves, x / 10, np.ones((len(x), 1))], axis=1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.steps)


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing values nearest to ``mean`` at rising ``x`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for a, m, w in zip(x, mean, weight):
        blocks.append([m, w, a, a])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m2, w2, _, end = blocks.pop()
            m1, w1, start, _ = blocks.pop()
            blocks.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, start, end])
    at = np.array([[b[2], b[3]] for b in blocks]).ravel()
    return at, np.repeat([b[0] for b in blocks], 2)


def fit(rows: DataFrame, waves: int = 128, width: float = 4.0, ridge: float = 1.0, seed: int = 7) -> KernelRidge:
    """Learn from all ``rows`` (statistics, label 0 or 1); what reaches the driver has a fixed size.

    ``width`` is that of the Gaussian kernel over standardised statistics.  Without any
    label every text gets the score 0.5.
    """
    rows = rows.where(F.col("label").isNotNull())
    n = len(STATISTICS)
    one = rows.agg(
        F.count(F.lit(1)),
        *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(n)],
    ).first()
    if not one[0]:
        same = (np.zeros(1), np.full(1, 0.5))
        return KernelRidge(np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(n + 2), same)
    random = np.random.default_rng(seed)
    model = KernelRidge(
        np.array(one[1 : n + 1], float),
        np.maximum(np.array(one[n + 1 :], float), 1e-6),
        random.normal(size=(n, waves)) / width,
        random.uniform(0, 2 * np.pi, waves),
    )
    rows = rows.select("statistics", F.col("label").cast("double").alias("label"))
    total = ragged.summed_products(
        rows, lambda batch: np.column_stack([model.features(ragged.matrix(batch.column(0))), batch.column(1).to_numpy()])
    )
    left, right = total[:-1, :-1], total[:-1, -1]
    model.weights = np.linalg.solve(left + ridge * np.eye(len(left)), right)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(model.raw(ragged.matrix(batch.column(0))) * 200).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "label"])

    binned = rows.mapInArrow(task, "bin int, label double")
    found = binned.groupBy("bin").agg(F.avg("label"), F.count(F.lit(1))).orderBy("bin").toPandas().to_numpy(float)
    model.steps = isotonic(found[:, 0] / 200, found[:, 1], found[:, 2])
    return model


def _learned(found: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, label_col: str) -> KernelRidge:
    known = labels.select(id_col, F.col(label_col).alias("label")).where(learn_from)
    return fit(found.join(known, id_col).select("statistics", "label"))


def scored(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    limit: float = 0.3,
) -> DataFrame:
    """(id, score, predicted) of every whole text, having learned from the labels of the ids in ``learn_from``.

    The texts are read once: their statistics are stored, and only these are joined
    with the labels.  Null and empty texts get a score like all others.  Without any
    label in ``learn_from`` every score is 0.5.
    """
    found = stored(statistics(docs, id_col, text_col), "quality-statistics")
    model = _learned(found, labels, learn_from, id_col, label_col)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        score = np.clip(model.scores(ragged.matrix(batch.column(1))), 0, 1)
        made = [batch.column(0), pa.array(score), pa.array((score >= limit).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(made, ["id", "score", "predicted"])

    schema = f"id {dict(docs.dtypes)[id_col]}, score double, predicted int"
    return ragged.map_texts(found, schema, work).withColumnRenamed("id", id_col)


def accepted(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    limit: float = 0.3,
) -> DataFrame:
    """The rows of ``docs`` that :func:`scored` predicts to be good, all columns as they are.

    Texts are read twice, for learning and for choosing, but never shuffled.
    """
    found = stored(statistics(docs, id_col, text_col), "quality-statistics")
    model = _learned(found, labels, learn_from, id_col, label_col)
    return ragged.kept_rows(docs, text_col, lambda data, bounds: model.scores(statistics_chunk(data, bounds)) >= limit)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, whose labels are never learned from."""
    return ragged.id_bucket(id_col, 5) == 0
