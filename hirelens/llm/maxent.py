"""Language-model scores from a hashed maximum-entropy model.

The probability of a token is that of its class times that of the token within the
class.  Frequent tokens form classes of words that occur in similar surroundings;
all others are classed by their shape.  Both factors are softmaxes over weights of
the token before, the one before that, and the hashed pair of both; within a class
of rare tokens the corpus counts decide.  Weights are trained by gradient sums that
Spark adds up over all training texts.

Counts of all tokens stay distributed: those that make up at least a millionth of
the corpus are shared with every task, the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged

MEMBERS, WORD_CLASSES = 32, 32
FREQUENT = MEMBERS * WORD_CLASSES
LENGTHS = np.array([3, 5, 8, 12])
SHAPES = 4 * (len(LENGTHS) + 1)
TYPES, CLASSES = FREQUENT + SHAPES, WORD_CLASSES + SHAPES
PAIRS = 2048

#: Tokens that make up one in so many of the corpus, at least, are known to every task; there can't be more of them.
SHARED = 1_000_000

#: Contexts whose class weights are added up at once, and bytes of text worked on together.
BLOCK = 1 << 15
CHUNK_BYTES = 4 << 20

#: Stands for the end of a text.  It is the hash of a blank, which no word holds.
END = ragged.xxh64(np.array([32, *[0] * ragged.PAD], np.uint8), np.array([0]), np.array([1]))[0]


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash and shape of each token, token bounds of each text): words with A-Z in lower case, then an end."""
    lower = ragged.LOWER_ASCII[data]
    starts, ends, words = ragged.word_spans(lower, bounds)
    hashes = np.full(len(starts) + len(bounds) - 1, END)
    shapes = np.zeros(len(hashes), np.int8)
    at = words + np.arange(len(words))
    own = np.ones(len(hashes), bool)
    own[at[1:] - 1] = False
    if len(starts):
        hashes[own] = ragged.xxh64(lower, starts, ends - starts)
        wide = np.concatenate([[0], np.cumsum(lower >= 128)])
        last = lower[ends - 1]
        sign = ~(((last >= 97) & (last <= 122)) | (last >= 128))
        shapes[own] = 4 * np.searchsorted(LENGTHS, ends - starts) + 2 * (wide[ends] > wide[starts]) + sign
    return hashes, shapes, at


def count_tokens(texts: DataFrame) -> DataFrame:
    """(hash, shape, n) of every distinct token of a frame whose only column is the text."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [tokens(data, bounds)[:2] for _, data, bounds in ragged.chunks(batch.column(0))]
        if parts:
            hashes, shapes = map(np.concatenate, zip(*parts))
            own, first, n = np.unique(hashes, return_index=True, return_counts=True)
            made = [pa.array(own.view(np.int64)), pa.array(shapes[first]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(made, ["hash", "shape", "n"])

    counted = ragged.map_texts(texts, "hash long, shape byte, n long", work)
    return counted.groupBy("hash").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass
class MaxEnt:
    """Shared counts, the type of each frequent token, and the weights of both factors."""

    hashes: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    total: int
    distinct: int
    rare_log: np.ndarray
    class_bias: np.ndarray | None = None
    before: np.ndarray | None = None
    skipped: np.ndarray | None = None
    pairs: np.ndarray | None = None
    member_bias: np.ndarray | None = None
    member: np.ndarray | None = None

    def look_up(self, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count or -1 where it is not shared, type) of each token."""
        own, back = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        at = np.where(self.hashes[at] == own, at, -1)[back]
        kind = np.where(at >= 0, self.types[at], -1)
        return np.where(at >= 0, self.counts[at], -1), np.where(kind >= 0, kind, FREQUENT + shapes.astype(np.int64))

    @property
    def end_type(self) -> int:
        return int(self.types[np.searchsorted(self.hashes, END)])

    @staticmethod
    def context(kinds: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Types of the token before and of the one before that; texts begin after two ends."""
        first, second = np.full((2, len(kinds)), end)
        first[1:], second[2:] = kinds[:-1], kinds[:-2]
        first[bounds[:-1]] = second[bounds[:-1]] = end
        inner = bounds[:-1][np.diff(bounds) > 1] + 1
        second[inner] = end
        return first, second

    @staticmethod
    def class_of(kinds: np.ndarray) -> np.ndarray:
        return np.where(kinds < FREQUENT, kinds // MEMBERS, kinds - FREQUENT + WORD_CLASSES)

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bucket, one of PAIRS, that both tokens before hash to."""
        hashes = (first * TYPES + second).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(53)).astype(np.int64)

    def contexts(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first, second, weight of every class) of contexts, a block at a time."""
        for at in range(0, len(first), BLOCK):
            f, s = first[at : at + BLOCK], second[at : at + BLOCK]
            yield f, s, self.class_bias + self.before[f] + self.skipped[s] + self.pairs[self.pair(f, s)]

    def member_odds(self) -> np.ndarray:
        """Log probability of every member of a word class, by the class of the token before."""
        odds = self.member_bias + self.member
        return odds - np.log(np.exp(odds).sum(axis=-1, keepdims=True))

    def log_probabilities(self, kinds: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Of each token; for a rare one, of its class alone.  Equal contexts are normalised once."""
        own, back = np.unique(first * TYPES + second, return_inverse=True)
        total = np.concatenate([np.log(np.exp(w).sum(axis=1)) for _, _, w in self.contexts(*np.divmod(own, TYPES))])
        classes = self.class_of(kinds)
        out = self.class_bias[classes] + self.before[first, classes] + self.skipped[second, classes]
        out = out.astype(float) + self.pairs[self.pair(first, second), classes] - total[back]
        word = np.flatnonzero(kinds < FREQUENT)
        out[word] += self.member_odds()[self.class_of(first[word]), classes[word], kinds[word] % MEMBERS]
        return out

    def gradient(self, kinds: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
        """Seen minus expected counts for each weight, with the times that its context was seen."""
        classes, pair = self.class_of(kinds), self.pair(first, second)
        seen = [_count(rows, classes, n, CLASSES) for rows, n in ((first, TYPES), (second, TYPES), (pair, PAIRS))]
        own, times = np.unique(first * TYPES + second, return_counts=True)
        for f, s, weights in self.contexts(*np.divmod(own, TYPES)):
            odds = np.exp(weights)
            odds *= (times[: len(f)] / odds.sum(axis=1)).astype(np.float32)[:, None]
            times = times[len(f) :]
            for to, rows in zip(seen, (f, s, self.pair(f, s))):
                _take_rows(to, rows, odds)
        word = np.flatnonzero(kinds < FREQUENT)
        places = self.class_of(first[word]) * WORD_CLASSES + classes[word]
        members = _count(places, kinds[word] % MEMBERS, CLASSES * WORD_CLASSES, MEMBERS)
        members[:, :-1] -= members[:, -1:] * np.exp(self.member_odds()).reshape(-1, MEMBERS)
        return [*seen, members]

    def step(self, sums: list[np.ndarray], rate: float = 1 / 3) -> None:
        """Move each weight by its gradient, in proportion to how often it was expected to count."""
        share = np.exp(self.class_bias) / np.exp(self.class_bias).sum()
        for weights, own in zip((self.before, self.skipped, self.pairs), sums):
            weights += rate * np.log1p(np.clip(own[:, :-1] / (own[:, -1:] * share + 5), -0.95, 50))
        own = sums[3].reshape(CLASSES, WORD_CLASSES, -1)
        share = np.exp(self.member_bias) / np.exp(self.member_bias).sum(axis=1, keepdims=True)
        self.member += 2 * rate * np.log1p(np.clip(own[..., :-1] / (own[..., -1:] * share + 5), -0.95, 50))


def _count(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    """How often each row goes with each column, and in a last column how often at all."""
    counts = np.bincount(rows * n_columns + columns, minlength=n_rows * n_columns).reshape(n_rows, n_columns)
    return np.concatenate([counts, counts.sum(axis=1, keepdims=True)], axis=1).astype(float)


def _take_rows(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract each row of ``values`` from the row of ``to`` that ``rows`` names."""
    by = np.argsort(rows, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(rows[by]) > 0]))
    to[rows[by][cuts], :-1] -= np.add.reduceat(values[by], cuts, axis=0)


def _sum_arrays(texts: DataFrame, make: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of the flat arrays that ``make`` gives for all chunks of texts; each task sums its own."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for _, data, bounds in ragged.chunks(batch.column(0), CHUNK_BYTES):
                total += make(data, bounds)
        cells = np.flatnonzero(total)
        made = [pa.array(cells.astype(np.int32)), pa.array(total[cells].astype(np.float32))]
        yield pa.RecordBatch.from_arrays(made, ["cell", "value"])

    found = texts.mapInArrow(task, "cell int, value float").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out


def _similar_order(neighbours: np.ndarray) -> np.ndarray:
    """Rows in an order in which each run of MEMBERS rows has similar neighbours: halved again and again."""
    share = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))
    groups = [np.arange(len(share))]
    while len(groups[0]) > MEMBERS:
        halves = []
        for own in groups:
            x = share[own] - share[own].mean(axis=0)
            by = own[np.argsort(x @ np.linalg.eigh(x.T @ x)[1][:, -1], kind="stable")]
            halves += [by[: len(by) // 2], by[len(by) // 2 :]]
        groups = halves
    return np.concatenate(groups)


def learn(texts: DataFrame, counts: DataFrame, rounds: int = 3) -> MaxEnt:
    """Train on all ``texts``; ``counts`` are those of :func:`count_tokens` for them.

    The classes of frequent tokens follow from their neighbours in all texts; every
    round of training then takes its own share of the texts.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = F.col("hash") == F.lit(int(END.view(np.int64)))
    shared = counts.where((F.col("n") * SHARED >= total) | ends).toArrow()
    hashes = shared["hash"].to_numpy().view(np.uint64)
    by = np.argsort(hashes)
    hashes, n, shapes = hashes[by], shared["n"].to_numpy()[by], shared["shape"].to_numpy()[by]
    top = np.lexsort((hashes, -n, hashes != END))[:FREQUENT]
    kinds = np.full(len(hashes), -1)
    kinds[top] = np.arange(len(top))
    model = MaxEnt(hashes, n, kinds, total, distinct, np.zeros(SHAPES))

    def neighbours(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        own, shape, at = tokens(data, bounds)
        _, kind = model.look_up(own, shape)
        out = np.zeros(FREQUENT * 128)
        for side, (a, b) in enumerate(((kind[1:], kind[:-1]), (kind[:-1], kind[1:]))):
            both = (a < FREQUENT) & (b < 64)
            out += np.bincount(a[both] * 128 + side * 64 + b[both], minlength=len(out))
        return out

    part = F.pmod(F.xxhash64(texts.columns[0]), F.lit(1 << 30))
    order = _similar_order(_sum_arrays(texts, neighbours, FREQUENT * 128).reshape(FREQUENT, 128))
    place = np.empty(FREQUENT, np.int64)
    place[order] = np.arange(FREQUENT)
    model.types = np.where(kinds >= 0, place[kinds], -1)

    # What the counts alone tell: the share of each class, and of each frequent token within its own.
    by_shape = {r[0]: r[1:] for r in counts.groupBy("shape").agg(F.sum("n"), F.count(F.lit(1))).collect()}
    rare = np.array([by_shape.get(s, (0, 0)) for s in range(SHAPES)], float)
    np.subtract.at(rare, shapes[top], np.stack([n[top], np.ones(len(top))], axis=1))
    by_type = np.zeros(FREQUENT)
    by_type[model.types[top]] = n[top]
    by_class = by_type.reshape(WORD_CLASSES, MEMBERS)
    model.rare_log = np.log10(rare[:, 0] + 0.5 * (rare[:, 1] + 1))
    share = np.concatenate([by_class.sum(axis=1), rare[:, 0]]) + 0.5
    model.class_bias = np.log(share / share.sum()).astype(np.float32)
    model.member_bias = np.log(np.maximum(by_class, 1e-3) / np.maximum(by_class.sum(axis=1, keepdims=True), 1e-3))
    model.before, model.skipped = np.zeros((2, TYPES, CLASSES), np.float32)
    model.pairs, model.member = np.zeros((PAIRS, CLASSES), np.float32), np.zeros((CLASSES, WORD_CLASSES, MEMBERS))

    shapes_of = [(TYPES, CLASSES + 1), (TYPES, CLASSES + 1), (PAIRS, CLASSES + 1), (CLASSES * WORD_CLASSES, MEMBERS + 1)]
    cuts = np.cumsum([a * b for a, b in shapes_of])

    for r in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def gradient(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            now = sent.value
            own, shape, at = tokens(data, bounds)
            _, kind = now.look_up(own, shape)
            sums = now.gradient(kind, *now.context(kind, at, now.end_type))
            return np.concatenate([x.ravel() for x in sums])

        summed = _sum_arrays(texts.where(part % rounds == r), gradient, cuts[-1])
        model.step([x.reshape(s) for x, s in zip(np.split(summed, cuts[:-1]), shapes_of)])
    return model


def scored(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row, having learned from ``learn_from``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that
    of its tokens' smoothed frequencies alone.  A null or empty text is just an end.
    Where there is nothing to learn from, both scores are 0.
    """
    training = docs.where(learn_from).select(ragged.text_column(text_col).alias("text"))
    counts = stored(count_tokens(training), "token-frequencies")
    if counts.isEmpty():
        return _unlearned(docs, id_col, text_col)
    model = learn(training, counts)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    base_log = float(np.log10(model.total + 0.5 * (model.distinct + 1)))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        now = sent.value
        for rows, data, bounds in ragged.chunks(batch.column(2), CHUNK_BYTES):
            own, shape, at = tokens(data, bounds)
            count, kind = now.look_up(own, shape)
            value = now.log_probabilities(kind, *now.context(kind, at, now.end_type)) / np.log(10)
            known = count >= 0
            log = np.log10(np.maximum(count, 0) + 0.5)
            value += np.where(known & (kind >= FREQUENT), log - now.rare_log[shape], 0)
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            # Tokens whose count is elsewhere, once for each text.
            rest = np.flatnonzero(~known)
            rest = rest[np.lexsort((own[rest], text[rest]))]
            new = np.ones(len(rest), bool)
            new[1:] = (own[rest][1:] != own[rest][:-1]) | (text[rest][1:] != text[rest][:-1])
            cuts = np.flatnonzero(new)
            of, n = text[rest][cuts], np.diff(np.append(cuts, len(rest)))
            texts, zeros = len(at) - 1, np.zeros(len(cuts))
            rows_of = np.asarray(batch.column(0)[rows])
            # The texts' own rows need no count; keys of their own deal them out evenly in the join.
            spread_keys = rows_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            columns = [
                np.concatenate([rows_of, rows_of[of]]),
                np.concatenate([spread_keys, own[rest][cuts]]).view(np.int64),
                np.concatenate([np.zeros(texts, np.int8), shape[rest][cuts]]),
                np.concatenate([np.zeros(texts, np.int64), n]),
                np.concatenate([np.diff(at), zeros.astype(np.int64)]),
                np.concatenate([ragged.sums(known.astype(np.int64), at), zeros.astype(np.int64)]),
                np.concatenate([ragged.sums(np.where(known, log - base_log, 0), at), zeros]),
                np.concatenate([ragged.sums(value, at), zeros]),
            ]
            ids = pa.concat_arrays([batch.column(1)[rows], pa.nulls(len(cuts), batch.schema[1].type)])
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    names = ["id", "row", "hash", "shape", "times", "n_tokens", "n_known", "base", "value"]
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, row long, hash long, shape byte, times long, n_tokens long, n_known long"
    schema += ", base double, value double"
    row = F.monotonically_increasing_id().alias("row")
    texts = docs.select(row, F.col(id_col).alias("id"), ragged.text_column(text_col))
    parts = ragged.map_texts(texts, schema, work).join(counts.select("hash", "n"), "hash", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare_log = F.element_at(F.array(*[F.lit(float(x)) for x in model.rare_log]), F.col("shape") + 1)
    return (
        parts.groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(model.total).cast("long").alias("train_tokens"),
            F.sum(F.col("base") + F.col("times") * (log - base_log)).alias("base_score"),
            F.sum(F.col("value") + F.col("times") * (log - rare_log)).alias("score"),
        )
        .drop("row")
    )


def _unlearned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """What :func:`scored` returns without training texts: the number of each text's tokens, none of them known."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ragged.chunks(batch.column(1), CHUNK_BYTES):
            n = pa.array(np.diff(tokens(data, bounds)[2]))
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], n], ["id", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), ragged.text_column(text_col))
    found = ragged.map_texts(texts, f"id {dict(docs.dtypes)[id_col]}, n_tokens long", work)
    none = [F.lit(0).cast("long").alias(c) for c in ("n_known", "train_tokens")]
    return found.select(
        F.col("id").alias(id_col), "n_tokens", *none, F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, whose texts are never learned from."""
    return ragged.id_bucket(id_col, 5) == 1
