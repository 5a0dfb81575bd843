"""Toxicity: a convolutional text classifier on hashed word embeddings.

A word's vector is the sum of the vectors that its whole form and its first
letters hash to, so that unseen forms of a known stem still count.  Filters over
one, two and three neighbouring words run along the whole text; the highest value
of each filter decides.  The network is trained in numpy on all labelled texts, in
groups whose networks are averaged, and a limit for each language is set on texts kept apart.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged
from hirelens.llm.language import NOT_LETTERS

BUCKETS = 1 << 16
STEMS = (3, 4, 5, 6)  # bytes
DIM, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
#: Texts and bytes that one task trains on.
GROUP_TEXTS, GROUP_BYTES = 4000, 1 << 26
PIECE = 1 << 14  # weights sent in one row


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Buckets of the whole word and of its stems, as (words, features); -1 where a word is too short."""
    hashed = [ragged.xxh64(data, starts, ends - starts)]
    for n in STEMS:
        hashed.append(ragged.xxh64(data, starts, np.minimum(ends - starts, n), seed=n))
    out = np.stack(hashed, axis=1).astype(np.int64) & (BUCKETS - 1)
    for i, n in enumerate(STEMS):
        out[ends - starts <= n, i + 1] = -1
    return out


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of each word's form, features of the distinct forms, word bounds of each text)."""
    lower = ragged.LOWER_ASCII[data]
    starts, ends, words = ragged.word_spans(lower, bounds, NOT_LETTERS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, len(STEMS) + 1), np.int64), words
    kind, flat, at = ragged.distinct(lower, starts, ends)
    flat = np.concatenate([flat, np.zeros(ragged.PAD, np.uint8)])
    return kind, word_features(flat, at[:-1], at[1:]), words


@dataclass
class WordFilters:
    """The network; ``vectors`` has one more row, of zeros, for missing features."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    limits: dict[str | None, float] = field(default_factory=dict)
    training: bool = False

    @classmethod
    def start(cls, evidence: np.ndarray, seed: int) -> WordFilters:
        """Small random weights; the first dimension starts as each bucket's ``evidence`` of toxicity."""
        random = np.random.default_rng(seed)
        vectors = random.normal(scale=0.05, size=(BUCKETS + 1, DIM)).astype(np.float32)
        vectors[:-1, 0], vectors[-1] = evidence, 0
        filters = [random.normal(scale=0.1, size=(w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0, 0] = 1 / len(f)
        out = np.concatenate([np.tile(np.eye(1, FILTERS, dtype=np.float32)[0], len(WIDTHS)) * 0.5, [-3]])
        return cls(vectors, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), out.astype(np.float32))

    @classmethod
    def unlearned(cls) -> WordFilters:
        """A network that finds no text toxic."""
        net = cls.start(np.zeros(BUCKETS), 0)
        net.out[:-1], net.out[-1], net.limits = 0, -np.inf, {None: 0.5}
        return net

    def pooled(self, kind: np.ndarray, features: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(highest value of each filter in each text, the word where it stands or -1)."""
        n = len(words) - 1
        best = np.zeros((n, FILTERS * len(WIDTHS)), np.float32)
        where = np.full(best.shape, -1)
        form = self.vectors[features].sum(axis=1)
        for k, f in enumerate(self.filters):
            width = len(f)
            if len(kind) < width:
                continue
            value = (form @ f[0])[kind[: len(kind) - width + 1]]
            for tap in range(1, width):
                value += (form @ f[tap])[kind[tap : len(kind) - width + 1 + tap]]
            last = np.maximum(words[1:] - width + 1, words[:-1])  # windows stay inside their text
            full = np.flatnonzero(last > words[:-1])
            if not len(full):
                continue
            cuts = np.stack([words[:-1][full], last[full]], axis=1).ravel()
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            value = np.concatenate([value, np.full((1, FILTERS), -np.inf, np.float32)])
            top = np.maximum.reduceat(value, np.minimum(cuts, len(value) - 1), axis=0)[::2]
            best[full, own] = np.maximum(top + self.bias[own], 0)
            if self.training:
                for i, row in enumerate(full):
                    where[row, own] = cuts[2 * i] + value[cuts[2 * i] : cuts[2 * i + 1]].argmax(axis=0)
        return best, where

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([x.ravel() for x in (self.vectors, *self.filters, self.bias, self.out)])

    def moved(self, change: np.ndarray) -> WordFilters:
        """The network with ``change`` added to its weights."""
        own = [self.vectors, *self.filters, self.bias, self.out]
        cuts = np.cumsum([x.size for x in own])[:-1]
        new = [x.reshape(old.shape) for x, old in zip(np.split(self.weights() + change, cuts), own)]
        return WordFilters(new[0], new[1:-2], new[-2], new[-1])

    def logits(self, best: np.ndarray) -> np.ndarray:
        return best @ self.out[:-1] + self.out[-1]

    def step(self, kind: np.ndarray, features: np.ndarray, words: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One gradient step on a few texts; only the words that won a filter get a gradient."""
        best, where = self.pooled(kind, features, words)
        error = (1 / (1 + np.exp(-self.logits(best))) - labels).astype(np.float32)
        back = error[:, None] * self.out[:-1] * (best > 0)
        self.out[:-1] -= rate * (error @ best / len(labels) + 1e-4 * self.out[:-1])
        self.out[-1] -= rate * error.mean()
        self.bias -= rate * back.mean(axis=0)
        for k, f in enumerate(self.filters):
            for j in range(FILTERS):
                column = k * FILTERS + j
                live = np.flatnonzero(back[:, column])
                for tap in range(len(f)):
                    own = features[kind[where[live, column] + tap]]
                    grad = back[live, column][:, None]
                    vector = self.vectors[own].sum(axis=1)
                    change = grad * f[tap, :, j]
                    f[tap, :, j] -= rate * (grad * vector).mean(axis=0) if len(live) else 0
                    np.add.at(self.vectors, own, -rate * change[:, None, :] / len(own[0]) if len(live) else 0)
        self.vectors[-1] = 0


def _parts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(number of each word's form, features of the forms) of each text."""
    parts = []
    for _, data, bounds in ragged.chunks(texts):
        kind, features, words = _words(data, bounds)
        for a, b in zip(words, words[1:]):
            own, back = np.unique(kind[a:b], return_inverse=True)
            parts.append((back, features[own]))
    return parts


def learn(examples: DataFrame, epochs: int = 6, rate: float = 0.1, seed: int = 3) -> WordFilters:
    """Train on all rows (place, text, label, lang); a fifth of them trains no weights, only the boundary and the limits.

    ``place`` is a hash of the id.  It deals the texts into groups that one task can hold.
    Each group trains the same first network, and what the groups changed is averaged.
    """
    rows = stored(examples.withColumn("apart", F.pmod("place", F.lit(5)) == 4), "toxicity-examples")
    own = rows.where("NOT apart")
    n, size, toxic = own.agg(F.count("*"), F.sum(F.octet_length("text")), F.sum("label")).first()
    if not n:
        return WordFilters.unlearned()
    net = WordFilters.start(_evidence(own, toxic / n), seed)
    groups = max(-(-n // GROUP_TEXTS), -(-size // GROUP_BYTES))
    net = _trained(own.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups))), net, epochs, rate, seed)
    logits, labels, langs, apart, counts = _logit_counts(rows, net)
    slope, shift = _boundary(logits, labels, counts)
    net.out *= slope
    net.out[-1] += shift
    score = 1 / (1 + np.exp(-(logits * slope + shift)))
    net.limits = _limits(score[apart], labels[apart], langs[apart], counts[apart])
    return net


def _evidence(rows: DataFrame, share: float) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts than in others, shrunk where there is little to go by."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for (_, features), label in zip(_parts(batch.column(0)), batch.column(1).to_pylist()):
                seen[label, np.unique(features)] += 1
        at = np.flatnonzero(seen[:, :-1].any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, seen[:, at])], ["bucket", "clean", "toxic"])

    found = rows.select("text", "label").mapInArrow(task, "bucket long, clean long, toxic long")
    # One row for each bucket, however many texts there are.
    found = found.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, BUCKETS))
    seen[:, found["bucket"].to_numpy()] = found["clean"].to_numpy(), found["toxic"].to_numpy()
    share = min(max(share, 0.01), 0.99)
    likely = (seen[1] + 10 * share) / (seen.sum(axis=0) + 10)
    odds = np.log(likely / (1 - likely)) - np.log(share / (1 - share))
    return np.maximum(odds, 0) / (len(STEMS) + 1)


def _trained(rows: DataFrame, net: WordFilters, epochs: int, rate: float, seed: int) -> WordFilters:
    """The network after each ``group`` of texts has trained it apart from the others.

    A weight moves by the mean change in the groups that changed it, so words that only
    few groups hold count in full.
    """
    first = rows.sparkSession.sparkContext.broadcast(net)

    def train(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("place", "ascending"), ("text", "ascending")])
        own, start = copy.deepcopy(first.value), first.value.weights()
        parts, labels = _parts(texts["text"]), texts["label"].to_numpy().astype(np.float32)
        random, own.training = np.random.default_rng(seed), True
        for epoch in range(epochs):
            for some in np.array_split(random.permutation(len(parts)), -(-len(parts) // 32)):
                own.step(*_joined([parts[i] for i in some]), labels[some], rate / (1 + epoch))
        pieces = np.split(own.weights() - start, range(PIECE, len(start), PIECE))
        return pa.table({"piece": np.arange(len(pieces)), "change": [x.tobytes() for x in pieces]})

    def mean(pieces: pa.Table) -> pa.Table:
        change = np.stack([np.frombuffer(x, np.float32) for x in pieces["change"].to_pylist()])
        change = change.sum(axis=0, dtype=float) / np.maximum((change != 0).sum(axis=0), 1)
        return pa.table({"piece": pieces["piece"][:1], "change": [change.astype(np.float32).tobytes()]})

    schema = "piece long, change binary"
    changes = rows.select("group", "place", "text", "label").groupBy("group").applyInArrow(train, schema)
    # As many bytes as the network has, however many groups there are.
    found = changes.groupBy("piece").applyInArrow(mean, schema).toArrow().sort_by("piece")
    return net.moved(np.frombuffer(b"".join(found["change"].to_pylist()), np.float32))


def _logit_counts(rows: DataFrame, net: WordFilters) -> tuple[np.ndarray, ...]:
    """(logit to two places, label, language or "", whether set apart, number of such texts)."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for own, data, bounds in ragged.chunks(batch.column(0)):
            logits = shared.value.logits(shared.value.pooled(*_words(data, bounds))[0]).astype(float)
            logits = pa.array(np.clip(logits, -50, 50).round(2))
            yield pa.RecordBatch.from_arrays([logits, *[batch.column(i)[own] for i in (1, 2, 3)]], ["logit", *names])

    names = ["label", "lang", "apart"]
    texts = rows.select("text", "label", F.coalesce("lang", F.lit("")).alias("lang"), "apart")
    found = ragged.map_texts(texts, "logit double, label int, lang string, apart boolean", work)
    found = found.groupBy("logit", *names).count().toArrow()
    return tuple(found[c].to_numpy() for c in ("logit", *names, "count"))


def _boundary(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 50, ridge: float = 0.05
) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method.

    Both classes weigh the same however few toxic texts there are.  Where they can be
    told apart, this puts the boundary between their nearest texts.
    """
    share = np.average(labels, weights=counts)
    weight = counts * np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    x = np.stack([logits, np.ones(len(logits))], axis=1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + ridge * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(2), gradient)
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Several texts as one: word forms, their features and word bounds."""
    first = np.cumsum([0, *[len(features) for _, features in parts]])
    kinds = [kind + at for (kind, _), at in zip(parts, first)]
    return np.concatenate(kinds), np.concatenate([f for _, f in parts]), np.cumsum([0, *map(len, kinds)])


def _limits(score: np.ndarray, labels: np.ndarray, langs: np.ndarray, counts: np.ndarray) -> dict[str | None, float]:
    """For each language, the score that best parts toxic from other texts; None holds for all others."""

    def best(own: np.ndarray) -> float:
        if len(np.unique(labels[own])) < 2:
            return 0.5
        tried = np.linspace(0.05, 0.95, 19)
        right = [np.average((score[own] >= t) == labels[own], weights=counts[own]) for t in tried]
        return float(tried[np.flatnonzero(np.isclose(right, max(right)))].mean())

    return {None: best(np.ones(len(score), bool))} | {str(x): best(langs == x) for x in set(langs) if x}


def scored(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
    limit: float = 0.3,
) -> DataFrame:
    """(id, score, predicted, flagged) of every whole text.

    Learned from all labelled texts of the ids in ``learn_from``.  The score depends on
    the text alone.  ``predicted`` holds it against ``limit``, ``flagged`` against the
    limit of the text's language.  Null and empty texts are scored as texts without words.
    Without any text to train on every score is 0.
    """
    known = labels.where(F.col(label_col).isNotNull() & learn_from)
    texts = docs.select(id_col, ragged.text_column(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    # Each task holds its share of the labels and lets the texts pass unsorted, however many labels there are.
    own = known.select(id_col, F.col(label_col).cast("int").alias("label")).hint("shuffle_hash")
    examples = texts.join(own, id_col)
    net = learn(examples.select(F.xxhash64(id_col).alias("place"), "text", "label", "lang"))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            score = 1 / (1 + np.exp(-net.logits(net.pooled(*_words(data, bounds))[0]).astype(float)))
            langs = batch.column(2)[rows].to_pylist()
            own = np.array([net.limits.get(x, net.limits[None]) for x in langs])
            made = [pa.array(score), pa.array((score >= limit).astype(np.int32)), pa.array(score >= own)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *made], ["id", "score", "predicted", "flagged"])

    texts = docs.select(F.col(id_col).alias("id"), ragged.text_column(text_col), F.col(lang_col).cast("string"))
    schema = f"id {dict(docs.dtypes)[id_col]}, score double, predicted int, flagged boolean"
    return ragged.map_texts(texts, schema, work).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, whose labels are never learned from."""
    return ragged.id_bucket(id_col, 4) == 2
