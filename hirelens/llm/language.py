"""Language identification with interpolated Kneser-Ney character models, one for each language.

The models are learned from labelled texts.  A text is given the language whose
model has the lowest cross-entropy per character; a text that no model explains
about as well as the texts it was calibrated on is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import ragged

UNKNOWN = "und"

#: Bytes that may be part of a word: ASCII letters, and whatever is not ASCII.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

#: Symbols a character is drawn from where nothing is known about it.
SYMBOLS = 1 << 16


def _symbols() -> np.ndarray:
    """Each code point as the models see it: letters in lower case, all else 0."""
    if not hasattr(_symbols, "made"):
        made = np.arange(0x110000, dtype=np.int64)
        for i in np.flatnonzero(ragged.character_classes()[:0x20000] == ragged.LETTER):
            lower = chr(i).lower()
            made[i] = ord(lower) if len(lower) == 1 else i
        made[ragged.character_classes() != ragged.LETTER] = 0
        _symbols.made = made
    return _symbols.made


def _padded_words(flat: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All words as symbols with ``order - 1`` zeros before and one after each, and the words' bounds."""
    points = np.frombuffer(flat[: bounds[-1]].tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((flat[: bounds[-1]] & 0xC0) != 0x80)])[bounds]
    lengths = np.diff(chars)
    at = np.concatenate([[0], np.cumsum(lengths + order)])
    out = np.zeros(at[-1], np.int64)
    out[ragged.spread(at[:-1] + order - 1, lengths)] = _symbols()[points]
    return out, at


def _hashes(grams: np.ndarray) -> np.ndarray:
    """A hash for each row of symbols; rows of other lengths hash alike only by chance."""
    h = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        h = (h ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _find(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each hash in a sorted array, or -1."""
    at = np.searchsorted(table, wanted)
    at[at == len(table)] = 0
    return np.where(table[at] == wanted, at, -1) if len(table) else np.full(len(wanted), -1)


@dataclass
class CharacterModels:
    """Log probabilities of character n-grams in every language, in sorted hash arrays by order."""

    languages: list[str]
    order: int
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]
    most: float = np.inf

    @classmethod
    def fit(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> CharacterModels:
        """``grams`` holds n-grams of the highest order as rows of symbols, ``counts`` one column a language."""
        order = grams.shape[1]
        levels = [(grams, counts.astype(float))]
        for _ in range(order - 1):
            # Lower orders count in how many contexts a gram occurs, not how often.
            above, above_counts = levels[-1]
            own, back = np.unique(above[:, 1:], axis=0, return_inverse=True)
            seen = np.zeros((len(own), len(languages)))
            np.add.at(seen, back.ravel(), above_counts > 0)
            levels.append((own, seen))
        made = cls(languages, order, [], [], [], [])
        for own, a in reversed(levels):
            once, twice = (a == 1).sum(0), (a == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            contexts, back = np.unique(own[:, :-1], axis=0, return_inverse=True)
            total, types = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, back.ravel(), a)
            np.add.at(types, back.ravel(), a > 0)
            rest = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
            lower = made.log_probabilities(own[:, 1:]) if own.shape[1] > 1 else np.log(1 / SYMBOLS)
            p = np.maximum(a - discount, 0) / np.maximum(total, 1)[back.ravel()] + rest[back.ravel()] * np.exp(lower)
            for keys, values, to_keys, to_values in (
                (_hashes(own), np.log(p), made.grams, made.log_p),
                (_hashes(contexts), np.log(rest), made.contexts, made.log_back),
            ):
                by = np.argsort(keys)
                to_keys.append(keys[by])
                to_values.append(values[by].astype(np.float32))
        return made

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each row's last symbol after the others, as (rows, languages)."""
        level = grams.shape[1] - 1
        if level < 0:
            return np.full((len(grams), len(self.languages)), np.log(1 / SYMBOLS), np.float32)
        at = _find(self.grams[level], _hashes(grams))
        out = self.log_p[level][at]
        new = np.flatnonzero(at < 0)
        if len(new):
            context = _find(self.contexts[level], _hashes(grams[new, :-1]))
            back = np.where(context[:, None] < 0, 0, self.log_back[level][context])
            lower = self.log_probabilities(grams[new, 1:]) if level else np.float32(np.log(1 / SYMBOLS))
            out[new] = back + lower
        return out

    def score_chunk(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log likelihood of each text by language, its characters, its letters)."""
        starts, ends, words = ragged.word_spans(data, bounds, NOT_LETTERS)
        if not len(starts):
            none = np.zeros(len(bounds) - 1)
            return np.zeros((len(none), len(self.languages))), none, none
        kind, flat, at = ragged.distinct(data, starts, ends)
        symbols, at = _padded_words(flat, at, self.order)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.order)
        sizes = np.diff(at) - self.order + 1
        own = self.log_probabilities(windows[ragged.spread(at[:-1], sizes)])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        by_word = ragged.sums(own.astype(np.float64), edges)
        letters = ragged.sums((symbols > 0).astype(np.int64), at)
        return tuple(ragged.sums(x[kind], words) for x in (by_word, sizes.astype(float), letters))


    def choose(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(best language, its likelihood among all, cross-entropy, whether there is any letter) of each text."""
        likely, chars, letters = self.score_chunk(data, bounds)
        best = likely.argmax(axis=1)
        top = likely[np.arange(len(best)), best]
        score = 1 / np.exp(likely - top[:, None]).sum(axis=1)
        return best, score, -top / np.maximum(chars, 1), letters > 0


def _sampled(rows: DataFrame, lang_col: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each language at most, picked by a hash of the id."""
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    large = {k: int(2**31 * most / n) for k, n in counts.items() if n > most}
    if not large:
        return rows
    limit = F.coalesce(*[F.when(F.col(lang_col) == k, F.lit(v)) for k, v in large.items()], F.lit(2**31))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(2**31)) < limit)


def count_grams(rows: DataFrame, text_col: str, lang_col: str, order: int) -> DataFrame:
    """(lang, gram, n): how often each character n-gram occurs in the texts of each language."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = np.array(batch.column(1).to_pylist())
        for lang in np.unique(langs):
            for _, data, bounds in ragged.chunks(batch.column(0).filter(pa.array(langs == lang))):
                starts, ends, _ = ragged.word_spans(data, bounds, NOT_LETTERS)
                if not len(starts):
                    continue
                kind, flat, at = ragged.distinct(data, starts, ends)
                symbols, at = _padded_words(flat, at, order)
                sizes = np.diff(at) - order + 1
                windows = np.lib.stride_tricks.sliding_window_view(symbols, order)[ragged.spread(at[:-1], sizes)]
                weights = np.repeat(np.bincount(kind, minlength=len(sizes)), sizes)
                _, first, back = np.unique(_hashes(windows), return_index=True, return_inverse=True)
                made = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, order * len(first) + 1, order), pa.int32()),
                    pa.array(windows[first].ravel(), pa.int32()),
                )
                n = np.bincount(back, weights).astype(np.int64)
                own = pa.array([str(lang)] * len(first))
                yield pa.RecordBatch.from_arrays([own, made, pa.array(n)], ["lang", "gram", "n"])

    texts = rows.select(ragged.text_column(text_col), F.col(lang_col).alias("lang"))
    counted = ragged.map_texts(texts, "lang string, gram array<int>, n long", work)
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_texts: int = 2000,
    slack: float = 2.0,
) -> CharacterModels:
    """Fit the models on at most about ``max_texts`` whole texts of each language.

    A tenth of these texts is kept apart to set the limit for rejection: ``slack``
    times the highest cross-entropy per character found there.  Rows without a
    language are left out.  Where no labelled text has a letter, the only language is
    ``und``, which every text with letters fits.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(id_col, text_col, lang_col)
    rows = _sampled(rows, lang_col, id_col, max_texts)
    apart = F.pmod(F.xxhash64(id_col, F.lit("limit")), F.lit(10)) == 0
    counted = count_grams(rows.where(~apart), text_col, lang_col, order).toArrow()
    if not len(counted):
        return CharacterModels.fit([UNKNOWN], np.zeros((1, order), np.int64), np.ones((1, 1)))
    langs, lang_at = np.unique(np.array(counted["lang"].to_pylist()), return_inverse=True)
    grams = counted["gram"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, order)
    grams, at = np.unique(grams, axis=0, return_inverse=True)
    counts = np.zeros((len(grams), len(langs)))
    counts[at.ravel(), lang_at] = counted["n"].to_numpy()
    models = CharacterModels.fit(langs.tolist(), grams, counts)
    highest = identified(rows.where(apart), models, id_col, text_col).agg(F.max("cross_entropy")).first()[0]
    models.most = slack * highest if highest else np.inf
    return models


def identified(docs: DataFrame, models: CharacterModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, cross_entropy, rejected) of every whole text.

    ``score`` is the likelihood of the chosen language among all.  A null text or
    one without letters gets language ``und`` with score 0 and is rejected.  Equally
    good languages are decided in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = dict(docs.dtypes)[id_col]

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, UNKNOWN], object)
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            best, score, entropy, known = models.choose(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[rows],
                    pa.array(names[np.where(known, best, -1)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(entropy, mask=~known),
                    pa.array(~known | (entropy > models.most)),
                ],
                ["id", "lang_pred", "score", "cross_entropy", "rejected"],
            )

    texts = docs.select(F.col(id_col).alias("id"), ragged.text_column(text_col))
    schema = f"id {kind}, lang_pred string, score double, cross_entropy double, rejected boolean"
    return ragged.map_texts(texts, schema, work).withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, models: CharacterModels, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is told; those that :func:`identified` rejects are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        _, _, entropy, known = shared.value.choose(data, bounds)
        return known & (entropy <= shared.value.most)

    return ragged.kept_rows(docs, text_col, keep)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, whose languages are never learned from."""
    return ragged.id_bucket(id_col, 4) == 2
