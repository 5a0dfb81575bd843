"""Benchmark decontamination: documents that hold passages of test items, some words changed.

Seeds are masks over neighbouring words that look at some positions and ignore the
others, so a changed word spoils only the seeds that look at it.  The seeds of all
documents are joined with those of the test items; around every hit the two texts
are then compared word by word along the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged

#: Word positions that a seed looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7))

#: Items of fewer than SHORT words have these seeds as well: one of them hits wherever four of five words are equal.
SHORT = 12
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))

#: The filter that tells which document seeds can occur in a test item has at least so many bits for each seed.
#: It is sent to every task, so it takes 4 MB (2^25 bits) to 64 MB; from there on it lets more seeds pass.
BITS_PER_SEED = 128
SMALLEST_FILTER, LARGEST_FILTER = 25, 29
FILTER_PROBES = 3

#: Test items are searched for by length: those of up to 256 words together, then of up to 4,096 words, and so on.
LENGTHS, NEXT_LENGTHS = 256, 16

NOT_WORDS = np.ones(256, bool)
NOT_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word in lower case, word bounds of each text); words are letters and digits."""
    lower = ragged.LOWER_ASCII[data]
    starts, ends, words = ragged.word_spans(lower, bounds, NOT_WORDS)
    return ragged.xxh64(lower, starts, ends - starts), words


def seeds(words: np.ndarray, mask: tuple[int, ...], salt: int) -> np.ndarray:
    """The seed hash at every word; the last few have none."""
    n = len(words) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, salt + 1, np.uint64)
    for i in mask:
        h = (h ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def _probes(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The places of each hash in a filter of ``size`` bits."""
    for i in range(FILTER_PROBES):
        yield (hashes >> np.uint64(i * 13)) & np.uint64(size - 1)


def item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, words array<long>) of every test item."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            hashes, words = word_hashes(data, bounds)
            made = pa.ListArray.from_arrays(pa.array(words, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], made], ["item_id", "words"])

    texts = items.select(F.col(id_col).alias("item_id"), ragged.text_column(text_col))
    return ragged.map_texts(texts, f"item_id {dict(items.dtypes)[id_col]}, words array<long>", work)


def item_seeds(words: DataFrame) -> DataFrame:
    """(item_id, item_at, seed) of every mask at every word of the test items."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for item, own in zip(batch.column(0), batch.column(1)):
            own = own.values.to_numpy().view(np.uint64)
            for k, mask in enumerate(MASKS + SHORT_MASKS if len(own) < SHORT else MASKS):
                made = seeds(own, mask, k).view(np.int64)
                at = np.arange(len(made), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(made), batch.schema[0].type), pa.array(at), pa.array(made)],
                    ["item_id", "item_at", "seed"],
                )

    return ragged.map_texts(words, f"item_id {words.dtypes[0][1]}, item_at int, seed long", work)


def seed_filter(found: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds, eight bits to a byte.

    Its size follows the number of seeds, and Spark merges its parts before they reach the driver.
    """
    size = 1 << min(LARGEST_FILTER, max(SMALLEST_FILTER, (BITS_PER_SEED * found.count() - 1).bit_length()))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for bits in _probes(batch.column(0).to_numpy().view(np.uint64), size):
            yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int32))], ["bit"])

    bits = ragged.map_texts(found.select("seed"), "bit int", work)
    words = (
        bits.groupBy(F.shiftright("bit", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit & 31)")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(size // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def passages(docs: DataFrame, id_col: str, text_col: str, known: np.ndarray, margin: int) -> DataFrame:
    """(id, start, words, hits) of the parts of documents around seeds that pass the filter.

    ``words`` reaches ``margin`` words beyond the first and the last hit, so it
    holds the whole of any test item that a hit belongs to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            hashes, words = word_hashes(data, bounds)
            at, keys = [], []
            for k, mask in enumerate(MASKS + SHORT_MASKS):
                made = seeds(hashes, mask, k)
                hit = np.arange(len(made))
                for bits in _probes(made, 8 * len(packed)):
                    bits = bits[hit].astype(np.int64)
                    hit = hit[(packed[bits >> 3] >> (bits & 7)) & 1 == 1]
                if not len(hit):
                    continue
                text = np.searchsorted(words, hit, "right") - 1
                hit = hit[hit + mask[-1] < words[text + 1]]  # a seed lies within one text
                at.append(hit)
                keys.append(made[hit])
            if not at or not sum(map(len, at)):
                continue
            at, keys = np.concatenate(at), np.concatenate(keys)
            by = np.argsort(at, kind="stable")
            at, keys = at[by], keys[by]
            text = np.searchsorted(words, at, "right") - 1
            new = np.concatenate([[True], (np.diff(at) > 2 * margin) | (np.diff(text) > 0)])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            start = np.maximum(at[first] - margin, words[text[first]])
            end = np.minimum(at[last] + margin, words[text[first] + 1])
            lists = lambda values, sizes: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values)
            )
            ids = batch.column(0)[rows].take(pa.array(text[first]))
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(start - words[text[first]]),
                    lists(hashes[ragged.spread(start, end - start)].view(np.int64), end - start),
                    lists(at - np.repeat(start, last - first + 1), last - first + 1),
                    lists(keys.view(np.int64), last - first + 1),
                ],
                ["id", "start", "words", "hit_at", "hit_seed"],
            )

    texts = docs.select(F.col(id_col).alias("id"), ragged.text_column(text_col))
    schema = f"id {dict(docs.dtypes)[id_col]}, start long, words array<long>, hit_at array<long>, hit_seed array<long>"
    return ragged.map_texts(texts, schema, work)


def longest_overlap(same: np.ndarray, least: float) -> tuple[int, int]:
    """The longest range, from one equal word to another, in which at least the share ``least`` is equal."""
    gain = np.concatenate([[0.0], np.cumsum(same - least)])
    lowest = np.minimum.accumulate(np.where(np.append(same, False), gain, np.inf))
    # For each end, the first start from which the sum up to there is not negative.
    starts = len(gain) - np.searchsorted(lowest[::-1], gain + 1e-9, "right")
    sizes = np.where(np.append(False, same), np.arange(len(gain)) - starts, 0)
    end = int(sizes.argmax())
    return (int(starts[end]), end) if sizes[end] > 0 else (0, 0)


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    similarity: float = 0.8,
) -> DataFrame:
    """(id, item_id, first_word, n_words, n_equal): the passages of test items that documents hold.

    A passage counts when it covers ``min_words`` words of the item, or the whole of
    a shorter item, and at least the share ``similarity`` of its words are equal at
    their places.  Of several in one document, the longest is given for each item.
    Items of fewer than five words are too common to tell and are never reported.
    Null and empty texts hold nothing.  Rows that repeat an id count as one document.

    The part of a document that is compared is as wide as the longest item searched for,
    so much longer items are searched for apart, in a further pass over the documents.
    """
    words = stored(item_words(items.where(F.col(item_text_col).isNotNull()), item_id_col, item_text_col), "item-words")
    size = F.size("words")
    longest = words.agg(F.max(size)).first()[0] or 0
    above, upto, checked = -1, LENGTHS, []
    while not checked or above < longest:
        own = words.where((size > above) & (size <= upto))
        margin = own.agg(F.max(size)).first()[0]
        if margin is not None or not longest:
            checked.append(_compared(docs, own, id_col, text_col, margin or 0, min_words, similarity))
        above, upto = upto, upto * NEXT_LENGTHS
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_words", "n_equal", -F.col("first_word")))
    found = reduce(DataFrame.union, checked).groupBy("id", "item_id").agg(best.alias("best"))
    return found.select(F.col("id").alias(id_col), "item_id", "best.*")


def _compared(
    docs: DataFrame, words: DataFrame, id_col: str, text_col: str, margin: int, min_words: int, similarity: float
) -> DataFrame:
    """The passages that :func:`contaminated` chooses from, for items of at most ``margin`` words."""
    found = stored(item_seeds(words), "item-seeds")
    parts = stored(passages(docs, id_col, text_col, seed_filter(found), margin + MASKS[-1][-1]), "passages")
    part = parts.withColumn("part", F.xxhash64("id", "start", "words"))
    hits = part.select("part", F.explode(F.arrays_zip("hit_at", "hit_seed")).alias("hit"))
    offsets = (
        hits.select("part", "hit.hit_at", F.col("hit.hit_seed").alias("seed"))
        .join(found, "seed")
        .select("part", "item_id", (F.col("hit_at") - F.col("item_at")).alias("offset"))
        .distinct()
    )
    pairs = offsets.join(part.select("part", "id", "start", "words"), "part").join(
        words.withColumnRenamed("words", "item"), "item_id"
    )

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kept, made = [], []
        start, offset = (batch.column(i).to_numpy() for i in (2, 3))
        for i, (own, item) in enumerate(zip(batch.column(4), batch.column(5))):
            own, item = own.values.to_numpy(), item.values.to_numpy()
            at = np.arange(len(item)) + offset[i]
            inside = (at >= 0) & (at < len(own))
            same = inside & (own[np.where(inside, at, 0)] == item)
            a, b = longest_overlap(same, similarity)
            if b - a >= min(min_words, similarity * len(item)) and len(item) >= 5:
                kept.append(i)
                made.append((start[i] + offset[i] + a, b - a, int(same[a:b].sum())))
        numbers = np.array(made, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i).take(pa.array(kept, pa.int32())) for i in (0, 1)), *map(pa.array, numbers.T)],
            ["id", "item_id", "first_word", "n_words", "n_equal"],
        )

    kinds = dict(pairs.dtypes)
    schema = f"id {kinds['id']}, item_id {kinds['item_id']}, first_word long, n_words long, n_equal long"
    return ragged.map_texts(pairs.select("id", "item_id", "start", "offset", "words", "item"), schema, work)
