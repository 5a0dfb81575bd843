"""Whole columns of texts as flat numpy arrays: chunks, word spans and hashes.

Arrow hands a batch of texts to Python as one buffer of UTF-8 bytes with row
bounds.  The helpers here keep that form, so splitting a text into words and
hashing the words takes a few array operations per batch and creates no Python
object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text worked on at once; a longer single text forms its own chunk.
CHUNK_BYTES = 2 << 20

PAD = 40

#: ASCII white space: the space and the bytes 9 to 13.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    everything = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, everything):
            classes[m.start() : m.end()] = kind
    return classes


def text_column(name: str = "text") -> Column:
    """The text with one space after it (null: just the space), so rows never run together."""
    return F.concat(F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(" "))


def spaced(texts: pa.Array) -> pa.Array:
    """What :func:`text_column` gives, for texts that are in an Arrow batch already."""
    return pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")


def kept_rows(docs: DataFrame, text_col: str, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts ``keep`` marks in each chunk."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        marks = [keep(data, bounds) for _, data, bounds in chunks(spaced(batch.column(text_col)))]
        if marks:
            yield batch.filter(pa.array(np.concatenate(marks)))

    return map_texts(docs, docs.schema, work)


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of an id written as text, modulo ``buckets``: a split that any engine can repeat."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, bounds) for runs of rows holding about ``limit`` bytes.

    ``bytes`` is followed by PAD zero bytes, which readers of 8 bytes may touch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, n)
        size = int(at[last] - at[first])
        own = np.zeros(size + PAD, np.uint8)
        own[:size] = flat[at[first] : at[last]]
        yield slice(first, last), own, at[first : last + 1] - at[first]
        first = last


def word_spans(
    data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word bounds of each row) of the runs of bytes that are no separators.

    Every row must end with a separator, as :func:`text_column` sees to.
    """
    inside = ~separators[data[: bounds[-1]]]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, bounds)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of ``data`` at once, equal to Spark's ``xxhash64`` of each string."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    at = starts.astype(np.int64)
    left = lengths.astype(np.int64)
    seed = np.uint64(seed)
    h = np.full(len(at), seed + _P5, np.uint64)
    long = np.flatnonzero(left >= 32)
    if len(long):
        with np.errstate(over="ignore"):
            lanes = [seed + _P1 + _P2, seed + _P2, seed, seed - _P1]
        v = [np.full(len(long), x, np.uint64) for x in lanes]
        pos, live = at[long], np.arange(len(long))
        rest = left[long]
        while len(live):
            for i in range(4):
                v[i][live] = _turn(v[i][live] + eight[pos[live] + 8 * i] * _P2, 31) * _P1
            pos[live] += 32
            rest[live] -= 32
            live = live[rest[live] >= 32]
        mixed = _turn(v[0], 1) + _turn(v[1], 7) + _turn(v[2], 12) + _turn(v[3], 18)
        for x in v:
            mixed = (mixed ^ (_turn(x * _P2, 31) * _P1)) * _P1 + _P4
        h[long], at[long], left[long] = mixed, pos, rest
    h += lengths.astype(np.uint64)
    for _ in range(3):
        more = left >= 8
        if not more.any():
            break
        k = _turn(eight[np.where(more, at, 0)] * _P2, 31) * _P1
        h = np.where(more, _turn(h ^ k, 27) * _P1 + _P4, h)
        at, left = at + 8 * more, left - 8 * more
    tail = eight[at]
    more = left >= 4
    h = np.where(more, _turn(h ^ ((tail & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3, h)
    tail = np.where(more, tail >> np.uint64(32), tail)
    left = left - 4 * more
    for i in range(3):
        byte = (tail >> np.uint64(8 * i)) & np.uint64(0xFF)
        h = np.where(left > i, _turn(h ^ (byte * _P5), 11) * _P1, h)
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of each range's content, bytes of the distinct contents, their bounds), in order of appearance."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    flat = data[spread(starts, ends - starts)]
    found = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(flat)]
    ).dictionary_encode()
    _, at, own = found.dictionary.buffers()
    at = np.frombuffer(at, np.int32)[: len(found.dictionary) + 1].astype(np.int64)
    return found.indices.to_numpy(), np.frombuffer(own, np.uint8)[: at[-1]] if own else flat, at


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i along the first axis; empty ranges give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


def map_texts(
    docs: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """The rows that ``work`` makes of each Arrow batch of ``docs``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch)

    return docs.mapInArrow(task, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def summed_products(rows: DataFrame, make: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``z.T @ z`` over the matrices ``z`` that ``make`` gives for all batches.

    Each task sums its own and Spark adds the cells up, so that the driver gets one
    matrix, whatever the number of rows.  Without rows the result is empty.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                z = make(batch)
                total = total + z.T @ z
        if np.ndim(total):
            own = total[np.triu_indices(len(total))]
            cells = np.arange(len(own), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(own)], ["cell", "value"])

    cells = rows.mapInArrow(task, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    size = int((2 * len(cells)) ** 0.5)
    total = np.zeros((size, size))
    upper, at = np.triu_indices(size), cells["cell"].to_numpy()
    total[upper[0][at], upper[1][at]] = cells["value"].to_numpy()
    return np.triu(total) + np.triu(total, 1).T
