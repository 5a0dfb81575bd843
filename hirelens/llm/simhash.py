"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Links are found by the pigeonring principle.  A fingerprint is cut into one
more segment than bits may differ, and the segments are laid on a ring.  If two
fingerprints differ in at most k bits, then from some segment on, every chain of
consecutive segments stays within its share of the k differences: the first
segment is equal, the first two differ in at most one bit, and so on.  The first
two conditions give the keys under which candidates meet; the longer chains prune
candidates before the full Hamming distance is taken.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import stored
from hirelens.llm import ragged
from hirelens.operators.graph import connected_components

BITS = 64


def _set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many hashes of each row have each bit set, as (rows, 64).

    Eight counters of a byte each are added at once, over runs of at most 255
    hashes, so that no counter overflows.
    """
    runs = -(-np.diff(bounds) // 255)
    run_row = np.repeat(np.arange(len(runs)), runs)
    first = np.cumsum(runs) - runs
    cuts = bounds[run_row] + 255 * (np.arange(len(run_row)) - first[run_row])
    out = np.zeros((len(runs), 8, 8), np.int64)
    if len(cuts):
        ones = np.uint64(0x0101010101010101)
        for k in range(8):
            packed = np.add.reduceat((hashes >> np.uint64(k)) & ones, cuts)
            counted = packed.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
            out[:, :, k] = ragged.sums(counted, np.append(first, len(cuts)))
    return out.reshape(-1, BITS)


def fingerprint_chunk(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> np.ndarray:
    """SimHash of each text of a chunk (see :func:`fingerprints`)."""
    size = int(bounds[-1])
    text = ragged.LOWER_ASCII[data[:size]]
    inside = ~ragged.WHITE_SPACE[text]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    # Words with exactly one space after each.
    packed = np.zeros(int(keep.sum()) + ragged.PAD, np.uint8)
    packed[: len(packed) - ragged.PAD] = np.where(inside, text, 32)[keep]
    at = np.concatenate([[0], np.cumsum(keep)])[bounds]
    starts, ends, words = ragged.word_spans(packed, at)
    count = np.diff(words)
    shingles = np.where(count >= shingle_words, count - shingle_words + 1, np.minimum(count, 1))
    first = ragged.spread(words[:-1], shingles)
    last = first + np.repeat(np.minimum(count, shingle_words), shingles) - 1
    hashes = ragged.xxh64(packed, starts[first], ends[last] - starts[first])
    ones = _set_bits(hashes, np.concatenate([[0], np.cumsum(shingles)]))
    bits = 2 * ones > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, id_col: str, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A bit is set when it is set in more than half of the shingles' XXH64
    hashes, repeated shingles counting each time.  A text of fewer words forms one
    shingle; a null, empty or blank text has fingerprint 0.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ragged.chunks(batch.column(1)):
            made = fingerprint_chunk(data, bounds, shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(made)], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), ragged.text_column(text_col))
    return ragged.map_texts(texts, "id long, fingerprint long", work)


def ring_segments(max_bits: int) -> list[int]:
    """Masks of max_bits + 1 segments of nearly equal width, lowest bits first."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def candidate_keys(max_bits: int) -> list[int]:
    """Masks under which fingerprints must agree to be candidates, two for each start on the ring.

    The second segment of a chain may differ in one bit, so one of its halves is equal.
    """
    ring, keys = ring_segments(max_bits), []
    for i, segment in enumerate(ring):
        follower = ring[(i + 1) % len(ring)]
        low = follower & -follower
        half = low * ((1 << (follower.bit_count() // 2)) - 1)
        keys += [segment | half, segment | (follower ^ half)]
    return keys


def link_bucket(prints: np.ndarray, chains: list[tuple[np.uint64, int]]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected in one bucket: at most one for each fingerprint.

    Searching outwards from one fingerprint at a time, each comparison is only with
    those not reached yet, so a dense group costs little and yields no pairs twice.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.arange(len(left))
            apart = prints[left] ^ prints[at]
            for mask, most in chains:
                near = near[np.bitwise_count(apart[near] & mask) <= most]
                if not len(near):
                    break
            if len(near):
                reached = left[near]
                yield from ((at, x) for x in reached)
                front += reached.tolist()
                left = np.delete(left, near)


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst) links that join distinct fingerprints just as all pairs within ``max_bits`` would.

    ``prints`` holds distinct fingerprints with an ``id`` each.  Rows that share a
    key are sorted together and compared inside their task; the result has no more
    rows than keys, however many copies a group has.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be from 1 to 15")
    ring = ring_segments(max_bits)
    chains = []
    for i in range(len(ring)):
        mask, chain = 0, []
        for length in range(1, len(ring) + 1):
            mask |= ring[(i + length - 1) % len(ring)]
            chain.append((np.uint64(mask), length * max_bits // len(ring)))
        chains.append(chain[1:])
    keys = [
        F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("v"))
        for k, m in enumerate(candidate_keys(max_bits))
    ]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64, np.int64)]
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                kept = [np.concatenate(x) for x in zip(kept, new)]
            k, v, ids, prints_ = kept
            if not len(k):
                continue
            cuts = np.flatnonzero((k[1:] != k[:-1]) | (v[1:] != v[:-1])) + 1
            cuts = np.concatenate([[0], cuts, [len(k)] if batch is None else []]).astype(np.int64)
            found = []
            for j in np.flatnonzero(np.diff(cuts) > 1):
                a, b = cuts[j], cuts[j + 1]
                found += [(a + x, a + y) for x, y in link_bucket(prints_[a:b].view(np.uint64), chains[k[a] // 2])]
            if found:
                pairs = ids[np.array(found)]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])
            kept = [x[cuts[-1] :] for x in kept]  # the last bucket may go on in the next batch

    return (
        prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
        .select("key.k", "key.v", "id", "fingerprint")
        .repartition("k", "v")
        .sortWithinPartitions("k", "v")
        .mapInArrow(task, "src long, dst long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) of every row: the smallest id reachable over near-equal fingerprints.

    Equal fingerprints are reduced to their smallest id first, so a group of exact
    copies takes part in the search as one row.  Fingerprint 0, of texts without
    words, links like any other.  Ids must be integers and not null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    found = connected_components(stored(links(distinct, max_bits), "fingerprint-links"))
    groups = distinct.join(found, distinct.id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
