"""Byte-level BPE encoding and decoding of whole texts, in numpy over Arrow batches.

A batch of texts is split into pieces by character class, equal pieces are
encoded once, and the token ids are put back in text order.  Pieces are encoded
together in padded matrices, one for each range of lengths: in every round each
row merges its leftmost pair of lowest rank, and rows that are done leave the
matrix.  The ids equal those of the tiktoken library for the same ranks and the
split pattern ::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm import ragged

NO_RANK = np.int32(2**31 - 1)

#: Pieces longer than this are merged one by one with a heap instead of in a matrix.
MATRIX_BYTES = 256

#: Bytes of text encoded together: the more, the more often a piece repeats.
CHUNK_BYTES = 4 << 20

#: Cells of one matrix, which bounds the memory of a round.
MATRIX_CELLS = 1 << 20

class Vocabulary:
    """Token ranks with what encoding and decoding look up: pair ranks by hash, and token bytes.

    ``ranks`` is the text of a rank file: one base64 token and its rank a line,
    where ranks run from 0 and every single byte is a token.
    """

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
        tokens = sorted(self.ranks, key=self.ranks.__getitem__)
        all_bytes = all(bytes([i]) in self.ranks for i in range(256))
        if not all_bytes or [self.ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps and cover every byte")
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self._fill_pairs(tokens)
        self.classes = ragged.character_classes()
        ids, at = self.encode_pieces(self.bytes, self.starts, self.lengths)
        whole = (np.diff(at) == 1) & (ids[at[:-1]] == np.arange(len(tokens)))
        #: Tokens that merging their own bytes does not give.
        self.unmerged = {tokens[i] for i in np.flatnonzero(~whole)}

    def _fill_pairs(self, tokens: list[bytes]) -> None:
        """An open-addressed hash table from (left id, right id) to the rank of the joined token."""
        pairs = [
            (self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r)
            for r, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
        at, waiting, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(waiting):
            self.probes += 1
            free = waiting[self.keys[at[waiting]] == -1]
            self.keys[at[free]] = keys[free]  # of several, the last stays
            placed = free[self.keys[at[free]] == keys[free]]
            self.values[at[placed]] = values[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            at[waiting] = (at[waiting] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; NO_RANK if it is no token, or if an id is negative."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.values[at], NO_RANK)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % len(self.keys)
            hit = self.keys[at[open_]]
            out[open_] = np.where(hit == keys[open_], self.values[at[open_]], NO_RANK)
            open_ = open_[(hit != keys[open_]) & (hit != -1)]
        return np.where((left | right) < 0, NO_RANK, out)

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of ids padded with -1, until no pair has a rank."""
        out = np.full_like(ids, -1)
        rows, columns = np.arange(len(ids)), np.arange(ids.shape[1])
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                out[rows[done], : ids.shape[1]] = ids[done]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            ids[here, at] = best
            # Close the gap that the right half leaves: every later column moves by one.
            later = columns[None, : ids.shape[1] - 1] > at[:, None]
            ids = np.where(later, ids[:, 1:], ids[:, :-1])
            ranks = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            if ranks.shape[1]:
                right = np.minimum(at + 1, ids.shape[1] - 1)
                new = self.pair_ranks(ids[here, at], np.where(at + 1 < ids.shape[1], ids[here, right], -1))
                ranks[here, np.minimum(at, ranks.shape[1] - 1)] = np.where(
                    at < ranks.shape[1], new, ranks[here, -1]
                )
                left = np.flatnonzero(at > 0)
                ranks[left, at[left] - 1] = self.pair_ranks(ids[left, at[left] - 1], ids[left, at[left]])
        return out

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """The same merges for one long piece, with a heap of pairs and links to the neighbours."""
        ids = self.byte_ids[piece].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)

        def push(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                rank = int(self.pair_ranks(np.array([ids[i]]), np.array([ids[after[i]]]))[0])
                if rank != NO_RANK:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            push(i)
            push(before[i])
        return np.array([x for x in ids if x >= 0], np.int32)

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds of each piece's ids) of byte ranges of ``data``."""
        counts, parts = np.zeros(len(starts), np.int64), []
        edge = 1
        while edge < 2 * MATRIX_BYTES and len(starts):
            bucket = np.flatnonzero((lengths > edge // 2) & (lengths <= edge))
            width = int(lengths[bucket].max()) if len(bucket) else 1
            for i in range(0, len(bucket), max(1, MATRIX_CELLS // width)):
                own = bucket[i : i + max(1, MATRIX_CELLS // width)]
                inside = np.arange(width)[None, :] < lengths[own][:, None]
                cells = np.where(inside, starts[own][:, None] + np.arange(width), 0)
                merged = self._merge_matrix(np.where(inside, self.byte_ids[data[cells]], -1).astype(np.int32))
                used = merged >= 0
                counts[own] = used.sum(axis=1)
                parts.append((own, merged[used]))
            edge *= 2
        for i in np.flatnonzero(lengths > edge // 2):
            ids = self._merge_long(data[starts[i] : starts[i] + lengths[i]])
            counts[i] = len(ids)
            parts.append((np.array([i]), ids))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(bounds[-1], np.int32)
        for own, made in parts:
            ids[ragged.spread(bounds[own], counts[own])] = made
        return ids, bounds

    def split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the pieces of all texts start, in bytes; the pieces cover the texts without gaps."""
        size = int(bounds[-1])
        if not size:
            return np.zeros(0, np.int64)
        points = np.frombuffer(data[:size].tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        kinds = self.classes[points]
        heads = np.flatnonzero((data[:size] & 0xC0) != 0x80)  # byte position of each character
        n = len(points)
        new_text = np.zeros(n + 1, bool)
        new_text[np.searchsorted(heads, bounds)] = True
        changes = np.ones(n + 1, bool)
        changes[1:n] = kinds[1:] != kinds[:-1]
        changes |= new_text
        cut = changes.copy()
        space = kinds == ragged.SPACE
        # White space before a word: its last character stands alone or, if a blank, joins the word.
        last_space = np.zeros(n, bool)
        last_space[:-1] = space[:-1] & ~space[1:] & ~new_text[1:n]
        cut[:-1] |= last_space
        blank = np.flatnonzero(last_space & (points == 32))
        cut[blank + 1] = False
        # Contractions: an apostrophe that opens a piece, with the letters right after it.
        quote = np.flatnonzero((points == 39) & cut[:-1])
        ahead = np.concatenate([points, np.zeros(2, np.uint32)])
        one, two = ahead[quote + 1], ahead[quote + 2]
        same = ~new_text[np.minimum(quote + 1, n)]
        same_two = same & ~new_text[np.minimum(quote + 2, n)]
        short = same & np.isin(one, [ord(c) for c in "stmd"])
        longer = same_two & np.isin(one * 65536 + two, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")])
        for at, size_ in ((quote[short], 2), (quote[longer], 3)):
            cut[at + 1] = False
            cut[np.minimum(at + size_, n)] = True
        return heads[np.flatnonzero(cut[:-1])]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds of each text's ids) of the texts of a chunk."""
        starts = self.split(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        offsets = np.append(starts, bounds[-1]).astype(np.int32)
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ).dictionary_encode()
        kind = pieces.indices.to_numpy()
        _, at, flat = pieces.dictionary.buffers()
        at = np.frombuffer(at, np.int32)[: len(pieces.dictionary) + 1].astype(np.int64)
        flat = np.frombuffer(flat, np.uint8)
        lengths = np.diff(at)
        ids, own = self.encode_pieces(flat, at[:-1], lengths)
        first, count = own[:-1].copy(), np.diff(own)
        if self.unmerged:
            # A piece that is itself a token stays whole, also where merging would not get there.
            for i, piece in enumerate(pieces.dictionary.to_pylist()):
                if piece in self.unmerged:
                    ids[first[i]], count[i] = self.ranks[piece], 1
        counts = count[kind]
        token_at = np.concatenate([[0], np.cumsum(counts)])
        return ids[ragged.spread(first[kind], counts)], token_at[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.bytes[ragged.spread(self.starts[ids], self.lengths[ids])]

    @cached_property
    def decimals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every id in decimal with a space after it: bytes, starts and lengths."""
        texts = [b"%d " % i for i in range(len(self.lengths))]
        lengths = np.array([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


_open: dict[str, Vocabulary] = {}


def vocabulary(name: str) -> Vocabulary:
    """The vocabulary of a rank file that Spark has sent to this worker, read once per process."""
    if name not in _open:
        with open(SparkFiles.get(name), "rb") as f:
            _open[name] = Vocabulary(f.read())
    return _open[name]


def send_ranks(docs: DataFrame, rank_file: str) -> str:
    """Send a rank file (about 1 MB) to every executor; returns the name to open it by."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def encoded(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) of each whole text; a null text gives an empty array.

    An earlier column of that name is replaced.
    """
    name = send_ranks(docs, rank_file)
    out = docs.drop("token_ids").withColumn("token_ids", F.array().cast("array<int>"))
    columns = out.columns

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        for rows, data, bounds in ragged.chunks(batch.column(text_col), CHUNK_BYTES):
            ids, at = words.encode(data, bounds)
            made = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
            kept = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], made], columns)

    return ragged.map_texts(out, out.schema, work)


def decoded(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for in ``out_col``, which replaces one of that name.

    Null ids give an empty text.
    """
    name = send_ranks(docs, rank_file)
    out = docs.drop(out_col).withColumn(out_col, F.lit("").cast("string"))
    columns = out.columns

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        texts = [
            words.decode(np.asarray(x.values if x.is_valid else [], np.int64)).tobytes().decode("utf-8", "replace")
            for x in batch.column(ids_col)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], columns)

    return ragged.map_texts(out, out.schema, work)


def digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both, one row per document.

    (id, n_tokens, ids_sha256, decoded_sha256): SHA-256 of the decimal ids joined by
    one space, and of the bytes that those ids decode to.  A null text counts as empty.
    """
    name = send_ranks(docs, rank_file)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        digits, digit_at, digit_n = words.decimals
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for rows, data, bounds in ragged.chunks(batch.column(1), CHUNK_BYTES):
            ids, at = words.encode(data, bounds)
            size = np.concatenate([[0], np.cumsum(words.lengths[ids])])[at]
            back = words.decode(ids)
            chars = np.concatenate([[0], np.cumsum(digit_n[ids])])[at]
            text = digits[ragged.spread(digit_at[ids], digit_n[ids])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[rows],
                    pa.array(np.diff(at)),
                    pa.array([sha(text[a : max(a, b - 1)]) for a, b in zip(chars, chars[1:])]),
                    pa.array([sha(back[a:b]) for a, b in zip(size, size[1:])]),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return ragged.map_texts(texts, schema, work).withColumnRenamed("id", id_col)
