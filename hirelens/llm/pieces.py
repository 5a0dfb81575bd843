"""Encoding and decoding with the merge-type (BPE) models of the sentencepiece library.

The library merges neighbouring pieces by score until none is left to merge.  Its result
is the one sequence of pieces in which every two neighbours, merged anew from their
characters, come out as those same two.  So a text can be encoded from left to right:
take the longest piece that starts here (all are found in one Aho-Corasick pass), keep it
if it fits the piece before, else try the next shorter one, and step back where none
fits.  A position that was stepped back from is no boundary in any encoding, and a bit
remembers it, so the work stays in proportion to the text.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm import ragged

#: What stands for a blank inside pieces.
BLANK = "▁"

#: Bytes of text encoded together: the more, the more often a word repeats.
CHUNK_BYTES = 4 << 20

#: Words up to this number of bytes are encoded once and remembered, as many as WORDS_KEPT.
SHORT_WORD = 48
WORDS_KEPT = 1 << 18

#: Rows of a batch worked on at once, which bounds the copies of their texts.
ROWS = 1000

#: Score of two neighbours that form no piece.
NEVER = float("-inf")

#: Pairs of pieces whose fit is remembered.
PAIRS_KEPT = 1 << 18

codecs.register_error("mark each byte", lambda e: ("�" * (e.end - e.start), e.end))


class Remembered(dict):
    """What ``make`` gives for each key asked for.  It starts anew when ``limit`` keys are held."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PieceModel:
    """The pieces of a model file, with what encoding and decoding look up.

    The model must be of the merge type with byte fallback, leave characters as they are
    and put one blank before each text; any other raises ValueError.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        if model.normalize(" ﬁ  Å ") != f"{BLANK * 2}ﬁ{BLANK * 2}Å{BLANK}":
            raise ValueError("the model changes characters or drops blanks")
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the model has no pieces for single bytes")
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.finder = ahocorasick.Automaton()
        for name in self.ids:
            if len(name) > 1:
                self.finder.add_word(name, (len(name) - 1, name))
        self.finder.make_automaton()
        #: Where no piece has a blank after another character, texts can be encoded word by word.
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", name) for name in self.ids)
        within = [b"" if model.is_control(i) else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
        within[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for b, i in enumerate(self.byte_ids):
            within[i] = bytes([b])
        # A piece that comes first in a text loses the blank that encoding puts there.
        first = list(within)
        for name, i in self.ids.items():
            first[i] = within[i][1:] if name.startswith(BLANK) else within[i]
        #: The bytes of each piece, then those of each piece where it comes first.
        self.bytes = pa.array(within + first, pa.large_binary())
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.edges = Remembered(self._edges, PAIRS_KEPT)
        self.fits = Remembered(self._fits, PAIRS_KEPT)
        self.shorter = Remembered(self._shorter, PAIRS_KEPT)
        self.packed = Remembered(self._packed, PAIRS_KEPT)
        self.short_words = Remembered(self.encode_word, WORDS_KEPT)

    def _edges(self, piece: str) -> tuple[list[str], list[str]]:
        """The parts at the left and the right edge of a piece while it is merged from its characters.

        Neighbours of best score merge first, and the leftmost of equals.  A piece that
        its own characters don't merge to has no edges.
        """
        parts = list(piece)
        firsts, lasts = parts[:1], parts[-1:]
        while len(parts) > 1:
            pairs = enumerate(zip(parts, parts[1:]))
            joined = [(self.scores[a + b], -i) for i, (a, b) in pairs if a + b in self.scores]
            if not joined:
                return [], []
            i = -max(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                firsts.append(parts[0])
            if i == len(parts) - 1:
                lasts.append(parts[-1])
        return firsts, lasts

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second piece may follow the first: merged anew, no merge crosses their seam.

        At the start of a word, where the first is empty, any piece that its characters merge to may stand.
        """
        left, right = pair
        if not left or not self.edges[right][0]:
            return bool(self.edges[right][0])
        a, b = iter(self.edges[left][1]), iter(self.edges[right][0])
        last, first = next(a), next(b)
        longer_last, longer_first = next(a, None), next(b, None)
        score = self.scores.get
        while True:
            across = score(last + first, NEVER)
            left_next, right_next = score(longer_last, NEVER), score(longer_first, NEVER)
            if across > left_next and across >= right_next:
                return False
            if left_next >= right_next:
                if left_next == NEVER:
                    return True
                last, longer_last = longer_last, next(a, None)
            else:
                first, longer_first = longer_first, next(b, None)

    def _shorter(self, piece: str) -> str:
        """The next shorter piece that ``piece`` starts with, at least its first character."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), "")

    def split_word(self, word: str) -> list[str]:
        """The pieces of a word; a character that starts no longer piece stands alone."""
        longest = list(word)
        for end, (back, piece) in self.finder.iter(word):
            longest[end - back] = piece  # later ends come later, so the longest stays
        fits, shorter = self.fits, self.shorter
        failed = bytearray(len(word) // 8 + 1)
        found, at, last, piece = [], 0, "", longest[0]
        while True:
            end = at + len(piece)
            if fits[last, piece] and not failed[end >> 3] >> (end & 7) & 1:
                found.append(piece)
                if end == len(word):
                    return found
                at, last, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while not piece:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter[found.pop()]
                at -= len(last)
                last = found[-1] if found else ""

    def _packed(self, piece: str) -> bytes:
        """The ids that stand for a piece, or for the bytes of a character that is none, as 32-bit integers."""
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode_word(self, word: bytes) -> bytes:
        """The ids of a word's pieces, packed."""
        return b"".join(map(self.packed.__getitem__, self.split_word(word.decode().replace(" ", BLANK))))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds of each text's ids) of a chunk of texts from :func:`opened_by_blank`.

        Equal words of a chunk are encoded once.
        """
        size = int(bounds[-1])
        if not size:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        opens = np.zeros(size, bool)
        if self.by_word:
            blank = data[:size] == ord(" ")
            opens[1:] = blank[1:] & ~blank[:-1]
        opens[bounds[bounds < size]] = True
        starts = np.flatnonzero(opens)
        kind, flat, at = ragged.distinct(data, starts, np.append(starts[1:], size))
        words, known, alone = flat.tobytes(), self.short_words, self.encode_word
        spans = zip(at.tolist(), at[1:].tolist())
        found = [known[words[a:b]] if b - a <= SHORT_WORD else alone(words[a:b]) for a, b in spans]
        counts = np.array(list(map(len, found))) // 4
        ids, first = np.frombuffer(b"".join(found), np.int32), np.cumsum(counts) - counts
        word_at = np.concatenate([[0], np.cumsum(counts[kind])])
        return ids[ragged.spread(first[kind], counts[kind])], word_at[np.searchsorted(starts, bounds)]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for, as :meth:`decode_rows` gives it."""
        return self.decode_rows(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_rows(self, ids: pa.ListArray) -> pa.Array:
        """The text that each row's ids stand for, without the blank that encoding puts first.

        Bytes that form no character become U+FFFD one by one.  Null ids give an empty text.
        """
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        shown = np.append(np.flatnonzero(~self.control[flat]), len(flat))
        first = shown[np.searchsorted(shown, bounds[:-1])]
        flat[first[first < bounds[1:]]] += len(self.control)
        pieces = pa.LargeListArray.from_arrays(pa.array(bounds), self.bytes.take(pa.array(flat)))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # not all bytes form characters
            return pa.array([x.decode("utf-8", "mark each byte") for x in texts.to_pylist()], pa.string())


def opened_by_blank(texts: pa.Array) -> pa.Array:
    """Each text with the blank before it that the models expect; null and empty texts are empty.

    The sign for a blank means the same as a blank.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
    return pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))


@lru_cache(4)
def opened(name: str) -> PieceModel:
    """The model of a file that Spark has sent to this worker, read once per process."""
    return PieceModel(SparkFiles.get(name))


def send_model(docs: DataFrame, model_file: str) -> str:
    """Send a model file (about 0.5 MB) to every executor; returns the name to open it by."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS))


def encoded(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (array<int>) of each whole text; null and empty texts give an empty array.

    An earlier column of that name is replaced.
    """
    name = send_model(docs, model_file)
    out = docs.drop("piece_ids").withColumn("piece_ids", F.array().cast("array<int>"))
    columns = out.columns

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = opened(name)
        for part in _slices(batch):
            for rows, data, bounds in ragged.chunks(opened_by_blank(part.column(text_col)), CHUNK_BYTES):
                ids, at = model.encode(data, bounds)
                made = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                kept = part.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*kept.columns[:-1], made], columns)

    return ragged.map_texts(out, out.schema, work)


def decoded(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for in ``out_col``, which replaces one of that name.

    Null ids give an empty text.
    """
    name = send_model(docs, model_file)
    out = docs.drop(out_col).withColumn(out_col, F.lit("").cast("string"))
    columns = out.columns

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = opened(name)
        for part in _slices(batch):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], model.decode_rows(part.column(ids_col))], columns)

    return ragged.map_texts(out, out.schema, work)


def digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every whole text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The digests are of the decimal ids joined by commas, and of the decoded text in UTF-8.
    """
    ids = encoded(docs.select("doc_id", F.col("text").cast("string").alias("text")), model_file).drop("text")
    return decoded(ids, model_file).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
