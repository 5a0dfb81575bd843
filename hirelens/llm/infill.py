"""Fill-in-the-middle texts: documents cut in three at line ends, with the middle moved to the end.

A model that reads prefix and suffix before the middle learns to fill gaps.  The cut
positions are ranks among a text's line ends.  The offsets of all line ends of a chunk
of texts are kept in a learned index: straight lines that miss no offset by more than a
fixed number of bytes, and a residual of one byte for each offset that makes up for the
miss, an eighth of what the offsets themselves take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import ragged

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: No line of the index misses an offset by more bytes; with rounding, residuals fit in a signed byte.
MAX_ERROR = 126


class RankIndex:
    """Ascending offsets by rank: ``index.at(ranks)`` equals ``offsets[ranks]``."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        firsts, slopes = [], []
        at = 0
        while at < len(offsets):
            end, slope = self._longest_line(offsets, at, max_error)
            firsts.append(at)
            slopes.append(slope)
            at = end
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.bases = offsets[self.firsts]
        self.residuals = np.zeros(len(offsets), np.int8)
        self.residuals = (offsets - self.at(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _longest_line(offsets: np.ndarray, at: int, max_error: int) -> tuple[int, float]:
        """(end, slope) of the longest run from ``at`` that one line through its first offset fits."""
        low, high, end, step = 0.0, np.inf, at + 1, 64
        while end < len(offsets):
            run = np.arange(end, min(end + step, len(offsets)))
            rise, width = offsets[run] - offsets[at], run - at
            lows = np.maximum.accumulate(np.maximum((rise - max_error) / width, low))
            highs = np.minimum.accumulate(np.minimum((rise + max_error) / width, high))
            fitting = int(np.searchsorted(lows > highs, True))
            if fitting:
                low, high = lows[fitting - 1], highs[fitting - 1]
            end += fitting
            if fitting < len(run):
                break
            step *= 2
        return end, (low + high) / 2 if np.isfinite(high) else 0.0

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of these ranks: what the lines predict, corrected by the residuals."""
        line = np.searchsorted(self.firsts, ranks, "right") - 1
        predicted = self.bases[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)
        return predicted + self.residuals[ranks]


def line_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets of all line and text ends of a chunk, rank of each text's start among them)."""
    breaks = np.flatnonzero(data[: bounds[-1]] == ord("\n")) + 1
    ends = np.unique(np.concatenate([breaks, bounds]))
    return ends, np.searchsorted(ends, bounds)


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers drawn from the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def transformed(
    docs: DataFrame,
    rate: int = 100,
    suffix_first_rate: int = 50,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every whole text at two line ends and put the middle last.

    Returns (id, n, form, prefix_chars, middle_chars, output), one row per document.
    ``n`` counts lines.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first; ``suffix_first_rate`` % of the texts that are cut) or ``plain``, which leaves
    the text as it is: where it is empty or null, holds one of the marks itself, or falls
    outside the ``rate`` % to be cut.  Plain texts have no character counts.  The cuts
    depend on seed and id only, so repeated rows give equal results; a null id draws like
    an empty one.
    """
    cut_a, cut_b, share, order = _draws(id_col, seed)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (share % 100 >= rate)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_rate, "spm").otherwise("psm")
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), cut_a.alias("a"), cut_b.alias("b")
    )
    schema = f"id {dict(docs.dtypes)[id_col]}, n long, form string, prefix_chars long, middle_chars long, output string"
    return ragged.map_texts(rows, schema, _cut).withColumnRenamed("id", id_col)


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids, texts, forms, *draws = batch.columns
    for rows, data, bounds in ragged.chunks(texts):
        ends, ranks = line_ends(data, bounds)
        index, lines = RankIndex(ends), np.diff(ranks)
        cuts = np.sort([x[rows].to_numpy() % (lines + 1) for x in draws], axis=0)
        first, second = (index.at(ranks[:-1] + x) for x in cuts)
        heads = (data & 0xC0) != 0x80  # where a character starts
        made = []
        for form, start, a, b, end in zip(forms[rows].to_pylist(), bounds, first, second, bounds[1:]):
            if form == "plain":
                made.append((None, None, data[start:end].tobytes()))
                continue
            prefix, middle, suffix = (data[x:y].tobytes() for x, y in ((start, a), (a, b), (b, end)))
            parts = [(PREFIX, prefix), (SUFFIX, suffix)][:: 1 if form == "psm" else -1] + [(MIDDLE, middle)]
            output = b"".join(x for mark, part in parts for x in (mark.encode(), part))
            made.append((np.count_nonzero(heads[start:a]), np.count_nonzero(heads[a:b]), output))
        before, inside, output = zip(*made)
        columns = [
            ids[rows],
            pa.array(lines),
            forms[rows],
            pa.array(before, pa.int64()),
            pa.array(inside, pa.int64()),
            pa.array(output, pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from.  A cut text holds each mark once, so it splits in one way."""
    parts = F.split(F.col(output), "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(F.col(form) == "psm", F.concat(first, middle, second))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.col(output))
    )


def digests(docs: DataFrame) -> DataFrame:
    """The cuts of every document, with digests of the output and of the text rebuilt from it."""
    return transformed(docs).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
