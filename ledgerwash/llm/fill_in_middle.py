"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A model that learns from such texts can fill a gap from what stands before and
after it.  Documents are cut at the ends of lines.  The cuts of a document
depend only on its id and the seed, so a repeated run gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.portions import portions

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
_COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]


class ArrayContainer:
    """Up to 65,536 positions as a sorted list."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """Up to 65,536 positions as one bit each."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, bool)
        bits[low] = True
        self.bytes = np.packbits(bits)
        self.ends = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.ends, rank, "right"))
        before = int(self.ends[at - 1]) if at else 0
        return at * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[at]))[rank - before])


class RunContainer:
    """Up to 65,536 positions as runs of adjacent ones."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.firsts, self.starts = low[starts], starts

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.starts, rank, "right")) - 1
        return int(self.firsts[at]) + rank - int(self.starts[at])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The form that takes the least memory: 2 bytes a position, 4 a run, or 8,192 in all."""
    starts = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), 8192):
        return RunContainer(low, starts)
    return ArrayContainer(low) if 2 * len(low) <= 8192 else BitmapContainer(low)


class BoundarySet:
    """Ascending positions, kept in a container for each 65,536 of them that are possible.

    ``before`` holds how many positions lie in earlier containers, so the
    position of any rank is found in one container.
    """

    def __init__(self, positions: np.ndarray):
        high = positions >> 16
        firsts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high, self.before = high[firsts], firsts
        self.containers = [container(x) for x in np.split((positions & 0xFFFF).astype(np.uint16), firsts[1:])]

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.high[at]) << 16) + self.containers[at].select(rank - int(self.before[at]))


def line_boundaries(text: bytes) -> np.ndarray:
    """0 and where each line ends; a line includes its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    open_end = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, open_end]).astype(np.int64)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _row(doc_id: int | None, text: bytes, percent: int, suffix_first: int, seed: int) -> tuple:
    boundaries = line_boundaries(text)
    n = len(boundaries) - 1
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or doc_id is None or chosen % 100 >= percent or any(mark in text for mark in _MARKS):
        return doc_id, n, "plain", None, None, text
    where = BoundarySet(boundaries)
    start, end = (where.select(rank) for rank in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    before, after, last = _MARKS
    if order % 100 < suffix_first:
        form, output = "spm", b"".join([after, suffix, before, prefix, last, middle])
    else:
        form, output = "psm", b"".join([before, prefix, after, suffix, last, middle])
    return doc_id, n, form, _characters(prefix), _characters(middle), output


def _rearranged(batches: Iterator[pa.RecordBatch], percent: int, suffix_first: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
        for at, n in portions(texts):
            pairs = zip(ids.slice(at, n).to_pylist(), texts.slice(at, n).to_pylist(), strict=True)
            columns = zip(*[_row(doc_id, text or b"", percent, suffix_first, seed) for doc_id, text in pairs], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _TYPES, strict=True)],
                                             [x.split()[0] for x in _COLUMNS.split(", ")])


def fill_in_middle(documents: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Move the middle of ``percent`` of the documents behind their end.

    Reads ``doc_id`` and ``text``; other columns are ignored.  One row per
    input row, repeated ids included: ``n`` lines, ``form``, the characters of
    prefix and middle, and ``output``.  ``suffix_first`` percent of the moved
    documents have the form ``spm`` with the suffix in front, the others
    ``psm``.  A document stays ``plain``, with null for its characters, when it is
    null (its output is empty), empty, without an id, or holds one of the three
    marks, since it couldn't be restored then.  An empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _rearranged(batches, percent, suffix_first, seed), _COLUMNS)


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of a row that ``fill_in_middle`` returned."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(k)) for k in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its middle moved, as digests of the result and of the text restored from it."""
    moved = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
