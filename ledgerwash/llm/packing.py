"""Pack documents into training sequences of several context sizes.

A document's whole 2048-token windows stand alone.  What is left is routed to
the smallest context size that holds it, and the gap in that window is filled
with shorter documents, longest first.  When none fits, one is cut, so a window
leaves full and no padding arises; only the last few tokens of a task can fall
short of the smallest size.  A task sees its documents as a stream and holds a
few windows' worth of them, whatever the size of the input.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.tokens import encoder, vocabulary_path

CONTEXTS = (256, 512, 1024, 2048)
END = 1
#: Tokens in a step group; all of its sequences have one context size.
STEP_TOKENS = 1 << 18
_SLICE = 1 << 20
_COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"


class Packer:
    """Fills windows from a pool of pieces ``(length, number, doc_id, start, ids, doc_tokens)``."""

    def __init__(self, task: int):
        self.pool, self.waiting, self.rows = [], 0, []
        self.number, self.base, self.sequences, self.groups = count(), task << 33, 0, {}
        self.steps = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % CONTEXTS[-1]
        for start in range(0, whole, CONTEXTS[-1]):
            self._emit(CONTEXTS[-1], [(CONTEXTS[-1], 0, doc_id, start, ids[start : start + CONTEXTS[-1]].tobytes(), len(ids))])
        if whole < len(ids):
            self._keep((len(ids) - whole, next(self.number), doc_id, whole, ids[whole:].tobytes(), len(ids)))

    def _keep(self, piece: tuple) -> None:
        insort(self.pool, piece, key=lambda x: x[:2])
        self.waiting += piece[0]

    def _take(self, gap: int) -> tuple:
        """The longest piece that fits the gap, or else the start of the shortest."""
        k = bisect_right(self.pool, gap, key=lambda x: x[0])
        length, number, doc_id, start, ids, total = piece = self.pool.pop(max(0, k - 1))
        self.waiting -= length
        if length <= gap:
            return piece
        self._keep((length - gap, number, doc_id, start + gap, ids[4 * gap :], total))
        return gap, number, doc_id, start, ids[: 4 * gap], total

    def _fill(self, context: int) -> None:
        pieces, gap = [], context
        while gap and self.pool:
            pieces.append(self._take(gap))
            gap -= pieces[-1][0]
        self._emit(context, pieces)

    def _emit(self, context: int, pieces: list[tuple]) -> None:
        step, room = self.groups.get(context, (0, 0))
        if not room:
            step, room = self.base + self.steps, STEP_TOKENS
            self.steps += 1
        self.groups[context] = step, room - context
        offset = 0
        for length, _, doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, length, ids, total, self.base + self.sequences, offset, context, step))
            offset += length
        self.sequences += 1

    def pack(self) -> None:
        """Fill windows while enough is waiting to fill any of them."""
        while self.waiting >= CONTEXTS[-1]:
            self._fill(next(x for x in CONTEXTS if x >= self.pool[-1][0]))

    def finish(self) -> None:
        self.pack()
        while self.waiting:
            self._fill(max((x for x in CONTEXTS if x <= self.waiting), default=CONTEXTS[0]))

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(kinds)
        self.rows = []
        names = [x.split()[0] for x in _COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)


def _packed(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    packer = Packer(TaskContext.get().partitionId())
    for batch in batches:
        ids, texts, a = batch.column(0).to_pylist(), batch.column(1), 0
        sizes = np.cumsum(batch.column(2).to_numpy())
        while a < len(ids):
            b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + _SLICE, "right")))
            flat, at = encoder(path).encode(texts.slice(a, b - a).to_pylist())
            for k in range(a, min(b, len(ids))):
                packer.add(ids[k], np.append(flat[at[k - a] : at[k - a + 1]], np.uint32(END)))
            packer.pack()
            yield packer.batch()
            a = b
    packer.finish()
    yield packer.batch()


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenize each row's whole ``text`` and pack the ids into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian, 32 bits
    each), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, its
    ``context`` size, and its training ``step``: a group of sequences of one
    context size with up to ``STEP_TOKENS`` tokens.  Every document ends with
    id 1, which is all there is of a null or empty text.  Input rows are never
    merged, even when they repeat an id.
    """
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    return rows.mapInArrow(lambda batches: _packed(batches, vocabulary), _COLUMNS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of ``documents`` went, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")
