"""Encode texts into the best-scoring pieces of a SentencePiece vocabulary, and back.

The encoding of a text is the sequence of pieces with the largest sum of scores.
In a BPE vocabulary a score is only the rank of a merge, so each piece also costs
more than the ranks within a word can add up to: the encoding has as few pieces
as possible, and ranks decide between equally short ones.

Finding it step by step would tie a giant document to one task, so long texts
are cut into chunks that are solved apart:

1. The last piece of a chunk may reach into the next, by fewer characters than
   the longest piece has.  That overhang is the state at a boundary.  For every
   state on the left and on the right, a chunk has a best score: a matrix.
2. Matrices combine by taking the maximum over the states between them.  This is
   associative, so a document's matrices are folded in groups, level by level,
   and the best states follow from the top down.
3. With its states fixed, each chunk finds its own pieces.

Scores are whole numbers, so sums are exact in any order.  No piece holds a space
after another character, so a word with the spaces before it is solved on its
own; new words are solved side by side and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.staging import staged
from ledgerwash.llm.tokens import WordCache

MODEL = "piece_bpe_32k.model"
CHUNK, GROUP = 1 << 15, 64
NEVER = -(1 << 58)
#: What each piece costs besides its rank.
PIECE_COST = 1 << 24
_BREAK = re.compile("(?<=[^ ]) ")
#: Longest word that is solved side by side with others.
_WIDEST = 32
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of the model file at ``path`` and the best way to put texts together."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        plain = [k for k in numbers if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self.ids = {model.id_to_piece(k).replace("▁", " "): k for k in plain}
        self.scores = {piece: max(int(model.get_score(k)), -len(numbers)) - PIECE_COST for piece, k in self.ids.items()}
        self.texts = {k: piece.encode() for piece, k in self.ids.items()}
        bytes_ = [k for k in numbers if model.is_byte(k)]
        self.first_byte = bytes_[0]
        self.texts |= {k: bytes([k - self.first_byte]) for k in bytes_}
        #: A character without a piece is spelt in up to four bytes, worse than any piece.
        self.spelt = 4 * min(self.scores.values())
        self.longest = max(map(len, self.ids))
        self.score_of = np.zeros(max(self.texts) + 1, np.int64)
        for piece, k in self.ids.items():
            self.score_of[k] = self.scores[piece]
        for k in bytes_:
            self.score_of[k] = 0 if (k - self.first_byte) & 0xC0 == 0x80 else self.spelt

        self.within = np.zeros(0x110000, bool)
        self.within[[ord(x) for x in set("".join(self.ids))]] = True
        hashes = np.array([self._hash(x) for x in self.ids], _U)
        order = np.argsort(hashes)
        self.hashes, self.by_hash = hashes[order], np.array([*self.ids.values()])[order]
        self.cache = WordCache()

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for x in piece:
            value = (value * int(_BASE) + ord(x) + 1) % (1 << 64)
        return value

    def reach(self, text: str, begin: int, limit: int) -> tuple[list[int], list[int]]:
        """Best scores from ``begin`` to every position, with pieces that start before ``limit``."""
        best, back = [NEVER] * (len(text) + 1), [begin] * (len(text) + 1)
        best[begin] = 0
        for at in range(begin, min(limit, len(text))):
            here = best[at]
            if here == NEVER:
                continue
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                score = self.scores.get(text[at:end], self.spelt if end == at + 1 else None)
                if score is not None and here + score > best[end]:
                    best[end], back[end] = here + score, at
        return best, back

    def path(self, text: str, back: list[int], begin: int, end: int) -> list[int]:
        cuts = [end]
        while cuts[-1] > begin:
            cuts.append(back[cuts[-1]])
        ids = []
        for a, b in zip(cuts[:0:-1], cuts[-2::-1], strict=True):
            known = self.ids.get(text[a:b])
            ids += [known] if known is not None else [self.first_byte + x for x in text[a:b].encode("utf-8", "replace")]
        return ids

    def _side_by_side(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of many words, last piece first, padded with -1; -2 marks a character without a piece."""
        width, rows = int(sizes.max()), np.arange(len(starts))
        inside = np.arange(width) < sizes[:, None]
        signs = np.where(inside, codes[np.minimum(starts[:, None] + np.arange(width), len(codes) - 1)].astype(_U) + _U(1), _U(0)).T
        best = np.full((width + 1, len(starts)), NEVER)
        back, piece = np.zeros((2, width + 1, len(starts)), np.int64)
        best[0] = 0
        for at in range(width):
            value = np.zeros(len(starts), _U)
            for end in range(at + 1, min(at + self.longest, width) + 1):
                value = value * _BASE + signs[end - 1]
                near = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                found = np.where(self.hashes[near] == value, self.by_hash[near], -2)
                score = np.where(found >= 0, self.score_of[found], self.spelt if end == at + 1 else NEVER)
                better = best[at] + score > best[end]
                best[end] = np.where(better, best[at] + score, best[end])
                back[end], piece[end] = np.where(better, at, back[end]), np.where(better, found, piece[end])
        at, out = sizes.copy(), []
        while at.any():
            out.append(np.where(at > 0, piece[at, rows], -1))
            at = np.where(at > 0, back[at, rows], 0)
        return np.array(out).T

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)]).astype(np.int64)
        alone = ~self.within[codes]
        edge = np.ones(len(codes), bool)
        edge[1:] = ((codes[1:] == 0x20) & (codes[:-1] != 0x20)) | alone[1:] | alone[:-1]
        edge[offsets[offsets < len(codes)]] = True
        edges = np.append(np.flatnonzero(edge), len(codes))

        def solve(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids: list[np.ndarray | None] = [None] * len(starts)
            sizes = ends - starts
            for low, high in ((0, 6), (6, 10), (10, 16), (16, _WIDEST)):
                group = np.flatnonzero((sizes > low) & (sizes <= high))
                for a in range(0, len(group), 20_000):
                    part = group[a : a + 20_000]
                    found = self._side_by_side(codes, starts[part], sizes[part])
                    counts = (found != -1).sum(1)
                    for k, row, count, spelt in zip(part, found, counts, (found == -2).any(1), strict=True):
                        if not spelt:
                            ids[k] = row[count - 1 :: -1] if count else row[:0]
            for k, known in enumerate(ids):
                if known is None:
                    word = joined[starts[k] : ends[k]]
                    ids[k] = np.array(self.path(word, self.reach(word, 0, len(word))[1], 0, len(word)))
            return np.concatenate(ids).astype(np.uint32), np.array([len(x) for x in ids])

        ids, ends = self.cache.gather(*self.cache.places(codes, edges[:-1], edges[1:], solve))
        return ids, ends[np.searchsorted(edges[:-1], offsets)]

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores of a chunk of ``size`` characters between the states at its ends.

        ``text`` goes on after the chunk as far as a piece could reach.
        """
        states = self.longest
        out = np.full((states, states), NEVER, np.int64)
        breaks = [x.start() for x in _BREAK.finditer(text, 0, size)]
        first, last = (breaks[0], breaks[-1]) if breaks else (0, 0)
        ends = lambda best: np.array((best[size : size + states] + [NEVER] * states)[:states])
        if not breaks:
            for state in range(min(states, size + 1)):
                out[state] = ends(self.reach(text, state, size)[0])
            return out
        middle = self.score_of[self.encode_texts([text[first:last]])[0]].sum()
        tail = ends([NEVER] * last + self.reach(text[last:], 0, size - last)[0])
        for state in range(min(states, first + 1)):
            head = self.reach(text[:first], state, first)[0][first]
            out[state] = np.maximum(head + middle + tail, NEVER)
        return out

    def encode(self, text: str, size: int, entry: int = 0, leave: int = 0) -> list[int]:
        """The pieces that start in a chunk of ``size`` characters, given its states."""
        last = max([entry, *(x.start() for x in _BREAK.finditer(text, entry, size))]) if leave else size
        ids = self.encode_texts([text[entry:last]])[0].tolist()
        if leave:
            rest = text[last : size + leave]
            ids += self.path(rest, self.reach(rest, 0, size - last)[1], 0, len(rest))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def pieces(path: str) -> Pieces:
    """This process's copy of a vocabulary."""
    return Pieces(path)


def _batch(columns: dict[str, tuple[list | np.ndarray, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns.values()], list(columns))


def _encoded(doc_ids: pa.Array, chunks: pa.Array, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
    return pa.RecordBatch.from_arrays([doc_ids, chunks, lists], ["doc_id", "chunk", "ids"])


def _short(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            texts = [f" {x}" if x else "" for x in part.column(1).to_pylist()]
            yield _encoded(part.column(0), pa.array(np.zeros(len(part), np.int32)), *pieces(path).encode_texts(texts))


def _chunks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, doc_id, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            text = f" {text}"
            for k, a in enumerate(range(0, len(text), CHUNK)):
                yield _batch({"number": ([number], pa.int64()), "doc_id": ([doc_id], pa.int64()), "chunk": ([k], pa.int32()),
                              "size": ([min(CHUNK, len(text) - a)], pa.int32()), "text": ([text[a : a + CHUNK + pieces(path).longest - 1]], pa.string())})


def _matrices(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, chunk, size, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            yield _batch({"number": ([number], pa.int64()), "chunk": ([chunk], pa.int32()),
                          "matrix": ([pieces(path).matrix(text, size).ravel()], pa.list_(pa.int64()))})


def _sorted_matrices(group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    group = group.sort_by("chunk")
    flat = [np.array(x) for x in group.column("matrix").to_pylist()]
    return group, [x.reshape(int(len(x) ** 0.5), -1) for x in flat]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring chunks taken as one."""
    return np.maximum((left[:, :, None] + right[None]).max(1), NEVER)


def _folded(group: pa.Table) -> pa.Table:
    group, matrices = _sorted_matrices(group)
    total = matrices[0]
    for matrix in matrices[1:]:
        total = combine(total, matrix)
    return pa.table({"number": group.column("number")[:1], "chunk": pa.array([group.column("chunk")[0].as_py() // GROUP], pa.int32()),
                     "matrix": pa.array([total.ravel()], pa.list_(pa.int64()))})


def _traced(group: pa.Table) -> pa.Table:
    """The states between a group's chunks, from those at the group's ends."""
    group, matrices = _sorted_matrices(group)
    best, back = np.full(len(matrices[0]), NEVER), []
    best[group.column("entry")[0].as_py()] = 0
    for matrix in matrices:
        sums = best[:, None] + matrix
        back.append(sums.argmax(0))
        best = np.maximum(sums.max(0), NEVER)
    states = [group.column("leave")[0].as_py()]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states.reverse()
    return pa.table({"number": group.column("number"), "chunk": group.column("chunk"),
                     "entry": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})


def boundary_states(matrices: DataFrame) -> DataFrame:
    """The best state on either side of every chunk; a document begins and ends in state 0."""
    none = F.lit(0).alias("entry"), F.lit(0).alias("leave")
    if matrices.where("chunk > 0").isEmpty():
        return matrices.select("number", "chunk", *none)
    group = F.floor(F.col("chunk") / GROUP).cast("int").alias("group")
    above = staged(matrices.groupBy("number", group).applyInArrow(_folded, "number long, chunk int, matrix array<long>"), "matrices")
    outer = boundary_states(above).withColumnRenamed("chunk", "group")
    return staged(
        matrices.select("*", group).join(outer, ["number", "group"]).groupBy("number", "group")
        .applyInArrow(_traced, "number long, chunk int, entry int, leave int"),
        "states",
    )


def _backtraced(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, row in enumerate(zip(*(x.to_pylist() for x in batch.columns[2:]), strict=True)):
            ids = np.array(pieces(path).encode(*row), np.int32)
            yield _encoded(batch.column(0).slice(k, 1), batch.column(1).slice(k, 1), ids, np.array([0, len(ids)]))


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode each row's whole ``text`` with the model file ``model``.

    Returns ``doc_id``, ``chunk`` and ``ids``: one row for a text of up to
    ``CHUNK`` characters, and for a longer one a row per chunk with the pieces
    that start there.  A null or empty text has one row without ids.  Rows that
    repeat an id are encoded apart.
    """
    schema = "doc_id long, chunk int, ids array<int>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = rows.where(F.length("text") < CHUNK).mapInArrow(lambda batches: _short(batches, model), schema)
    chunks = staged(
        rows.where(F.length("text") >= CHUNK).select(F.monotonically_increasing_id().alias("number"), "doc_id", "text")
        .mapInArrow(lambda batches: _chunks(batches, model), "number long, doc_id long, chunk int, size int, text string"),
        "chunks",
    )
    matrices = staged(
        chunks.select("number", "chunk", "size", "text").mapInArrow(lambda batches: _matrices(batches, model), "number long, chunk int, matrix array<long>"),
        "matrices",
    )
    long = chunks.join(boundary_states(matrices), ["number", "chunk"]).select("doc_id", "chunk", "text", "size", "entry", "leave")
    return short.union(long.mapInArrow(lambda batches: _backtraced(batches, model), schema))


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            texts = [pieces(path).decode(x)[0 if chunk else 1 :] for chunk, x in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``: what a row's ids stand for.  A document's chunks in order give its text."""
    return encoded.select("doc_id", "chunk", "ids").mapInArrow(
        lambda batches: _decoded(batches, model), "doc_id long, chunk int, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every text of ``documents``, with the length and checksum of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return decoded.select("doc_id", "chunk", "ids", F.length("text").alias("n_chars"), F.crc32("text").alias("text_crc32"))
