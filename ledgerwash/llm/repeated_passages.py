"""Remove passages that an earlier document already has.

A window is a run of 50 consecutive words of one document.  A word goes when a
window that covers it, word for word, also starts in a document with a smaller
id.  Windows are judged on the texts as given, not on what is left of them.

1. Each document names one short phrase per window: the one with the smallest
   hash.  Equal windows name equal phrases, and neighbouring windows mostly
   share theirs, so about one word in twenty-two starts a named phrase.
2. Only windows whose phrase recurs in another document are hashed whole.
   Grouping them by hash confirms the recurring passages and the first
   document of each.
3. Joining the windows with the recurring ones gives every place to cut.  The
   passages at these places become one Aho-Corasick automaton for each slice
   of documents, which marks their words; it finds no places of its own.

A document that repeats an earlier one from end to end is known by one hash
and skips steps 2 and 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerwash.llm.staging import staged
from ledgerwash.llm.words import Texts, slices, span_hashes, windows

PHRASE = 8
#: Start position of the row that stands for a document's whole word sequence.
WHOLE = -1
_U = np.uint64
_PLACE = _U((1 << 28) - 1)


def named_phrases(words: np.ndarray, word_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the windows, of each window's phrase, and all phrases' hashes."""
    starts, _ = _window_starts(word_at, size)
    if not len(starts):
        return starts, starts, words[:0]
    at = np.arange(len(words) - PHRASE + 1)
    phrases = span_hashes(words, at, at + PHRASE)
    span = size - PHRASE + 1
    ranked = np.full(-(-len(phrases) // span) * span, ~_U(0))
    ranked[: len(phrases)] = (phrases & ~_PLACE) | at.astype(_U)
    blocks = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[starts], ahead[starts + span - 1])
    return starts, (least & _PLACE).astype(np.int64), phrases


def _window_starts(word_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    at = np.arange(len(owner))
    fits = at + size <= word_at[1:][owner]
    return at[fits], owner[fits]


def _phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            words = texts.hashes()
            _, named, phrases = named_phrases(words, texts.word_at, size)
            named = named[np.diff(named, prepend=-1) != 0]
            long = np.flatnonzero(texts.n_words >= size)
            whole = span_hashes(words, texts.word_at[long], texts.word_at[long + 1])
            owner = np.concatenate([texts.text_of_word()[named], long])
            place = np.concatenate([named - texts.word_at[owner[: len(named)]], np.full(len(long), WHOLE)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([phrases[named], whole]).view(np.int64)),
                 batch.column(0).take(pa.array(owner + texts.first)), pa.array(place, pa.int32())],
                ["phrase", "doc_id", "place"],
            )


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column(2)
        for texts in slices(batch.column(1)):
            words = texts.hashes()
            starts, named, _ = named_phrases(words, texts.word_at, size)
            own = places.slice(texts.first, texts.n)
            owner, own = np.repeat(np.arange(texts.n), own.value_lengths().to_numpy()), own.flatten().to_numpy()
            fits = own < texts.n_words[owner]  # rows that repeat an id share its places
            recurring = np.zeros(len(words) + 1, bool)
            recurring[(texts.word_at[owner] + own)[fits]] = True
            starts = starts[recurring[named]]
            owner = texts.text_of_word()[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words, starts, starts + size).view(np.int64)),
                 batch.column(0).take(pa.array(owner + texts.first)), pa.array(starts - texts.word_at[owner], pa.int32())],
                ["window", "doc_id", "start"],
            )


def _occurrences(texts: Texts, ids: list, repeats: list, size: int) -> np.ndarray:
    """Marks of the words to cut: the passages at the starts in ``repeats``, matched by one automaton."""
    removed = np.zeros(len(texts.starts) + 1, np.int64)
    words = (texts.hashes() >> _U(33)).astype(np.int64)
    passages = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for k, found in enumerate(repeats):
        found = sorted({(x["start"], x["first"]) for x in found or () if x["start"] + size <= texts.n_words[k]})
        if not found:
            continue
        at = np.array([x[0] for x in found])
        breaks = np.flatnonzero(np.diff(at, prepend=at[0] - 2) > 1)
        for a, b in zip(breaks, [*breaks[1:], len(at)], strict=True):
            begin = texts.word_at[k] + at[a]
            passage = tuple(words[begin : texts.word_at[k] + at[b - 1] + size].tolist())
            latest = max(first for _, first in found[a:b])
            passages.add_word(passage, (len(passage), min(latest, passages.get(passage, (0, latest))[1])))
    if len(passages):
        passages.make_automaton()
        for k in np.flatnonzero(texts.n_words >= size):
            if ids[k] is None:
                continue
            begin = texts.word_at[k]
            for end, (length, latest) in passages.iter(tuple(words[begin : texts.word_at[k + 1]].tolist())):
                if latest < ids[k]:
                    removed[begin + end + 1 - length] += 1
                    removed[begin + end + 1] -= 1
    return np.cumsum(removed[:-1]) > 0


def _shown(texts: Texts, data: np.ndarray, shown: np.ndarray) -> pa.Array:
    """The marked bytes of each text."""
    offsets = np.zeros(len(data) + 1, np.int64)
    np.cumsum(shown, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(offsets[texts.offsets]), pa.py_buffer(data[shown])).cast(pa.string())


def without_spans(texts: Texts, removed: np.ndarray) -> pa.Array:
    """Each text as written, less every run of removed words with the white space inside the run."""
    edges, numbers = np.zeros(len(texts.data) + 1, np.int8), np.flatnonzero(removed)
    goes_on = (np.diff(numbers, append=-1) == 1) & (np.diff(texts.text_of_word()[numbers], append=-1) == 0)
    np.add.at(edges, texts.starts[numbers], 1)
    np.add.at(edges, np.where(goes_on, np.append(texts.starts, 0)[numbers + 1], texts.ends[numbers]), -1)
    return _shown(texts, texts.data, np.cumsum(edges[:-1], dtype=np.int8) == 0)


def joined_words(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    edges, numbers = np.zeros(len(texts.data) + 2, np.int8), np.flatnonzero(kept)
    owner = texts.text_of_word()[numbers]
    last = np.diff(owner, append=-1) != 0
    np.add.at(edges, texts.starts[numbers], 1)
    np.add.at(edges, texts.ends[numbers] + ~last, -1)
    shown = np.cumsum(edges[: len(texts.data)], dtype=np.int8) > 0
    return _shown(texts, np.where(texts.inside, texts.data, np.uint8(0x20)), shown)


def _cut(batches: Iterator[pa.RecordBatch], size: int, as_written: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, whole = batch.column(0), batch.column(2)
        for texts in slices(batch.column(1)):
            part = lambda column, texts=texts: column.slice(texts.first, texts.n)
            removed = _occurrences(texts, part(ids).to_pylist(), part(batch.column(3)).to_pylist(), size)
            removed |= part(whole).fill_null(False).to_numpy(zero_copy_only=False)[texts.text_of_word()]
            sums = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays(
                [part(batch.column(4)), pa.array(texts.n_words, pa.int64()), pa.array(np.diff(sums[texts.word_at]), pa.int64()),
                 without_spans(texts, removed) if as_written else joined_words(texts, ~removed)],
                ["row", "n_words", "n_removed", "kept_text"],
            )


def without_repeats(documents: DataFrame, size: int = 50, carried: list[str] | None = None, as_written: bool = False) -> DataFrame:
    """Cut windows of ``size`` words that also start in a document with a smaller id.

    Reads ``doc_id`` and ``text`` and returns for each row ``row``, a struct of
    the input's columns or those in ``carried``, with ``n_words``, ``n_removed``
    and ``kept_text``, the words that stay joined by one space; with
    ``as_written``, the text with its own white space, less the cut passages.
    Words are compared as they are, in whole texts.
    A null text counts as empty, a text shorter than a window loses nothing,
    and nor does a row without an id.  ``size`` is at least 16.
    """
    if size < 2 * PHRASE:
        raise ValueError(f"a window needs at least {2 * PHRASE} words")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    phrases = staged(
        texts.where("doc_id is not null").mapInArrow(lambda batches: _phrases(batches, size), "phrase long, doc_id long, place int"),
        "phrases",
    )
    bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    recurring = staged(phrases.groupBy("phrase").agg(*bounds).where("first < last").drop("last"), "recurring-phrases")
    places = staged(
        phrases.join(recurring, "phrase").groupBy("doc_id").agg(
            F.max((F.col("place") == WHOLE) & (F.col("first") < F.col("doc_id"))).alias("whole"),
            F.collect_set(F.when(F.col("place") != WHOLE, F.col("place"))).alias("places"),
        ),
        "phrase-places",
    )
    found = staged(
        texts.join(places.where("not whole").select("doc_id", "places"), "doc_id").select("doc_id", "text", "places")
        .mapInArrow(lambda batches: _windows(batches, size), "window long, doc_id long, start int"),
        "windows",
    )
    passages = staged(found.groupBy("window").agg(*bounds).where("first < last").drop("last"), "recurring-windows")
    repeats = (
        found.join(passages, "window").where("first < doc_id")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "first")).alias("repeats"), F.lit(False).alias("whole"))
    )
    copies = places.where("whole").select("doc_id", F.lit(None).cast("array<struct<start:int,first:bigint>>").alias("repeats"), "whole")
    cuts = staged(repeats.unionByName(copies), "cuts")
    row = F.struct(*[F.col(f"`{x}`") for x in carried or documents.columns])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row.alias("row"))
    rows = rows.join(cuts, "doc_id", "left").select("doc_id", "text", "whole", "repeats", "row")
    counts = [StructField(x, LongType()) for x in ("n_words", "n_removed")]
    return rows.mapInArrow(lambda batches: _cut(batches, size, as_written), StructType([rows.schema["row"], *counts, StructField("kept_text", StringType())]))


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words cut from each row of the ``documents`` table, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), carried=["doc_id"])
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
