"""Byte-level BPE, encoded and decoded as streams.

Byte-pair encoding is defined by merges over a whole word.  Yet a token is final
once enough bytes follow it: ``lookahead`` computes from the list of merges how
many.  ``Transducer`` reads a word byte by byte, keeps the last token of every
prefix that may still matter, and gives out tokens as soon as no later byte can
change them.  So a word of any length takes the same memory.

Words follow one another without influence, and most recur, so a process
remembers the ids of short ones.
"""

from __future__ import annotations

import codecs
import json
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.portions import portions

VOCABULARY = "byte_bpe_50k.json"
#: The split that byte-level vocabularies are made with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that are split at a time, remembered words, and the longest of these.
SPAN, MOST_WORDS, LONGEST_WORD = 1 << 16, 1 << 19, 64
_IDS = "doc_id long, ids binary"
_TEXT = "doc_id long, ids binary, text string"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_names() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


class Merges:
    """A list of merges, each a pair of tokens in bytes, in the order in which they apply."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in pairs}
        if len(self.halves) < len(pairs):
            raise ValueError("two merges make the same token, so their order doesn't decide the encoding")
        self.longest = max((len(x) for x in self.halves), default=1)
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        #: Tokens that are the encoding of their own bytes.
        self.whole = {bytes([x]) for x in range(256)}
        for rank, (a, b) in enumerate(pairs):
            if a in self.whole and b in self.whole and not self._meet(a, b, rank):
                self.whole.add(a + b)

    def lookahead(self) -> int:
        """How many bytes after a token suffice to make it final.

        Different bytes after a text change its tokens merge by merge.  When
        merge (a, b) applies with one continuation only, the first difference
        moves to the front of a.  The next merge to move it must come later in
        the list and end in a token that a begins.  The answer is the length of
        the longest such chain.
        """
        reach: dict[bytes, int] = {}
        for a, b in self.ranks:
            before, part = reach.get(b, 0), b
            while part in self.halves:
                part = self.halves[part][0]
                before = max(before, reach.get(part, 0))
            reach[a] = max(reach.get(a, 0), before + len(a))
        return max(reach.values(), default=0)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that lie at one end of ``token`` while it forms, each with the merge that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found, part = [(token, math.inf)], token
            while part in self.halves:
                ended, part = self.ranks[self.halves[part]], self.halves[part][side]
                found.append((part, ended))
            self._edges[token, side] = found
        return found

    def _meet(self, a: bytes, b: bytes, before: float) -> bool:
        """Whether a merge across the border of two adjacent tokens comes before both are formed."""
        ranks = self.ranks
        for x, x_until in self._edge(a, 1):
            for y, y_until in self._edge(b, 0):
                rank = ranks.get((x, y))
                if rank is not None and rank < before and rank < x_until and rank <= y_until:
                    return True
        return False

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens stay two when they follow each other."""
        known = self._apart.get((a, b))
        if known is None:
            if len(self._apart) > MOST_WORDS:
                self._apart.clear()
            known = self._apart[a, b] = not self._meet(a, b, math.inf)
        return known


class Transducer:
    """Encodes words from left to right by ``merges``."""

    def __init__(self, merges: Merges):
        self.merges, self.window = merges, max(1, merges.lookahead())

    def tokens(self, word: bytes) -> Iterator[bytes]:
        """The tokens of a word, each as soon as it is final."""
        whole, apart, longest, previous, start = self.merges.whole, self.merges.apart, self.merges.longest, None, 0
        #: The last token of the word's first start + 1, start + 2, ... bytes.
        lasts: list[bytes] = []
        for end in range(1, len(word) + 1):
            likely = end - 1 - len(lasts[-1]) if lasts else start
            for begin in chain((likely,), range(end - 1, max(start, end - longest) - 1, -1)):
                token = word[begin:end]
                if token in whole and begin >= start:
                    before = lasts[begin - start - 1] if begin > start else previous
                    if before is None or apart(before, token):
                        lasts.append(token)
                        break
            if len(lasts) >= 2 * self.window:
                for token in self._path(lasts, len(lasts) - self.window):
                    yield token
                    previous, start = token, start + len(token)
                del lasts[: len(lasts) - (end - start)]
        yield from self._path(lasts, len(lasts))

    @staticmethod
    def _path(lasts: list[bytes], until: int) -> list[bytes]:
        """The tokens of the bytes seen so far that end within the first ``until`` of them."""
        path, at = [], len(lasts)
        while at:
            if at <= until:
                path.append(lasts[at - 1])
            at -= len(lasts[at - 1])
        return path[::-1]


class _Words(dict):
    """Ids of words seen lately, as bytes; others are encoded when they are asked for."""

    def __init__(self, transducer: Transducer, ids: dict[bytes, bytes]):
        super().__init__()
        self.transducer, self.token_ids = transducer, ids

    def __missing__(self, word: str) -> bytes:
        found = b"".join(map(self.token_ids.__getitem__, self.transducer.tokens(word.encode())))
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


class ByteBpe:
    """Encoder and decoder for a byte-level vocabulary file of the ``tokenizers`` library.

    Ids are little-endian unsigned 32-bit integers.  Files with rules beyond
    splitting, merging and plain added tokens are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, split = rules["model"], rules["pre_tokenizer"] or {}
        marks = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or rules["normalizer"]
            or any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
            or any(added[x] for added in rules["added_tokens"] for x in marks)
        ):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        names = byte_names()
        plain = lambda token: bytes(names[x] for x in token)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        tokens = {plain(token): number for token, number in model["vocab"].items()}
        added = {x["content"]: x["id"] for x in rules["added_tokens"]}
        stored = lambda number: number.to_bytes(4, "little")
        self.words = _Words(Transducer(Merges([(plain(a), plain(b)) for a, b in pairs])), {token: stored(x) for token, x in tokens.items()})
        self.added = {text: stored(x) for text, x in added.items()}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.bytes = {number: token for token, number in tokens.items()} | {x: text.encode() for text, x in added.items()}
        self.library_split = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def _library_words(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]

    def _split(self, text: str) -> list[str]:
        """Words of a text.

        What counts as a letter depends on the Unicode version.  Each new
        character is tried once; texts with one that ``regex`` and the library
        class differently are left to the library, which is slower.
        """
        seen = set(text)
        for x in seen - self.alike - self.unlike:
            trial = f"a{x}a1{x}1 "
            (self.alike if WORDS.findall(trial) == self._library_words(trial) else self.unlike).add(x)
        return WORDS.findall(text) if self.unlike.isdisjoint(seen) else self._library_words(text)

    def _spans(self, text: str) -> Iterator[list[str]]:
        """Words of a text, ``SPAN`` characters at a time.

        The end of a span can change its last two words, such as an apostrophe
        and the letters after it, so they are read again with the next one.
        """
        at, size = 0, SPAN
        while at < len(text):
            words = self._split(text[at : at + size])
            if at + size < len(text):
                words = words[:-2]
            taken = sum(map(len, words))
            at, size = at + taken, SPAN if taken else 2 * size
            yield words

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text, span by span."""
        at = 0
        for mark in [*self.added_pattern.finditer(text), None]:
            for words in self._spans(text[at : mark.start()] if mark else text[at:]):
                yield b"".join(map(self.words.__getitem__, words))
            if mark:
                yield self.added[mark[0]]
                at = mark.end()

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of ids, span by span.

        Between spans, the decoder keeps only the bytes of an unfinished
        character.  Bytes that form no character give U+FFFD, and ids that the
        vocabulary lacks are left out.
        """
        state, known = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for at in range(0, len(ids), 4 * SPAN):
            numbers = array("I", ids[at : at + 4 * SPAN])
            yield state.decode(b"".join([known.get(x, b"") for x in numbers]))
        yield state.decode(b"", True)


@lru_cache(2)
def byte_bpe(path: str) -> ByteBpe:
    """This process's encoder for a vocabulary file."""
    return ByteBpe(path)


def _each(batches: Iterable[pa.RecordBatch], work) -> Iterator[pa.Array]:
    """For bounded portions of every batch: its columns, and ``work`` applied to the last one's values."""
    for batch in batches:
        for at, n in portions(batch.column(batch.num_columns - 1)):
            part = batch.slice(at, n)
            yield part.columns, [work(x) for x in part.column(batch.num_columns - 1).to_pylist()]


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each row's whole ``text``, one row per input row.

    The ids are those that the ``tokenizers`` library gives without adding
    special tokens; where a text spells one out, it counts as that token.
    Ids are stored as little-endian unsigned 32-bit integers.  A null or empty
    text has none.  Other columns are ignored, and ids may repeat or be null.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(vocabulary).encode
        for columns, ids in _each(batches, lambda text: b"".join(encode(text or ""))):
            yield pa.RecordBatch.from_arrays([columns[0], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(encoded, _IDS)


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` of ``ids``, special tokens included, to the rows that ``encode_texts`` returns."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_bpe(vocabulary).decode
        for columns, texts in _each(batches, lambda ids: "".join(decode(ids or b""))):
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, _TEXT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` encoded and decoded again, as digests of its ids and of the decoded text."""
    path = vocabulary_path()
    found = decode_texts(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
