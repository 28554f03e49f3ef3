"""Token ids of whole columns of text for word-level BPE vocabularies.

These vocabularies normalise a text, cut it into words and never join tokens
across them, so a word's ids don't depend on its neighbours.  Words are found
for many texts at once, and each distinct word goes to the ``tokenizers``
library once while it stays in this process's memory.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tokenizers

from ledgerwash.llm.words import hash_between, mix, prefix_sums

VOCABULARY = "word_bpe_49k.json"
_U = np.uint64
#: Remembered words and ids; when the ids run over, all are forgotten.
SLOT_BITS, MOST_IDS = 20, 1 << 24
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE, _OTHER, _LETTER, _DIGIT = range(4)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(1)
def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first in "LN":
            kinds[code] = _LETTER if first == "L" else _DIGIT
    kinds[_SPACES] = _SPACE
    return kinds


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: letters, single digits, other signs, or an English ending like 's."""
    kinds = _kinds()[codes]
    first = np.zeros(len(codes) + 4, bool)
    first[offsets] = True
    edge = np.ones(len(codes), bool)
    edge[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    edge |= first[: len(codes)]
    for mark in np.flatnonzero((codes == 0x27) & edge):
        after = codes[mark + 1 : mark + 3]
        one = len(after) and chr(after[0]) in "stmd" and not first[mark + 1]
        two = len(after) == 2 and chr(after[0]) + chr(after[1]) in ("re", "ve", "ll") and not first[mark + 1 : mark + 3].any()
        if one or two:
            edge[mark + 1] = False
            if mark + (2 if one else 3) < len(codes):
                edge[mark + (2 if one else 3)] = True
    edges = np.append(np.flatnonzero(edge), len(codes))
    full = kinds[edges[:-1]] != _SPACE
    return edges[:-1][full], edges[1:][full]


class WordCache:
    """The ids of words seen lately, found by a hash of their characters.

    ``solve`` takes where new words start and end among the characters and
    returns their ids in one array and the number of ids of each.
    """

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.tags = np.zeros(1 << SLOT_BITS, _U)
        self.at, self.sizes = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _remember(self, ids: np.ndarray) -> int:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def places(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               solve: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """For every word, where its ids lie in ``ids`` and how many they are."""
        if self.used > MOST_IDS:
            self._forget()
        hashes = hash_between(prefix_sums(mix(codes.astype(_U) + _U(1))), starts, ends) | _U(1)
        slots = (hashes >> _U(64 - SLOT_BITS)).astype(np.int64)
        at, sizes = self.at[slots], self.sizes[slots]
        new = np.flatnonzero(self.tags[slots] != hashes)
        if len(new):
            order = new[np.argsort(hashes[new])]
            fresh = np.diff(hashes[order], prepend=_U(0)) != 0
            once = order[fresh]
            ids, counts = solve(starts[once], ends[once])
            begins = self._remember(ids) + np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
            group = np.cumsum(fresh) - 1
            at[order], sizes[order] = begins[group], counts[group]
            self.tags[slots[once]], self.at[slots[once]], self.sizes[slots[once]] = hashes[once], begins, counts
        return at, sizes

    def gather(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in one array, and where each word's end, after a leading 0."""
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return self.ids[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Encoder:
    """Encodes texts with the vocabulary file at ``path``, as the ``tokenizers`` library does without adding tokens.

    Where a text spells out a special token, it counts as that token; such texts
    are rare and left to the library.  Files with other rules for words are refused.
    """

    def __init__(self, path: str):
        self.library, self.cache = tokenizers.Tokenizer.from_file(path), WordCache()
        rules = json.loads(self.library.to_str())
        steps = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or rules["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} doesn't hold lower-case words")
        self.library.no_truncation()
        self.library.no_padding()
        self.model, self.marks = self.library.model, [x["content"] for x in rules["added_tokens"]]
        alphabet = [c for r in ((33, 127), (161, 173), (174, 256)) for c in range(*r)]
        rest = [c for c in range(256) if c not in alphabet]
        self.byte_names = {c: c for c in alphabet} | {c: 256 + k for k, c in enumerate(rest)}

    def _places(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = [unicodedata.normalize("NFC", x or "").replace("Σ", "σ").lower() for x in texts]
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)]).astype(np.int64)
        starts, ends = word_spans(codes, offsets)

        def solve(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = (joined[a:b].encode("utf-8", "replace").decode("latin-1").translate(self.byte_names) for a, b in zip(starts, ends, strict=True))
            ids = [[x.id for x in self.model.tokenize(word)] for word in words]
            return np.array([k for x in ids for k in x], np.uint32), np.array([len(x) for x in ids])

        return *self.cache.places(codes, starts, ends, solve), np.searchsorted(starts, offsets)

    def _spelled(self, texts: list[str | None]) -> tuple[list[str | None], dict[int, list[int]]]:
        """The texts without those that spell out a special token, and the ids of these."""
        found = {k: self.library.encode(x, add_special_tokens=False).ids for k, x in enumerate(texts) if x and any(mark in x for mark in self.marks)}
        return [None if k in found else x for k, x in enumerate(texts)] if found else texts, found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        texts, spelled = self._spelled(texts)
        at, sizes, word_at = self._places(texts)
        ids, ends = self.cache.gather(at, sizes)
        begins = ends[word_at]
        if spelled:
            more = np.zeros(len(begins), np.int64)
            more[[k + 1 for k in spelled]] = [len(x) for x in spelled.values()]
            ids = np.insert(ids, np.repeat(begins, np.append(more[1:], 0)), [x for found in spelled.values() for x in found])
            begins = begins + np.cumsum(more)
        return ids, begins

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of ids of each text."""
        texts, spelled = self._spelled(texts)
        _, sizes, word_at = self._places(texts)
        counts = np.diff(np.concatenate([[0], np.cumsum(sizes)])[word_at])
        for k, ids in spelled.items():
            counts[k] = len(ids)
        return counts


@lru_cache(4)
def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file."""
    return Encoder(path)
