"""The streaming encoder against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwash.llm import byte_bpe

LIBRARY = tokenizers.Tokenizer.from_file(byte_bpe.vocabulary_path())


def _ids(text: str) -> list[int]:
    return np.frombuffer(b"".join(byte_bpe.byte_bpe(byte_bpe.vocabulary_path()).encode(text)), "<u4").tolist()


def _plain(merges: byte_bpe.Merges, word: bytes) -> list[bytes]:
    """Merge by merge over the whole word."""
    parts = [word[k : k + 1] for k in range(len(word))]
    while pairs := [(merges.ranks[pair], k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in merges.ranks]:
        _, k = min(pairs)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


def _trained(rng: random.Random, merges: int) -> byte_bpe.Merges:
    """Merges learned from random letters, as vocabularies are."""
    parts, pairs = [bytes([x]) for x in rng.choices(b"aab", k=4000)], []
    for _ in range(merges):
        adjacent = list(zip(parts, parts[1:], strict=False))
        pair = max(sorted(set(adjacent)), key=adjacent.count)
        pairs.append(pair)
        merged, at = [], 0
        while at < len(parts):
            both = tuple(parts[at : at + 2]) == pair
            merged.append(b"".join(pair) if both else parts[at])
            at += 2 if both else 1
        parts = merged
    return byte_bpe.Merges(pairs)


@pytest.mark.parametrize("seed", range(4))
def test_tokens_are_final_after_the_lookahead(seed):
    rng = random.Random(seed)
    merges = _trained(rng, 12)
    transducer, window = byte_bpe.Transducer(merges), merges.lookahead()
    for _ in range(300):
        word = bytes(rng.choices(b"ab", k=rng.randint(1, 6 * window)))
        assert list(transducer.tokens(word)) == _plain(merges, word)
        final, at = [], 0
        for token in _plain(merges, word):
            at += len(token)
            if at <= len(word) - window:
                final.append(token)
        for _ in range(5):
            longer = _plain(merges, word + bytes(rng.choices(b"ab", k=rng.randint(1, 9))))
            assert longer[: len(final)] == final


def test_two_merges_for_one_token_are_refused():
    with pytest.raises(ValueError, match="same token"):
        byte_bpe.Merges([(b"a", b"b"), (b"b", b"c"), (b"ab", b"c"), (b"a", b"bc")])


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinrst'vl019 =-\n\t é梦՘\U0001f600"), max_size=60))
def test_same_ids_as_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert _ids(text) == ids


def test_long_words_and_texts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SPAN", 7)
    rng = random.Random(2)
    texts = ["x" * 5000, "ab" * 2000, "-" * 3000, "they'll 'she''re   end \n", "".join(rng.choices("aeinrst", k=6000)), "a<|endoftext|>\n<|endoftext|><|endof"]
    texts += ["".join(rng.choices("at're  \n", k=50)) for _ in range(200)]
    for text in texts:
        assert _ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_decoding_any_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SPAN", 3)
    rng, bpe = random.Random(3), byte_bpe.byte_bpe(byte_bpe.vocabulary_path())
    for _ in range(300):
        ids = rng.choices([*range(130, 260), 50256, 60000], k=rng.randint(0, 20))
        assert "".join(bpe.decode(np.array(ids, "<u4").tobytes())) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_tables(spark):
    path, schema = byte_bpe.vocabulary_path(), "doc_id long, text string, ids string"
    texts = [None, "", "twice", "twice", "it's\r\n" * 50, "é" * 3000]
    rows = spark.createDataFrame([(k // 2 if k else None, x, "own") for k, x in enumerate(texts)], schema)
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(rows, path), path).collect()
    assert sorted(r["text"] for r in found) == sorted(x or "" for x in texts)
    assert {r["text"]: np.frombuffer(r["ids"], "<u4").tolist() for r in found} == {
        x or "": LIBRARY.encode(x or "", add_special_tokens=False).ids for x in texts}
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(rows.limit(0), path), path).isEmpty()


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.ByteBpe(byte_bpe.vocabulary_path().replace(byte_bpe.VOCABULARY, "word_bpe_49k.json"))
