"""Text operators against plain restatements, on small documents made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from ledgerwash.llm import language, near_duplicates, packing, pieces, quality, repeated_passages
from ledgerwash.llm.ngram_model import FEATURES
from ledgerwash.llm.tokens import encoder, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß梦", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(300), prose(70)
    near = base.split()
    near[150] = "changed"
    return [
        None, "", " \t\n", "one", "ONE", "one two", "... !!\x0b1999's don't they'll", base, base, base.upper().lower(), " ".join(near),
        f"{prose(40)} {passage}\n{prose(30)}", f"{prose(10)}\n{passage}  {prose(90)}", passage, "a a a " * 40, "line here\nline here\n" * 9,
        "x" * 40_000, prose(9000), *[prose(rng.randint(1, 90)) for _ in range(20)],
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k * 3, text, "aa" if k % 2 else None, None, None, "own") for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _plain(documents) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").collect()}


def _groups(texts: dict[int, str]) -> dict[int, tuple[int, int, bool]]:
    """Near-duplicate groups by comparing all pairs."""
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text))
        sets[k] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    group[a] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def _found_groups(documents) -> dict[int, tuple[int, int, bool]]:
    found = near_duplicates.near_duplicates(documents, shingle_words=2).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}


def test_near_duplicates(documents):
    assert _found_groups(documents) == _groups(_plain(documents))


@pytest.mark.parametrize("bound", [{"BLOCK": 2}, {"BLOCK_SHINGLES": 450}, {"BLOCK_SHINGLES": 150}])
def test_near_copies_that_no_single_text_connects(spark, monkeypatch, bound):
    """Each text differs from the one before it in a few words, so only neighbours are alike."""
    for name, value in bound.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng, texts = random.Random(3), []
    words = [f"w{k}" for k in range(200)]
    for _ in range(60):
        for at in rng.sample(range(200), 6):
            words[at] = f"v{rng.random()}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _groups(dict(enumerate(texts)))
    assert {group for _, group, _ in expected.values()} == {0}
    assert _found_groups(documents) == expected


def test_pruning_keeps_similar_pairs():
    rng = np.random.default_rng(1)
    matches = (rng.random((20_000, near_duplicates.BANDS * near_duplicates.ROWS)) < 0.8).cumsum(1)
    least = near_duplicates.fewest_matches(0.8, 1e-7)
    at = np.arange(1, len(least) + 1) * near_duplicates.BATCH - 1
    assert (matches[:, at] >= least).all()


def test_repeated_passages(documents):
    words, first = {k: WORD.findall(x) for k, x in _plain(documents).items()}, {}
    for k in sorted(words):
        for a in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][a : a + 50]), k)
    expected = {}
    for k, own in words.items():
        kept = [True] * len(own)
        for a in range(len(own) - 49):
            if first[tuple(own[a : a + 50])] < k:
                kept[a : a + 50] = [False] * 50
        expected[k] = len(own), len(own) - sum(kept), " ".join(x for x, y in zip(own, kept, strict=True) if y)
    found = repeated_passages.without_repeats(documents).collect()
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 600


def test_pipeline_keeps_the_layout_around_a_cut(spark):
    words = lambda name, n: " \n".join(f"{name}{k}" for k in range(n))
    passage, other = words("é", 60), words("o", 55)
    texts = [f"{passage}\n{other}", f"def f():\n\treturn  1\n\n{passage}\n\n  - ö\t\n{other}\n", f"{other}\n  end", f" a\n\n{passage}", "b\n\tc"]
    documents = spark.createDataFrame([(k, x, len(x)) for k, x in enumerate(texts)], "doc_id long, text string, n_chars long").coalesce(1)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.new_passages(spark, documents, "").collect()}
    expected = [texts[0], "def f():\n\treturn  1\n\n\n\n  - ö\t\n\n", "\n  end", " a\n\n", texts[4]]
    assert found == {k: (x, len(x)) for k, x in enumerate(expected)}


def test_quality_counts(documents):
    found = quality.judge_quality(documents, np.zeros((2 * FEATURES, 2), np.float32), ["doc_id"]).collect()
    texts = _plain(documents)
    for row in found:
        text = texts[row["row"]["doc_id"]]
        words = WORD.findall(text)
        triples = [*zip(words, words[1:], words[2:], strict=False)]
        again = {a + k for a, x in enumerate(triples) if Counter(triples)[x] > 1 for k in range(3)} if len(words) < 500 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert again is None or row["n_repeat_words"] == len(again)
        assert row["kept"] == (not row["base_failed"])


def test_quality_learns_from_labels(spark):
    rng = random.Random(2)
    prose = lambda words: " ".join(rng.choices(words, k=60 + rng.randint(0, 30)))
    rows = [(k, prose(["river", "stone", "walks", "under"] if k % 2 else ["click$$$", "buy!!", "now###", "free%%"]), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 120").select("doc_id", "quality"))
    judged = quality.judge_quality(table, weights).where("row.doc_id >= 120").collect()
    assert all((r["chance"] > 0.5) == (r["row"]["quality"] == 1) for r in judged)


def test_training_sample_holds_each_text_once(spark, monkeypatch):
    """A text that makes up most of the corpus reaches the Spark driver once, for either model."""
    seen = []
    monkeypatch.setattr(language, "follow_the_leader", lambda examples, features, classes: seen.append(len(examples)) or np.zeros((features, classes)))
    monkeypatch.setattr(quality, "follow_the_leader", lambda examples, features, classes: seen.append(len(examples)) or np.zeros((features, classes)))
    rows = [(k, "the same words" if k < 900 else f"own words {k}", "aa") for k in range(904)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language.fit_languages(documents)
    quality.fit_quality(documents, documents.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    assert seen == [4, 4]


def test_copies_leave_the_training_sample_to_other_texts(spark, monkeypatch):
    """With fewer different texts than the sample holds, all are learnt from, however often one is copied."""
    seen = []
    count = lambda examples, features, classes: seen.append(len(examples)) or np.zeros((features, classes))
    monkeypatch.setattr(language, "follow_the_leader", count)
    monkeypatch.setattr(quality, "follow_the_leader", count)
    rows = [(k, "the same words" if k < 4000 else f"own words {k}", "aa") for k in range(4040)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language.fit_languages(documents, sample=50)
    quality.fit_quality(documents, documents.selectExpr("doc_id", "int(doc_id % 2) as quality"), sample=50)
    assert seen == [41 - 9, 42 - 9]  # every fifth is held back


def test_languages(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_languages(rows.where("doc_id % 4 > 0"), sample=150)
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 !?", None)], rows.schema)
    found = language.identify_languages(rows.where("doc_id % 4 = 0").union(odd), model).collect()
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in found if r["row"]["doc_id"] < 0)
    held = [r for r in found if r["row"]["doc_id"] >= 0]
    assert sum(r["lang_pred"] == r["row"]["lang"] for r in held) > 0.95 * len(held)
    assert language.identify_languages(odd, language.fit_languages(odd)).where("lang_pred <> 'und'").isEmpty()


def test_tokens_equal_the_tokenizers_library():
    model = tokenizers.Tokenizer.from_file(vocabulary_path())
    rng = random.Random(4)
    signs = ["a", "S", "s", "'", "'s", "'ll", "re", " ", "\n", "1", "９", "é", "é", "Σ", "İ", "梦", "!", "<|endoftext|>", " ", " ", "\x1c", "🙂"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)] + [x or "" for x in _texts()]
    ids, at = encoder(vocabulary_path()).encode(texts)
    wrong = [x for k, x in enumerate(texts) if ids[at[k] : at[k + 1]].tolist() != model.encode(x, add_special_tokens=False).ids]
    assert not wrong
    assert encoder(vocabulary_path()).count(texts).tolist() == np.diff(at).tolist()


def test_vocabularies_with_other_words_are_refused():
    with pytest.raises(ValueError, match="lower-case"):
        encoder(vocabulary_path().replace("word_bpe_49k", "byte_bpe_50k"))


def test_packing(documents):
    found = sorted(packing.pack_documents(documents, vocabulary_path()).collect(), key=lambda r: (r["doc_id"], r["start"]))
    whole, sequences, steps = defaultdict(bytes), defaultdict(list), defaultdict(set)
    for row in found:
        assert row["start"] * 4 == len(whole[row["doc_id"]]) and row["length"] * 4 == len(row["ids"])
        whole[row["doc_id"]] += row["ids"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"], row["context"]))
        steps[row["step"]].add(row["context"])
    for k, text in _plain(documents).items():
        ids, _ = encoder(vocabulary_path()).encode([text])
        assert whole[k] == np.append(ids, np.uint32(1)).astype("<u4").tobytes()
    full = 0
    for parts in sequences.values():
        end = 0
        for offset, length, context in sorted(parts):
            assert offset == end
            end += length
        assert end <= context
        full += end == context
    assert len(sequences) - full <= 3 and all(len(x) == 1 for x in steps.values())


def test_pieces_round_trip(documents):
    encoded = pieces.encode_pieces(documents, MODEL)
    found = defaultdict(str)
    for row in pieces.decode_pieces(encoded, MODEL).orderBy("doc_id", "chunk").collect():
        found[row["doc_id"]] += row["text"]
    assert found == _plain(documents)


def test_chunks_score_like_the_whole():
    known, rng = pieces.pieces(MODEL), random.Random(6)
    for _ in range(150):
        text = "".join(rng.choices(["the ", "in", "ing ", "a", "  ", "\n", "é", "....", "re"], k=rng.randint(1, 60)))
        text = text.replace(" ", "") or "a" if rng.random() < 0.4 else text
        size = rng.randint(known.longest, 30)
        total = None
        for a in range(0, len(text), size):
            matrix = known.matrix(text[a : a + size + known.longest - 1], min(size, len(text) - a))
            total = matrix if total is None else pieces.combine(total, matrix)
        best, _ = known.reach(text, 0, len(text))
        assert total[0, 0] == best[-1] == known.score_of[known.encode(text, len(text))].sum()


def test_pieces_are_no_more_than_the_library_needs():
    library, known, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.pieces(MODEL), random.Random(3)
    parts = ["in", "voice", "re", "turn", "ed", "ing", "un", "like", "ly", "x", "7", "42", ", ", ". ", " ", " ", " "]
    texts = [" ".join("".join(rng.choices(parts, k=80)).split()) for _ in range(200)]
    ids, at = known.encode_texts([f" {x}" for x in texts])
    for text, count in zip(texts, np.diff(at), strict=True):
        assert count <= len(library.encode(text))


def test_many_chunks_encode_like_the_whole(spark):
    """A text of more chunks than one group of matrices holds."""
    rng, known = random.Random(8), pieces.pieces(MODEL)
    words = ["the", "ing", "invoice", "re", "....", "antidisestablishment" * 3, "é", "a\n"]
    text = " ".join(rng.choices(words, k=pieces.CHUNK * (pieces.GROUP + 6) // 8))
    assert len(text) > pieces.CHUNK * (pieces.GROUP + 2)
    rows = pieces.encode_pieces(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"), MODEL)
    chunks = rows.where("doc_id = 1").orderBy("chunk").collect()
    assert [x["chunk"] for x in chunks] == [*range(-(-(len(text) + 1) // pieces.CHUNK))]
    found = np.concatenate([x["ids"] for x in chunks])
    whole = known.encode_texts([f" {text}"])[0]
    assert known.score_of[found].sum() == known.score_of[whole].sum() and known.decode(found.tolist()) == f" {text}"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert repeated_passages.without_repeats(none).isEmpty()
    assert packing.pack_documents(none, vocabulary_path()).isEmpty()
    assert pieces.encode_pieces(none, MODEL).isEmpty()
    assert language.identify_languages(none, language.fit_languages(none)).isEmpty()
    assert quality.judge_quality(none, quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))).isEmpty()
