"""Source divergence against plain counting, on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerwash.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, bits string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _documents() -> list[tuple]:
    rng = random.Random(4)
    terms = ["Über", "ÜBER", "naïve", "梦", *["".join(rng.choices("abcXYZ", k=rng.randint(1, 3))) for _ in range(300)]]
    rows = [(k, " ".join(rng.choices(terms[: rng.choice((9, 80, 304))], k=rng.randint(0, 60))) + rng.choice(("", ".", "1a-B\n")),
             rng.choice(("aa", "bb", "bb", None)), rng.choice((None, "", "é", "e", "z", "Z"))) for k in range(400)]
    return [(*x, None, "own") for x in [*rows, rows[0], rows[0], (None, None, "cc", "only"), (7, "", "dd", "one"), (8, "rare words", "dd", "two")]]


def _expected(rows: list[tuple], least: int, most: int) -> set[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or "")]
        counts[lang, source].update(found)
        held[lang].update(set(found))
        groups.add((lang, source))
    result = set()
    for lang, source in groups:
        kept = {x for x, n in held[lang].items() if n >= least}

        def shares(count, kept=kept):
            total = sum(count[x] for x in kept)
            return {x: 1 + 10**9 * (count[x] + 5) // (total + 5 * len(kept)) for x in kept}

        own = shares(counts[lang, source])
        others = {b: shares(counts[a, b]) for a, b in groups if a == lang and b != source}
        whole = shares(sum((counts[x] for x in groups if x[0] == lang), Counter()))
        pairs = [(-sum(abs(own[x] - q[x]) for x in kept), b.encode()) for b, q in others.items()]
        terms = [(whole[x] - own[x], x.encode()) for x in kept if counts[lang, source][x] and own[x] > whole[x]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
            result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize(("least", "block", "tile"), [(1, 70, 2), (30, 512, 32), (10**6, 512, 32)])
def test_equals_plain_counting(spark, monkeypatch, least, block, tile):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    rows = _documents()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least, 20).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(rows, least, 20)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_shares_are_exact_for_huge_counts(spark):
    count, total, terms = 9 * 10**17, 3 * 10**18 + 7, 10**9 + 1
    row = spark.createDataFrame([(count, total, terms)], "count long, total long, terms long")
    assert row.select(source_divergence.share("count", "total", "terms")).first()[0] == 1 + 10**9 * (count + 5) // (total + 5 * terms)
