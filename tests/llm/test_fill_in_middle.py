"""Fill-in-the-middle against a plain restatement, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerwash.llm import fill_in_middle


def _expected(doc_id: int | None, text: str | None, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or doc_id is None or any(x in text for x in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (40, 0), (0, 100)])
def test_equals_plain_cutting(spark, percent, suffix_first):
    rng = random.Random(1)
    texts = [None, "", "\n", "one line", "<P", "a<S>b", "\n" * 90_000, "é梦\n" * 40_000, "x\r\n\x00<M\n>\n", "w" * 200_000]
    texts += ["".join(rng.choices(["a", "\n", "<", "P>", "梦", "S>", "😀"], k=rng.randint(1, 40))) for _ in range(300)]
    ids = [*range(len(texts) - 2), 5, None]
    rows = spark.createDataFrame(list(zip(ids, texts, ["own"] * len(ids), strict=True)), "doc_id long, text string, form string").repartition(4)
    moved = fill_in_middle.fill_in_middle(rows, percent, suffix_first)
    found = moved.select("*", fill_in_middle.restored("output", "form").alias("text")).collect()
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted((_expected(a, b, percent, suffix_first) for a, b in zip(ids, texts, strict=True)), key=order)
    assert sorted(r["text"] for r in found) == sorted(x or "" for x in texts)
    assert fill_in_middle.fill_in_middle(rows.limit(0)).isEmpty()


def test_every_rank_of_every_kind_of_container():
    rng = np.random.default_rng(3)
    runs, sparse = np.arange(5, 70_000), 140_000 + np.unique(rng.integers(0, 60_000, 900))
    dense = 4 * 65_536 + np.flatnonzero(rng.random(65_536) < 0.4)
    positions = np.concatenate([runs, sparse, dense])
    found = fill_in_middle.BoundarySet(positions)
    assert {type(x).__name__ for x in found.containers} == {"RunContainer", "ArrayContainer", "BitmapContainer"}
    assert [found.select(k) for k in range(len(positions))] == positions.tolist()
