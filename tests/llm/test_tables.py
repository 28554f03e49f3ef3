"""Archives, shards, token totals and neighbours on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwash.llm import neighbours, sharding, token_rollup, warc


def test_archives_round_trip(spark, scratch):
    long = "wörd\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (0, "http://f", "\r\n" * 90)]
    archive = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    captures = warc.assemble(warc.read_archives(spark, f"{scratch}/a", archive)).collect()
    found = {int(r["capture_id"].split(":")[-2]): r for r in captures}
    assert len(found) == len(captures) == len(pages)
    for page, _, html in pages:
        answer = found[page]["response"]
        assert answer["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        assert answer["record_type"] == ("revisit" if page == 2 else "response")
        assert answer["payload"] == ("" if page == 2 else html or "")
        assert len(found[page]["requests"]) == len(found[page]["metadata"]) == 1
    assert found[2]["response"]["refers_to"] == found[1]["capture_id"]


def test_pages_with_one_id_keep_their_own_metadata(spark, scratch):
    pages = [(1, "http://a", "x" * 200), (1, "http://b", "y" * 200), (2, "http://c", "y" * 200), (3, None, None), (3, None, None)]
    for k, rows in enumerate((pages, [])):
        archive = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/{k}")
        found = warc.assemble(warc.read_archives(spark, f"{scratch}/{k}", archive)).collect()
        assert len(found) == len(rows)
        for capture in found:
            assert {x["target_uri"] for x in capture["metadata"]} == {capture["response"]["target_uri"]}


def test_payloads_are_not_shuffled_to_measure_them(spark, sf0001):
    captures = warc.page_captures(spark, sf0001)
    plan = spark._jvm.PythonSQLUtils.explainString(captures._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not [x for x in moved if re.search(r"\b(payload|value)#", x)]
    assert ", stored_bytes, " in plan and ", payload, " not in plan


def test_captures_join_through_a_shared_name(spark):
    rows = [("q", "request", None), ("r", "response", "q"), ("m", "metadata", "q"), ("lone", "response", None), ("lost", "metadata", "gone")]
    records = spark.createDataFrame([(a, b, c, None, None, None, "x") for a, b, c in rows],
                                    "record_id string, record_type string, concurrent_to string, target_uri string, refers_to string, payload_digest string, block string")
    found = {r["capture_id"]: (len(r["requests"]), len(r["metadata"])) for r in warc.assemble(records).collect()}
    assert found == {"r": (1, 1), "lone": (0, 0)}


def test_shards_are_exact_and_gapless(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"), F.lit("own").alias("shard"))
    found = sharding.shuffle_into_shards(rows, 7, block_rows=90).collect()
    slots = Counter((r["shard"], r["slot"]) for r in found)
    sizes = Counter(r["shard"] for r in found)
    assert len(slots) == 1000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slot < sizes[shard] for shard, slot in slots)
    assert Counter(r["x"] for r in found) == Counter(r["x"] for r in rows.collect())
    assert sharding.shuffle_into_shards(rows.limit(0), 7).isEmpty()


@pytest.mark.parametrize("shards", [1, 40])
def test_small_tables_are_dealt_from_many_blocks(spark, monkeypatch, shards):
    drawn, draw = [], sharding.communication_matrix
    monkeypatch.setattr(sharding, "communication_matrix", lambda *given: drawn.append(draw(*given)) or drawn[-1])
    found = Counter(r["shard"] for r in sharding.shuffle_into_shards(spark.range(4000), shards).collect())
    assert set(found.values()) == {4000 // shards}
    sent = np.array(drawn[0])
    assert sent.sum() == 4000 and sent.sum(1).max() < 400 and (np.count_nonzero(sent, axis=1) > 1).all()


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    for good, bad, drawn in ((5, 9, 6), (400, 100, 250), (3 * 10**10, 10**10, 10**6)):
        found = np.array([sharding.hypergeometric(rng, good, bad, drawn) for _ in range(4000)])
        share, total = good / (good + bad), good + bad
        spread = np.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
        assert abs(found.mean() - drawn * share) < 5 * spread / np.sqrt(4000)
        assert 0.9 < found.std() / spread < 1.1


def test_rollup_counts_a_batch_once(spark, scratch):
    schema = f"before {token_rollup.COUNT}, after {token_rollup.COUNT}"
    a, b = ("web", None, "t", 10), ("web", None, "t", 4)
    token_rollup.commit(spark.createDataFrame([(None, a), (None, b), (None, ("book", "en", "t", 7))], schema), scratch, "1")
    for _ in range(2):
        token_rollup.commit(spark.createDataFrame([(a, None), (b, ("web", None, "t", 5)), (("book", "en", "t", 7), None)], schema), scratch, "2")
    assert [tuple(r) for r in token_rollup.totals(spark, scratch).collect()] == [("web", None, "t", 1, 5)]


def test_the_first_copy_of_a_batch_stays(spark, scratch):
    schema = f"before {token_rollup.COUNT}, after {token_rollup.COUNT}"
    insert = lambda tokens: spark.createDataFrame([(None, ("web", "en", "t", x)) for x in tokens], schema)
    token_rollup.commit(insert([]), scratch, "none")
    token_rollup.commit(insert([10]), scratch, "one")
    for tokens in (99, 3, 10, 50):
        token_rollup.commit(insert([tokens]), scratch, "one")
        token_rollup.commit(insert([tokens]), scratch, "none")
    assert [tuple(r) for r in token_rollup.totals(spark, scratch).collect()] == [("web", "en", "t", 1, 10)]


def test_the_first_of_two_senders_counts(spark, scratch, monkeypatch):
    """Neither sender sees the other's copy before it writes its own."""
    monkeypatch.setattr(token_rollup, "_holds", lambda *_: False)
    schema = f"before {token_rollup.COUNT}, after {token_rollup.COUNT}"
    for tokens in range(10, 16):
        token_rollup.commit(spark.createDataFrame([(None, ("web", "en", "t", tokens))], schema), scratch, "one")
        time.sleep(0.01)
    assert [tuple(r) for r in token_rollup.totals(spark, scratch).collect()] == [("web", "en", "t", 1, 10)]


def test_hilbert_keys_move_one_cell_at_a_time():
    for size, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
        keys = neighbours.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours(spark):
    rng = np.random.default_rng(9)
    vectors = [x.tolist() for x in rng.normal(size=(600, 8))]
    vectors[100:160] = [vectors[0]] * 60
    rows = [(k, x) for k, x in enumerate(vectors)] + [(600, None), (700, [0.0] * 8), (800, [float("nan")] * 8), (900, [None] * 8), (1000, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, range_rows=100).collect()
    every = np.array(vectors, np.float32).astype(float)
    hits = 0
    for query in range(0, 600, 100):
        scores = np.sqrt(((every - every[query]) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(600), scores)) if k != query][:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([scores[r["vec_id"]] for r in own], abs=1e-12)
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits >= 54 and {r["query_id"] for r in found} == set(range(0, 600, 100))


@pytest.mark.parametrize("size", [4000, 16_000])
def test_clustered_vectors_meet_few_others(spark, monkeypatch, size):
    """What a query is compared with doesn't grow with the table."""
    reaches, measure = [], neighbours._reach
    monkeypatch.setattr(neighbours, "_reach", lambda *given: reaches.append(measure(*given)) or reaches[-1])
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(size // 50, 16))[rng.integers(0, size // 50, size)] + 0.2 * rng.normal(size=(size, 16))) + 1000
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>").repartition(8)
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0, range_rows=64).collect()
    hits = 0
    for query in range(0, size, 100):
        scores = ((vectors - vectors[query]) ** 2).sum(1)
        scores[query] = np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(scores)[:10].tolist()))
    assert hits >= 0.9 * size / 10 and reaches == [1]


def test_no_vectors(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0).isEmpty()
