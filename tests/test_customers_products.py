"""Reports on customers, products and texts against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwash.operators import activity, customers, misspellings, returns
from ledgerwash.schemas import PUBLISHED_SCHEMA, RAW_SCHEMA
from ledgerwash.streaming.overdue import start_overdue_stream

DAY = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def published(spark, rows):
    """Warehouse rows from (customer, time, invoice, quantity, price, code, description)."""
    return spark.createDataFrame([(text, customer, "France", time, invoice, quantity, price, code)
                                  for customer, time, invoice, quantity, price, code, text in rows], PUBLISHED_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 40])
def test_cancellations_of_a_busy_customer(spark, partitions):
    """One customer and product hold nearly all lines, so ranges cut through them, also at equal times."""
    rng, rows = random.Random(partitions), []
    for k in range(3000):
        busy = rng.random() < 0.95
        units = rng.choice((1, 2, 3, 5, 8, 200, 10_000)) * rng.choice((1, 1, -1))
        number = f"{'C' if units < 0 else ''}{100_000 + rng.randint(0, 99)}"
        minute = rng.randint(0, 400)
        rows.append((number, "10001" if busy else rng.choice(("10002", "FEE", None)), None, units, f"5/1/2024 {minute // 60}:{minute % 60}" if k % 50 else "soon", 1.0,
                     7.0 if busy else rng.choice((8.0, None)), "France"))
    rows += [("C1", "10001", None, None, "5/1/2024 1:00", 1.0, 7.0, "France"), ("A1", "10001", None, -1, "5/1/2024 1:00", 1.0, 7.0, "France")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        raw = spark.createDataFrame(rows, RAW_SCHEMA)
        matched = returns.match_cancellations(raw)
        found = Counter(tuple(r) for r in matched.select("InvoiceNo", "customerid", "stockcode", F.unix_micros("timestamp"), "units",
                                                         "sale_invoiceno", F.unix_micros("sale_timestamp")).collect())
        assert returns.match_cancellations(raw.limit(0)).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    start, expected = int(DAY.timestamp()) * 10**6, Counter()
    time = lambda row: None if row[4] == "soon" else start + sum(int(x) * y for x, y in zip(row[4].split(" ")[1].split(":"), (3600, 60), strict=True)) * 10**6
    product = lambda row: (str(int(row[6])) if row[6] else "00000", "00000" if row[1] == "FEE" else row[1])
    sales = defaultdict(list)
    for row in rows:
        if (row[3] or 0) > 0 and time(row) is not None:
            sales[product(row)].append((-time(row), row[0], row[3]))
    for row in rows:
        if (row[3] or 0) < 0 and row[0].startswith("C"):
            customer, code = product(row)
            known = time(row) is not None and customer != "00000" and code not in (None, "00000")
            fit = min(((t, number) for t, number, units in sales[customer, code] if -t < time(row) and units >= -row[3]), default=None) if known else None
            expected[row[0], customer, code, time(row), -row[3], fit and fit[1], fit and -fit[0]] += 1
    assert found == expected


def test_segments_are_nearly_the_best_split(spark):
    rng, rows = random.Random(1), []
    for k in range(120):
        often, worth = rng.choice(((1, 5), (3, 90), (25, 40), (9, 900)))
        last = DAY - datetime.timedelta(days=rng.choice((1, 8, 300)) * rng.uniform(0.7, 1.3))
        rows += [(str(k), last - datetime.timedelta(days=x), str(x), 1, worth * rng.uniform(0.6, 1.5), "10000", "CUP") for x in range(often)]
    rows += [("00000", DAY, "1", 9, 9.0, "10000", "CUP"), ("500", None, "1", 9, 9.0, "10000", "CUP"), ("501", DAY, "1", -5, 9.0, "10000", "CUP")]
    found = customers.customer_segments(published(spark, rows)).collect()
    assert len(found) == 121 and {r["segment"] for r in found} == set(range(4))
    latest = max(r["last_purchase"] for r in found)
    points = np.log1p([[(latest - r["last_purchase"]).total_seconds() / 86400, r["invoices"], max(r["amount"], 0)] for r in found])
    points = (points - points.mean(0)) / points.std(0)

    def cost(groups):
        return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in np.unique(groups))

    best, draws = np.inf, np.random.default_rng(2)
    for _ in range(200):
        centres = points[draws.choice(len(points), 4, replace=False)]
        for _ in range(30):
            groups = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[groups == g].mean(0) if (groups == g).any() else centres[g] for g in range(4)])
        best = min(best, cost(groups))
    assert cost(np.array([r["segment"] for r in found])) <= 1.1 * best
    assert customers.customer_segments(published(spark, [])).isEmpty()
    assert customers.customer_segments(published(spark, rows[:1])).count() == 1


def test_descriptions_one_character_apart(spark):
    rng = random.Random(2)
    texts = {"", "A", "Å", "AA", "AAA", "CUP ", "CUP", "cup", "\U0001f600UP", "é" * 3000, "é" * 2999, "é" * 1500 + "e" + "é" * 1499}
    texts |= {"".join(rng.choices("abé", k=rng.randint(0, 5))) for _ in range(150)}
    rows = [("1", None, "1", 1, 1.0, rng.choice(("10000", "20000", "30000", "00000", None)), x) for x in sorted(texts) * 3]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    codes = defaultdict(set)
    for r in rows:
        codes[r[6]] |= {r[5]} - {None, "00000"}
    expected = {(a, b, 3, 3, len(codes[a] & codes[b])) for a, b in combinations(sorted(texts), 2) if apart(a, b)}
    found = misspellings.near_identical_descriptions(published(spark, rows)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert misspellings.near_identical_descriptions(published(spark, [])).isEmpty()


def test_rolling_activity_from_daily_summaries(spark):
    rng = random.Random(3)
    days = [0, 1, 2, 9, 40, 41, 365, 366, 500]
    rows = [(rng.choice(("00000", *map(str, range(300)))), DAY + datetime.timedelta(days=day, hours=rng.randint(0, 23)), str(rng.randint(0, 900)), 1,
             rng.choice((None, float("nan"), round(rng.expovariate(0.1), 2))), "10000", "CUP") for day in days for _ in range(rng.choice((1, 400, 2000)))]
    rows.append(("1", DAY + datetime.timedelta(days=900), "", 1, None, "10000", "CUP"))
    found = {(r["day"], r["span_days"]): r for r in activity.rolling_activity(activity.daily_activity(published(spark, rows))).collect()}
    assert len(found) == 3 * (len(days) + 1)
    for (day, span), r in found.items():
        inside = [x for x in rows if 0 <= (day - x[1].date()).days < span]
        assert r["lines"] == len(inside)
        for name, exact in (("customers", len({x[0] for x in inside} - {"00000"})), ("invoices", len({x[2] for x in inside}))):
            assert abs(r[name] - exact) <= max(1, 0.05 * exact)
        prices = [x[4] for x in inside if x[4] is not None and x[4] == x[4]]
        assert (r["median_price"] is None) == (not prices)
        if prices:
            assert max(sum(x < r["median_price"] for x in prices), sum(x > r["median_price"] for x in prices)) <= 0.51 * len(prices)


def test_overdue_landings_are_reported_once(spark, scratch):
    """The stream stops after each step; the load log ends before the last landings arrive."""
    hours = lambda x: DAY + datetime.timedelta(hours=x)
    steps = [
        ([("a", 0), ("a", 0), ("b", 1), ("c", 2)], [("a", "ok", 24), ("b", "failed", 2), ("c", " OK ", 1)]),
        ([("d", 25), ("a", 26)], [("b", "ok", 25.5)]),
        ([("e", 27)], []),
        ([("f", 50), ("g", 90)], []),
    ]
    lines = "file_name string, landed_at timestamp"
    log = "file_name string, status string, started_at timestamp"
    for number, (landed, attempts) in enumerate(steps):
        spark.createDataFrame([(x, hours(t)) for x, t in landed], lines).write.mode("append").parquet(f"{scratch}/lines")
        spark.createDataFrame([(x, y, hours(t)) for x, y, t in attempts], log).write.mode("append").parquet(f"{scratch}/log")
        start_overdue_stream(spark.readStream.schema(lines).parquet(f"{scratch}/lines"), spark.readStream.schema(log).parquet(f"{scratch}/log"),
                             f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        found = spark.read.parquet(f"{scratch}/out").select("file_name", (F.unix_seconds("landed_at") - int(DAY.timestamp())) / 3600).collect()
        due = [("b", 1), ("c", 2), ("d", 25), ("a", 26), ("e", 27), ("f", 50)]
        latest = max(t for landed, _ in steps[: number + 1] for _, t in landed)
        assert sorted(tuple(r) for r in found) == sorted((x, t) for x, t in due if t + 24 <= latest)
