"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime.datetime(1970, 1, 1)
EPOCH_UTC = EPOCH.replace(tzinfo=datetime.timezone.utc)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            return ("num", (v - EPOCH) // datetime.timedelta(microseconds=1))
        return ("num", (v - EPOCH_UTC) // datetime.timedelta(microseconds=1))
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v) or (v == int(v) and abs(v) < 2**53):
            return ("num", v if math.isinf(v) else int(v))
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list",) + tuple(_norm(x) for x in v)
    return ("str", str(v))


def spark_rows(df: DataFrame) -> Counter:
    """Rows of ``df`` as a multiset; timestamps become UTC microseconds."""
    fields = df.schema.fields
    df = df.toDF(*[f"c{i}" for i in range(len(fields))])
    cols = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"c{i}")))
        else:
            cols.append(F.col(f"c{i}"))
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def plain_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
