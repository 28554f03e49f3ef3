"""Each report with reference SQL equals that SQL run by DuckDB.

The SQL files restate what a report returns in another engine's dialect;
both run over the same Parquet tables at sf0.01 and over the odd copy
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from ledgerwash.plans import builtins, oracle_sql, reports
from tests.compare import assert_same, plain_rows, spark_rows
from tests.conftest import duck

NAMES = sorted(oracle_sql.by_query())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = plain_rows(duck(data_dir).execute(oracle_sql.load(name)).fetchall())
    report = getattr(reports, name, None) or getattr(builtins, name)
    actual = spark_rows(report(spark, data_dir))
    assert_same(actual, expected, f"{name} on {folder}")
