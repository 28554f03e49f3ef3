"""Approximate reports within their stated error, and iterative repairs.

Exact counterparts are computed with plain aggregates over the same data.
"""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ledgerwash.operators import cleanse
from ledgerwash.operators.cleanse import _text_pass
from ledgerwash.plans import reports
from ledgerwash.schemas import CLEANSED_COLUMNS, NUMERIC_SOURCE_COLUMNS, SOURCE_COLUMNS
from tests.compare import assert_same, spark_rows


def test_approx_distinct_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        raw = reports.invoice_lines(spark, folder)
        got = {r.column_name: r for r in reports.approx_distinct_counts(spark, folder).collect()}
        for c in SOURCE_COLUMNS:
            exact = raw.select(F.count_distinct(c)).first()[0]
            has_null = raw.where(F.col(c).isNull()).limit(1).count() == 1
            est = got[c].approx_distinct
            if exact <= 1:
                assert est == exact, c
            else:
                assert abs(est - exact) <= 0.05 * exact, (c, est, exact)
            assert got[c].exact_nulls == has_null


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = p * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_summary_quartiles_are_values_within_one_percent_rank(spark, sf001):
    raw = reports.invoice_lines(spark, sf001)
    rows = {r.column_name: r for r in reports.profile_summary(spark, sf001).collect()}
    for c in NUMERIC_SOURCE_COLUMNS:
        values = sorted(float(r[0]) for r in raw.where(F.col(c).isNotNull()).select(c).collect())
        row = rows[c]
        assert row["count"] == len(values)
        assert row["min"] == values[0] and row["max"] == values[-1]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, row[q], p, 0.01), (c, q, row[q])


def test_approx_boxplot_quartiles_and_exact_whiskers(spark, sf001):
    raw = reports.invoice_lines(spark, sf001)
    for row in reports.approx_boxplot_stats(spark, sf001).collect():
        values = sorted(float(r[0]) for r in raw.where(F.col(row.column_name).isNotNull()).select(row.column_name).collect())
        assert row.n == len(values)
        for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, row[q], p, 0.01)
        assert abs(row.iqr - (row.q3 - row.q1)) < 1e-9
        assert row.whisker_low == min(v for v in values if v >= row.low_fence)
        assert row.whisker_high == max(v for v in values if v <= row.high_fence)
        assert row.outliers == sum(1 for v in values if v < row.low_fence or v > row.high_fence)


def test_fixpoint_matches_repeating_whole_passes(spark, odd):
    raw = reports.invoice_lines(spark, odd)
    got = cleanse.cleanse_fixpoint(raw)
    # Brute force: apply the text pass to every row until nothing changes.
    current = cleanse.cleanse_retail(raw).withColumn("passes", F.lit(1))
    number = 1
    while True:
        number += 1
        nxt = _text_pass(current)
        changed = F.lit(False)
        for name, expr in nxt.items():
            changed = changed | ~expr.eqNullSafe(F.col(name))
        stepped = current.select(
            *[nxt[c].alias(c) if c in nxt else F.col(c) for c in CLEANSED_COLUMNS],
            F.when(changed, F.lit(number)).otherwise(F.col("passes")).alias("passes"),
            changed.alias("changed"),
        ).cache()
        if stepped.where("changed").count() == 0:
            break
        current = stepped.drop("changed")
    assert_same(spark_rows(got), spark_rows(current), "fixpoint")
    assert got.where("passes > 1").count() > 0
    quoted = got.where(F.col("description") == "?").count()
    assert quoted == 0


def test_profile_schema_and_shape(spark, sf0001):
    schema = reports.profile_schema(spark, sf0001).orderBy("position").collect()
    assert [r.column_name for r in schema][:8] == SOURCE_COLUMNS
    assert [r.data_type for r in schema] == ["string", "string", "string", "int", "string", "double", "double",
                                             "string", "string", "timestamp"]
    shape = reports.profile_shape(spark, sf0001).first()
    assert shape.columns == 10 and shape.rows == reports.invoice_lines(spark, sf0001).count()


def test_preview_rows_are_stored_rows(spark, sf0001):
    raw = reports.invoice_lines(spark, sf0001)
    preview = reports.preview_rows(spark, sf0001)
    assert preview.count() == 20
    assert preview.exceptAll(raw).count() == 0


def test_notebook_report_has_every_section(spark, sf0001):
    report = reports.notebook_profile_report(spark, sf0001)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"shape", "schema", "columns", "describe", "summary", "invoice_formats", "stock_code_shapes",
                        "boxplot", "two_letter_codes", "countries", "top_descriptions", "after_cleansing",
                        "before_after"}
    rows = {(r.section, r.item, r.metric): r.value for r in report.collect()}
    assert rows[("shape", "invoice_lines", "rows")] == str(reports.invoice_lines(spark, sf0001).count())
