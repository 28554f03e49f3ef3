"""Reconciling reports and mended edge cases, on small rows made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwash.__main__ import distinct_names
from ledgerwash.functions import patterns as P
from ledgerwash.operators import  boxplot, cleanse, profile
from ledgerwash.plans import reports
from ledgerwash.schemas import RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw lines from (StockCode, Description, Quantity, UnitPrice, InvoiceDate)."""
    full = [("123456", code, text, quantity, date, price, 1.0, "France") for code, text, quantity, price, date in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_descriptions_come_from_the_stock_code(spark):
    rows = [("10000", "MUG", 1, 1.0, None), ("10000", "CUP", 1, 1.0, None), ("10000", None, 1, 1.0, None), ("10000", "?", 1, 1.0, None),
            ("20000", None, 1, 1.0, None), ("POSTAGE", "FEE", 1, 1.0, None), ("POSTAGE", None, 1, 1.0, None), (None, None, 1, 1.0, None)]
    found = cleanse.recover_descriptions(raw_rows(spark, rows)).groupBy("description").count().collect()
    assert {r["description"]: r["count"] for r in found} == {"CUP": 3, "MUG": 1, "FEE": 1, "No Description": 3}


def test_invoice_totals_cover_all_lines(spark, odd):
    totals = reports.invoice_totals(spark, odd)
    assert totals.agg(F.sum("lines")).first()[0] == reports.invoice_lines(spark, odd).count()


def test_headers_are_broadcast_and_lines_stay(spark, sf0001):
    plan = reports.csv_scan_infer(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "hashpartitioning" not in plan


def test_empty_tables_and_texts(spark):
    empty = raw_rows(spark, [])
    assert [tuple(r) for r in profile.distinct_count(empty, ["Country"]).collect()] == [("Country", 0, False)]
    assert profile.column_profile(empty, ["Country"]).first()["distinct_values"] == 0
    for exact in (True, False):
        found = boxplot.boxplot_stats(empty, ["Quantity", "UnitPrice"], exact).collect()
        assert {(r["column_name"], r["n"], r["median"], r["outliers"]) for r in found} == {("Quantity", 0, None, 0), ("UnitPrice", 0, None, 0)}
    blank = spark.createDataFrame([("",), ("",)], "x string")
    assert 1 in profile.approx_distinct_counts(blank, ["x"]).first().asDict().values()


def test_listings_are_whole(spark, odd):
    raw = reports.invoice_lines(spark, odd)
    report = reports.notebook_profile_report(spark, odd).groupBy("section").count()
    counts = {r["section"]: r["count"] for r in report.collect()}
    two_letters = raw.where(F.col("StockCode").rlike(P.ENDS_DIGITS_TWO_LETTERS))
    assert counts["two_letter_codes"] == two_letters.select("StockCode").distinct().count()
    for section, column in (("countries", "Country"), ("top_descriptions", "Description")):
        assert counts[section] == raw.select(column).distinct().count()


def test_same_names_can_be_written(spark, sf0001, scratch):
    for k, name in enumerate(("fix_price_sign", "clean_description", "clean_customer_id")):
        report = distinct_names(getattr(reports, name)(spark, sf0001))
        report.write.parquet(f"{scratch}/{k}")
        assert report.columns[0].startswith("raw_")
