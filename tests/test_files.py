"""CSV folders: dialect, write modes, single-file output and round trips."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerwash.schemas import CLEANSED_SCHEMA
from tests.compare import assert_same, spark_rows

UTC = datetime.timezone.utc
# Made-up cleansed rows with the awkward values a CSV round trip can lose.
TRICKY = [
    (" pad ", "00000", "France", datetime.datetime(2024, 3, 5, 10, 12, 0, 123456, tzinfo=UTC), "536365", 6, 2.55, "85123A"),
    ("", "17850", "Éire ", None, "", 0, float("nan"), "00000"),
    (None, None, None, None, None, None, None, None),
    ('7" FRAME, RED', "-5", "United Kingdom", datetime.datetime(2024, 1, 1, tzinfo=UTC), "C536379", 2147483647, -0.0, " 12345"),
    ("line\nbreak", "42", "Norway", datetime.datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC), "536365", 1, 0.1 + 0.2, "X12345"),
]


@pytest.fixture()
def tricky(spark):
    return spark.createDataFrame(TRICKY, CLEANSED_SCHEMA)


def test_round_trip_of_the_cleansed_lines_is_exact(spark, sf001):
    from ledgerwash.operators.cleanse import cleanse_retail
    from ledgerwash.plans import reports

    cleansed = cleanse_retail(reports.invoice_lines(spark, sf001))
    assert_same(spark_rows(reports.csv_roundtrip(spark, sf001)), spark_rows(cleansed), "csv round trip")


def test_plain_csv_write_trims_spaces_and_loses_empty_text(spark, sf001):
    from ledgerwash.operators.cleanse import cleanse_retail
    from ledgerwash.plans import reports

    cleansed = cleanse_retail(reports.invoice_lines(spark, sf001))
    text = {"description", "customerid", "country", "invoiceno", "stockcode"}
    expected = cleansed.select(*[F.nullif(F.trim(F.col(c)), F.lit("")).alias(c) if c in text else F.col(c)
                                 for c in cleansed.columns])
    assert_same(spark_rows(reports.csv_write(spark, sf001)), spark_rows(expected), "plain csv write")
