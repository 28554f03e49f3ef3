"""Edge cases of every repair rule, with ANSI mode on and off.

Inputs and expected values are exact strings; spaces and quotes matter.
All invoice numbers, codes, descriptions and dates here are made up.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerwash.functions import rules as R
from ledgerwash.operators.cleanse import cleanse_retail

UTC = datetime.timezone.utc

INVOICE = [
    ("536365", "536365"), ("C536379", "536379"), ("A563185", "A563185"), ("c536379", "c536379"),
    ("C12345", "C12345"), (" C536379", "C536379"), (" 536365 ", "536365"), ("\t536365", "\t536365"),
    ("C536379\n", "C536379\n"), (None, None),
]
STOCK = [
    ("71053", "71053"), ("85123A", "85123A"), ("85123a", "85123A"), ("15056BL", "15056B"),
    ("15056bl", "15056B"), ("12345ABC", "12345A"), ("POST", "00000"), ("BANK CHARGES", "00000"),
    ("123456", "123456"), ("X12345", "X12345"), ("123456a", "12345A"), ("X12345a", "00000"),
    ("12345 ", "00000"), (" 12345", "12345"), ("", "00000"), ("12345Pk", "12345P"), (None, None),
]
DESCRIPTION = [
    (None, "No Description"), ("?", "No Description"), ("??", "??"), (" ? ", " ? "), ('"?"', "?"),
    ("POPPY'S 7\" TIN", "POPPYS 7 TIN"), ("'", ""), ("CAFÉ MUG", "CAFÉ MUG"),
    ("‘quoted’", "‘quoted’"),
]
QUANTITY = [(-12, 12), (0, 0), (None, None), (-2147483648, None), (2147483647, 2147483647)]
PRICE = [(-2.55, 2.55), (0.0, 0.0), (None, None), (7.5, 7.5)]
CUSTOMER = [
    (17850.0, "17850"), (17850.9, "17850"), (42.0, "42"), (-5.0, "-5"), (None, "00000"), (0.0, "00000"),
    (0.7, "00000"), (float("nan"), "00000"), (3e10, "00000"), (-0.9, "00000"),
]
DATES = [
    ("12/1/2010 8:26", datetime.datetime(2010, 12, 1, 8, 26, tzinfo=UTC)),
    ("01/04/2011 10:00", datetime.datetime(2011, 1, 4, 10, 0, tzinfo=UTC)),
    ("12/1/2010 8:26:45", datetime.datetime(2010, 12, 1, 8, 26, 45, tzinfo=UTC)),
    ("12/1/2010 8:26 PM", datetime.datetime(2010, 12, 1, 8, 26, tzinfo=UTC)),
    ("3/13/2011 2:30", datetime.datetime(2011, 3, 13, 2, 30, tzinfo=UTC)),
    ("12/1/2010 8:26 ", datetime.datetime(2010, 12, 1, 8, 26, tzinfo=UTC)),
    ("12/1/2010", None), ("12/1/2010  8:26", None), ("13/45/2010 8:26", None), ("12/1/2010 25:00", None),
    ("1/2/24 9:43", None), ("2024-01-02 09:43:00", None), ("2/29/2023 1:00", None), ("001/2/2024 1:00", None),
    ("12/1/2010 8:26:60", None), ("12/1/2010 8:26:45.5", None), (" 12/1/2010 8:26", None),
    ("12/1/2010\t8:26", None), (None, None),
]


def micros(v):
    if v is None:
        return None
    return (v - datetime.datetime(1970, 1, 1, tzinfo=UTC)) // datetime.timedelta(microseconds=1)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def run(spark, cases, dtype, rule):
    df = spark.createDataFrame([(x,) for x, _ in cases], f"x {dtype}")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_invoice_numbers(spark, ansi):
    assert run(spark, INVOICE, "string", R.clean_invoice_no) == [e for _, e in INVOICE]


def test_stock_codes(spark, ansi):
    assert run(spark, STOCK, "string", R.clean_stock_code) == [e for _, e in STOCK]


def test_stock_code_steps(spark, ansi):
    cases = [("POSTAGE", "POSTAG"), ("12345AB", "12345A"), ("12345 ", "12345 "), ("AB", "AB"), (None, None)]
    assert run(spark, cases, "string", R.truncate_code_suffix) == [e for _, e in cases]
    cases = [("123456a", "12345A"), ("12345a", "12345A"), ("12345A", "12345A"), ("1234a", "1234a"), (None, None)]
    assert run(spark, cases, "string", R.uppercase_code_suffix) == [e for _, e in cases]
    cases = [("X12345", "X12345"), ("12345A", "12345A"), ("12345a", "00000"), ("", "00000"), ("12345 ", "00000"),
             (None, None)]
    assert run(spark, cases, "string", R.default_invalid_code) == [e for _, e in cases]


def test_descriptions(spark, ansi):
    assert run(spark, DESCRIPTION, "string", R.clean_description) == [e for _, e in DESCRIPTION]


def test_fill_and_strip_alone(spark, ansi):
    cases = [(None, "No Description"), ("?", "No Description"), ('"?"', '"?"'), ("??", "??")]
    assert run(spark, cases, "string", R.fill_placeholder) == [e for _, e in cases]
    cases = [('"?"', "?"), ("'\"'", ""), (None, None), ("A“B", "A“B")]
    assert run(spark, cases, "string", R.strip_quotes) == [e for _, e in cases]


def test_signs(spark, ansi):
    assert run(spark, QUANTITY, "int", R.make_non_negative) == [e for _, e in QUANTITY]
    assert run(spark, PRICE, "double", R.make_non_negative) == [e for _, e in PRICE]
    nan = run(spark, [(float("nan"), None)], "double", R.make_non_negative)[0]
    assert nan != nan


def test_customer_ids(spark, ansi):
    assert run(spark, CUSTOMER, "double", R.clean_customer_id) == [e for _, e in CUSTOMER]


def test_invoice_dates(spark, ansi):
    df = spark.createDataFrame([(x,) for x, _ in DATES], "x string")
    got = [r[0] for r in df.select(F.unix_micros(R.parse_invoice_date("x"))).collect()]
    assert got == [micros(e) for _, e in DATES]


def test_cleanse_keeps_rows_order_and_types(spark):
    raw = spark.createDataFrame(
        [("C536379", "85123a", None, -6, "12/1/2010 8:26", -2.55, 17850.0, "United Kingdom"),
         ("C536379", "85123a", None, -6, "12/1/2010 8:26", -2.55, 17850.0, "United Kingdom"),
         (None, None, "?", None, None, None, None, "France")],
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
        "UnitPrice double, CustomerID double, Country string",
    )
    out = cleanse_retail(raw)
    assert out.columns == ["description", "customerid", "country", "timestamp", "invoiceno",
                           "quantity", "unitprice", "stockcode"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "string", "string", "string", "timestamp", "string", "int", "double", "string"]
    rows = out.select("description", "customerid", "invoiceno", "quantity", "unitprice", "stockcode").collect()
    assert [tuple(r) for r in rows] == [
        ("No Description", "17850", "536379", 6, 2.55, "85123A"),
        ("No Description", "17850", "536379", 6, 2.55, "85123A"),
        ("No Description", "00000", None, None, None, None),
    ]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 3, 10, 2, 30, tzinfo=UTC),),
                                (datetime.datetime(2024, 3, 9, 23, 59, tzinfo=UTC),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(R.utc_date("t")).collect()]
    assert got == [datetime.date(2024, 3, 10), datetime.date(2024, 3, 9), None]
