"""Days on which a product sold far more or far less than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.session import materialize


def _median(values: str | Column) -> Column:
    """Median of an array without NULLs; the mean of the middle two when their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda k: F.get(ordered, F.floor(k).cast("int")).cast("double")
    return (at((n - 1) / 2) + at(n / 2)) / 2


def unusual_sales_days(raw: DataFrame, past_days: int = 90, least_days: int = 10, limit: float = 10.0) -> DataFrame:
    """Days whose units lie more than ``limit`` spreads from the product's usual ones.

    ``raw`` holds the raw lines that count.  A day is compared with the days with
    sales among the ``past_days`` calendar days before it, of which there must be
    ``least_days``.  Usual is their median, and the spread the median distance
    from it, at least 1.  Sums by product and day are taken first, so a window
    holds at most ``past_days`` numbers, however many lines a product has.
    """
    sold = raw.where("Quantity > 0").select(
        R.clean_stock_code("StockCode").alias("stockcode"), R.utc_date(R.parse_invoice_date("InvoiceDate")).alias("day"), "Quantity")
    daily = sold.where((F.col("stockcode") != P.UNKNOWN_CODE) & F.col("day").isNotNull()).groupBy("stockcode", "day").agg(
        F.sum("Quantity").alias("units"))
    before = Window.partitionBy("stockcode").orderBy(F.unix_date("day")).rangeBetween(-past_days, -1)
    past = daily.withColumn("past", F.collect_list("units").over(before)).where(F.size("past") >= least_days)
    # Written down, so that Spark doesn't take the median again for each of the distances.
    usual = materialize(past.withColumn("usual", _median("past")), "usual-sales")
    distance = F.abs(F.col("units") - F.col("usual"))
    spread = F.greatest(_median(F.transform("past", lambda x: F.abs(x - F.col("usual")))), F.lit(1.0))
    return usual.where(distance > limit).withColumn("spread", spread).where(distance > limit * F.col("spread")).select(
        "stockcode", "day", "units", "usual", "spread")
