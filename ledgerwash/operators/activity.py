"""Customers, invoices and prices over any recent period, from small daily summaries.

A day's summary holds its number of lines and three sketches.  Sketches of
adjacent periods merge into that of the whole, so periods are built from one
another: a week from its days, four weeks from weeks and 52 weeks from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.session import materialize

#: Lengths of periods in days; each is a whole number of times the one before it.
SPANS = [7, 28, 364]
#: 2^14 registers keep counts within about 1%, and 800 values a median within half a percent of its rank.
DISTINCT_BITS, PRICE_VALUES = 14, 800


def daily_activity(published: DataFrame) -> DataFrame:
    """One small row per UTC day with sales: lines, priced lines, and sketches of customers, invoices and prices."""
    price = F.when(~F.isnan("unitprice"), F.col("unitprice"))
    # The sketch leaves out empty texts, so every text gets a character more.
    name = lambda x: F.concat(F.lit("="), x)
    known = F.when(F.col("customerid") != P.UNKNOWN_CUSTOMER, name("customerid"))
    return published.where("timestamp is not null").groupBy(R.utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(price).alias("priced"),
        F.hll_sketch_agg(known, DISTINCT_BITS).alias("customers"), F.hll_sketch_agg(name("invoiceno"), DISTINCT_BITS).alias("invoices"),
        F.kll_sketch_agg_double(price, PRICE_VALUES).alias("prices"))


def _longer(summaries: DataFrame, days: int, times: int) -> DataFrame:
    """Summaries of periods ``times`` as long as the given ones of ``days`` days, by their last day."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(times - 1)), lambda k: F.date_add("day", k * days)))
    return summaries.select(ends.alias("end"), "*").groupBy(F.col("end").alias("day")).agg(
        F.sum("lines").alias("lines"), F.sum("priced").alias("priced"), F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("invoices").alias("invoices"), F.kll_merge_agg_double("prices").alias("prices"))


def rolling_activity(daily: DataFrame, spans: list[int] | None = None) -> DataFrame:
    """Activity over the ``spans`` of days up to each day in ``daily``, without a look at the sales.

    Lines are exact, customers and invoices estimates, and the median price is
    one of the prices.  It is NULL when the period has none.
    """
    parts, summaries, days = [], daily, 1
    for span in spans or SPANS:
        summaries = materialize(_longer(summaries, days, span // days), "activity-periods")
        parts.append(summaries.join(daily.select("day"), "day", "left_semi").select(
            "day", F.lit(span).alias("span_days"), "lines", F.hll_sketch_estimate("customers").alias("customers"),
            F.hll_sketch_estimate("invoices").alias("invoices"),
            F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).alias("median_price")))
        days = span
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
