"""Customers by how recently, how often and for how much they buy, and when they come back."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.session import materialize

#: Runs of the clustering from different starting points, of which the best counts.
STARTS = 6


def customer_measures(published: DataFrame) -> DataFrame:
    """Latest purchase, number of invoices and amount of each known customer.

    Rows without a time, quantity or price don't count.
    """
    sales = published.where("timestamp is not null and quantity is not null and unitprice is not null").where(
        F.col("customerid") != P.UNKNOWN_CUSTOMER)
    per_invoice = sales.groupBy("customerid", "invoiceno").agg(
        F.max("timestamp").alias("last"), F.sum(F.col("quantity") * F.col("unitprice")).alias("amount"))
    return per_invoice.groupBy("customerid").agg(
        F.max("last").alias("last_purchase"), F.count("invoiceno").alias("invoices"), F.sum("amount").alias("amount"))


def customer_segments(published: DataFrame, segments: int = 4, starts: int = STARTS) -> DataFrame:
    """Customers grouped into ``segments`` of similar buying habits, numbered from 0.

    Days since the last purchase, invoices and amount are compared as logarithms
    with equal spread.  Clustering only finds the best split near its starting
    point, so it runs from several, and the split with the least squared
    distances counts.  An amount below zero or that isn't a number counts as 0,
    and a measure that all customers share as well.  An empty table gives no rows.
    """
    customers = materialize(customer_measures(published), "customers")
    latest = customers.agg(F.max(F.unix_micros("last_purchase"))).first()[0]
    if latest is None:
        return customers.withColumn("segment", F.lit(0))
    days = (latest - F.unix_micros("last_purchase")) / 86_400_000_000
    amount = F.when((F.col("amount") > 0) & ~F.isnan("amount"), F.least("amount", F.lit(1e300))).otherwise(0.0)
    logs = [F.log1p(x) for x in (days, F.col("invoices"), amount)]
    spreads = customers.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop)]).first()
    habits = [(x - mean) / spread if spread > 1e-12 else F.lit(0.0) for x, mean, spread in zip(logs, spreads[::2], spreads[1::2], strict=True)]
    points = materialize(customers.withColumn("habits", F.array(*habits)), "customer-habits").withColumn("features", array_to_vector("habits"))
    different = points.select("habits").distinct().limit(segments + 1).collect()
    if len(different) <= segments:
        # As many segments as different customers; clustering needs more of them.
        number = F.array_position(F.array(*[F.array(*map(F.lit, r[0])) for r in different]), F.col("habits")) - 1
        return points.select(*customers.columns, number.cast("int").alias("segment"))
    fits = [KMeans(k=segments, seed=seed, maxIter=40, predictionCol="segment").fit(points) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).select(*customers.columns, "segment")


def retention_cohorts(raw: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month.

    ``raw`` holds the raw lines that count.  A customer counts once a month, so
    after the first aggregate no customer has more rows than there are months.
    """
    sold = raw.where("Quantity > 0").select(
        R.clean_customer_id("CustomerID").alias("customerid"), F.trunc(R.utc_date(R.parse_invoice_date("InvoiceDate")), "month").alias("month"))
    active = materialize(sold.where((F.col("customerid") != P.UNKNOWN_CUSTOMER) & F.col("month").isNotNull()).distinct(), "active-months")
    first = active.groupBy("customerid").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counted = active.join(first, "customerid").groupBy("cohort", later).agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    return counted.join(sizes, "cohort").select("cohort", "months_later", "customers", (F.col("customers") / F.col("size")).alias("share"))
