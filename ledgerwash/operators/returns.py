"""Cancelled lines and the sales that they reverse."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R
from ledgerwash.session import materialize

PRODUCT = ["customerid", "stockcode"]
_FOUND = ("part int, open boolean, InvoiceNo string, customerid string, stockcode string, time bigint, units bigint, "
          "sale_invoiceno string, sale_time bigint")
_TYPES = [pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match one range of lines, ordered by customer, product and time.

    ``sales`` holds the sales of the current product that no later one matches
    in size: units fall from the first to the last, so the last one that is large
    enough is the latest.  A cancelled line without a match stays ``open`` when
    its product may have begun in an earlier range.  At the end come the sales
    that a later range may need, without an ``InvoiceNo``.
    """
    part, product, first, sales = TaskContext.get().partitionId(), None, True, []

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * len(_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _TYPES, strict=True)],
                                          [x.split()[0] for x in _FOUND.split(", ")])

    for batch in batches:
        found = []
        for number, customer, code, time, invoice, units, is_sale in zip(*[x.to_pylist() for x in batch.columns], strict=True):
            if product != (customer, code):
                first, product, sales = product is None, (customer, code), []
            if is_sale:
                while sales and sales[-1][0] <= units:
                    sales.pop()
                sales.append((units, invoice, time))
            else:
                sale = next((x for x in reversed(sales) if x[0] >= units), (None, None, None))
                found.append((part, first and sale[0] is None, number, customer, code, time, units, *sale[1:]))
        yield rows(found)
    yield rows([(part, False, None, *product, None, units, invoice, time) for units, invoice, time in sales])


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Every cancelled line with the latest earlier sale of at least as many units.

    ``raw`` holds the raw lines that count.  A cancelled line has a negative
    quantity and a number that begins with C.  Its sale has the same known
    customer and product, an earlier time and no fewer units; of equally late
    ones, that with the least invoice number counts.  One row per cancelled line,
    with NULLs when there is no such sale.

    Lines are dealt out by ranges of customer, product and time, so a customer
    with a large share of all lines is spread over many tasks.  Each task passes
    once over its range.  What is left open looks at the sales that earlier
    ranges left over for its product.
    """
    number, units = F.col("InvoiceNo"), F.col("Quantity").cast("bigint")
    lines = raw.where("Quantity <> 0").select(
        number, R.clean_customer_id("CustomerID").alias("customerid"), R.clean_stock_code("StockCode").alias("stockcode"),
        F.unix_micros(R.parse_invoice_date("InvoiceDate")).alias("time"), R.clean_invoice_no("InvoiceNo").alias("sale_number"),
        F.abs(units).alias("units"), (units > 0).alias("is_sale"),
    ).where(F.col("is_sale") | F.ltrim(number).rlike("^[Cc]"))
    lines = materialize(lines, "sales-and-cancellations")
    known = (F.col("customerid") != P.UNKNOWN_CUSTOMER) & (F.col("stockcode") != P.UNKNOWN_CODE) & F.col("time").isNotNull()
    cancelled = lines.where(~F.col("is_sale"))
    products = materialize(cancelled.where(known).select(*PRODUCT).distinct(), "cancelled-products")
    # At one time, cancelled lines come before sales, and the least invoice number comes last.
    order = [*PRODUCT, "time", "is_sale", F.desc("sale_number")]
    wanted = lines.where(known).join(products, PRODUCT, "left_semi").select("InvoiceNo", *PRODUCT, "time", "sale_number", "units", "is_sale")
    ranged = wanted.repartitionByRange(*order, "units").sortWithinPartitions(*order)
    matched = materialize(ranged.mapInArrow(_match, _FOUND), "matched-cancellations")

    sale = F.struct("part", "units", F.col("sale_time").alias("time"), F.col("sale_invoiceno").alias("invoiceno"))
    left_over = matched.where("units is not null and time is null").groupBy(*PRODUCT).agg(F.collect_list(sale).alias("sales"))
    enough = F.filter("sales", lambda x: (x["part"] < F.col("part")) & (x["units"] >= F.col("units")))
    late = F.array_max(F.transform("enough", lambda x: x["time"]))
    reopened = matched.where("open").join(left_over, PRODUCT, "left").withColumn("enough", enough).withColumn("sale_time", late).withColumn(
        "sale_invoiceno", F.array_min(F.transform(F.filter("enough", lambda x: x["time"] == F.col("sale_time")), lambda x: x["invoiceno"])))
    closed = matched.where("not open and time is not null")
    unknown = cancelled.where(~F.coalesce(known, F.lit(False))).select(
        "InvoiceNo", *PRODUCT, "time", "units", F.lit(None).cast("string").alias("sale_invoiceno"), F.lit(None).cast("bigint").alias("sale_time"))
    return closed.select(*unknown.columns).union(reopened.select(*unknown.columns)).union(unknown).select(
        "InvoiceNo", *PRODUCT, F.timestamp_micros("time").alias("timestamp"), "units", "sale_invoiceno", F.timestamp_micros("sale_time").alias("sale_timestamp"))
