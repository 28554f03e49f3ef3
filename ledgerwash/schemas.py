"""Schemas of the raw, cleansed and published invoice lines.

The published table is loaded by position, so the cleansed column order is
part of its contract.
"""

from pyspark.sql import types as T

# Columns of an exported till file, in the order the shop writes them.
SOURCE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]
NUMERIC_SOURCE_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]

# Landing columns added when a file is ingested.
LANDING_COLUMNS = ["file_name", "landed_at"]

RAW_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])

# Cleansed columns in published order.
CLEANSED_COLUMNS = [
    "description", "customerid", "country", "timestamp",
    "invoiceno", "quantity", "unitprice", "stockcode",
]

CLEANSED_SCHEMA = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("customerid", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("invoiceno", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("stockcode", T.StringType()),
])

# The warehouse table widens quantity to 64 bits.
PUBLISHED_SCHEMA = T.StructType([
    f if f.name != "quantity" else T.StructField("quantity", T.LongType())
    for f in CLEANSED_SCHEMA.fields
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])
