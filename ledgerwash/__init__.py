"""Profile, validate, cleanse and publish retail invoice lines with Spark.

The library is a set of DataFrame transforms built only from Spark's built-in
expressions, so every step runs inside whole-stage code generation on the
executors:

* ``ledgerwash.functions`` - column-level repair rules, format patterns and a
  CSV line tokenizer, each a function from ``Column`` to ``Column``.
* ``ledgerwash.operators`` - table-level operators: the cleansing projection,
  profiling and validation reports, box-plot statistics and landing audits.
* ``ledgerwash.sources`` - reading and writing CSV text and files, and
  publishing to catalog tables (atomic replace, partition overwrite, upsert).
* ``ledgerwash.plans`` - the daily jobs composed from the above, and one
  function per named report taking ``(spark, data_dir)``.
* ``ledgerwash.streaming`` - the same cleansing and quality counts as
  Structured Streaming jobs.
"""

__version__ = "0.1.0"
