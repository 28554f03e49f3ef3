"""The command line writes reports and runs the export job."""

from __future__ import annotations

import os

from ledgerwash.__main__ import _report_names, main
from tests.compare import assert_same, spark_rows
from ledgerwash.plans import reports


def test_every_report_is_reachable():
    names = _report_names()
    assert "cleanse_retail" in names and "fn_split" in names and "boxplot_stats" in names
    assert "read_table" not in names and "invoice_lines" not in names


def test_report_and_export_commands(spark, sf0001, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["report", "negative_counts", "--data-dir", sf0001, "--out", out]) == 0
    assert_same(spark_rows(spark.read.parquet(out)), spark_rows(reports.negative_counts(spark, sf0001)), "report")
    folder = os.path.join(scratch, "export.csv")
    assert main(["cleanse-to-csv", "--data-dir", sf0001, "--out", folder, "--single-file"]) == 0
    assert len([n for n in os.listdir(folder) if n.endswith(".csv")]) == 1
