"""Command line: run a daily job or write any report.

    python -m ledgerwash report cleanse_retail --data-dir /data/retail --out /warehouse/cleansed
    python -m ledgerwash cleanse-to-csv --data-dir /data/retail --out /exports/retail_updated.csv
    python -m ledgerwash full-refresh --data-dir /data/retail --table retail --root /warehouse
    python -m ledgerwash incremental-load --data-dir /data/retail --table retail --load-log load_log

Reports are written as Parquet.  The session comes from the environment
(``spark-submit`` or a local default); jobs that need a work folder use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.plans import builtins, jobs, reports


# Functions with the report signature that only read a table.
_READERS = {"invoice_lines"}


def _report_names() -> list[str]:
    names = []
    for module in (reports, builtins):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in _READERS
                    and params == ["spark", "data_dir"]):
                names.append(name)
    return sorted(set(names))


def distinct_names(report: DataFrame) -> DataFrame:
    """The report with columns that differ by more than case, as files need.

    Reports that set a stored column beside its repaired form name them alike,
    such as ``Quantity`` and ``quantity``; the stored one becomes ``raw_quantity``.
    """
    names = [x.lower() for x in report.columns]
    return report.toDF(*[f"raw_{x}" if x in names[k + 1 :] else report.columns[k] for k, x in enumerate(names)])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerwash", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--data-dir", required=True)
    rep.add_argument("--out", required=True)
    csv = sub.add_parser("cleanse-to-csv", help="cleanse the landed CSV files into a CSV export folder")
    csv.add_argument("--data-dir", required=True)
    csv.add_argument("--out", required=True)
    csv.add_argument("--single-file", action="store_true")
    full = sub.add_parser("full-refresh", help="landed CSV to export to a replaced table, all or nothing")
    full.add_argument("--data-dir", required=True)
    full.add_argument("--table", required=True)
    full.add_argument("--root", required=True, help="folder for this table's data versions")
    inc = sub.add_parser("incremental-load", help="publish the landings the load log does not cover")
    inc.add_argument("--data-dir", required=True)
    inc.add_argument("--table", required=True, help="table partitioned by landing_key")
    inc.add_argument("--load-log", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerwash {args.command}").getOrCreate()
    if args.command == "report":
        report = getattr(reports, args.name, None) or getattr(builtins, args.name)
        distinct_names(report(spark, args.data_dir)).write.mode("error").parquet(args.out)
    elif args.command == "cleanse-to-csv":
        jobs.cleanse_to_csv(reports.read_table(spark, args.data_dir, "landed_csv"), args.out, args.single_file)
    elif args.command == "full-refresh":
        if not jobs.full_refresh(spark, reports.read_table(spark, args.data_dir, "landed_csv"), args.table, args.root):
            return 1
    elif args.command == "incremental-load":
        jobs.incremental_load(spark, reports.invoice_lines(spark, args.data_dir), args.load_log, args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
