"""Physical plans: the cleansing stays one code-generated stage, scans are pruned."""

from __future__ import annotations

from ledgerwash.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_adds_no_exchange_and_no_python(spark, sf0001):
    text = plan(reports.cleanse_retail(spark, sf0001))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_filters_reach_the_scan(spark, sf0001):
    text = plan(reports.filter_null(spark, sf0001))
    assert "PushedFilters: [IsNull(CustomerID)]" in text
    text = plan(reports.filter_negative(spark, sf0001))
    assert "LessThan(Quantity,0)" in text


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    text = plan(reports.negative_counts(spark, sf0001))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "Quantity" in read and "UnitPrice" in read and "CustomerID" in read
    assert "Description" not in read and "file_name" not in read


def test_profile_reports_scan_once(spark, sf0001):
    for df in (reports.column_profile(spark, sf0001), reports.post_clean_checks(spark, sf0001),
               reports.format_breakdown(spark, sf0001)):
        assert plan(df).count("FileScan parquet") == 1


def test_boxplot_broadcasts_only_the_per_column_fences(spark, sf0001):
    """Spark would choose another join by itself here, and the values must stay where they are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        text = plan(reports.boxplot_stats(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in text.splitlines() if "Join" in line][:2]
    assert all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)
    assert "inline" in text[text.index(joins[1]):].splitlines()[1]


def test_hot_keys_are_combined_before_the_shuffle(spark, sf0001):
    for df in (reports.duplicate_lines(spark, sf0001), reports.value_counts(spark, sf0001),
               reports.file_line_counts(spark, sf0001)):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        physical = plan(df)
        assert "partial_count" in physical, text


def test_late_lines_never_orders_all_lines_in_one_window(spark, sf0001):
    df = reports.late_lines(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    for line in optimized.splitlines():
        if "Window [" in line and "landing_max" not in line and "day_max" not in line:
            raise AssertionError(f"window over raw lines: {line}")


def test_no_report_plans_a_cross_join_or_python(spark, sf0001):
    from ledgerwash.__main__ import _report_names
    from ledgerwash.plans import builtins

    forbidden = ("NestedLoop", "CartesianProduct", "EvalPython", "InPandas")
    for name in _report_names():
        report = getattr(reports, name, None) or getattr(builtins, name)
        text = plan(report(spark, sf0001))
        assert not [k for k in forbidden if k in text], name


def test_duplicate_lines_are_counted_in_tasks_of_even_size(spark, sf0001):
    assert "RebalancePartitions" in reports.duplicate_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
