"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from lakeops.functions import parse_iso_date
from lakeops.plans import fleet, sales, workload


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_marts_stay_in_the_jvm(spark, tiny):
    text = plan(sales.sales_by_category(spark, tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_records_are_parsed_once(spark, tiny):
    text = plan(sales.normalize_source(spark, tiny))
    filters = [line for line in text.splitlines() if line.strip().lstrip("+-: ").startswith("Filter")]
    assert not any("from_json" in f or "from_xml" in f for f in filters)


def test_dates_are_cast_without_a_formatter(spark):
    texts = ["2024-02-29", "2025-02-30", "2025-01-01T10:00", "2025-01-01 x", "2025-01-01x", " 2025-01-01", "0001-01-01", "", None]
    dates = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_iso_date("t").cast("string"))
    assert "gettimestamp" not in plan(dates)
    assert [d for _, d in sorted(dates.collect())] == ["2024-02-29", None, "2025-01-01", "2025-01-01", None, None, "0001-01-01", None, None]


def test_dedup_combines_before_the_shuffle(spark, tiny):
    text = plan(sales.dedup_sales(spark, tiny))
    assert "partial_min" in text


def test_global_running_total_is_bucketed(spark, tiny):
    text = plan(sales.pareto_curve(spark, tiny))
    assert "windowspecdefinition(_bucket" in text


def test_latest_sample_aggregates_map_side(spark, tiny):
    assert "partial_max" in plan(fleet.latest_health(spark, tiny))


def test_per_key_top_n_limits_before_the_shuffle(spark, tiny):
    text = plan(workload.top_statements(spark, tiny))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, tiny):
    text = plan(workload.query_speed_class(spark, tiny))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "execution_plan" not in scan and "query_text" not in scan


def test_trailing_window_filter_reaches_the_scan(spark, tiny):
    text = plan(workload.concurrency_summary(spark, tiny))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(fin), GreaterThan(fin" in scan
