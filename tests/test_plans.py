"""Physical plans: filters reach the scan, no Python runs, keyed work never funnels into one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators.windows import rolling_correlation
from trendlake.plans import histories, landing, panel, prices, topics
from trendlake.sources.sinks import write_snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_pushes_series_filters_to_scans(spark, small_dir):
    plan = _plan(panel.landed_panel(spark, small_dir))
    assert "XBR1=F" in plan.split("FileScan parquet [ticker")[1].split("\n")[0]
    assert "StartsWith(timeframe" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_price_merge_shuffles_raw_rows_once(spark, small_dir):
    plan = _plan(histories.price_history(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<ticker:string,date:timestamp_ntz" in plan


def test_column_pruning_on_monthly_stats(spark, small_dir):
    plan = _plan(prices.build_extract_profile(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "close" not in scan.split("ReadSchema")[1]


def test_keyed_jobs_have_no_single_partition_exchange(spark, small_dir):
    for df in (topics.build_monthly_panel_by_topic(spark, small_dir),
               topics.build_lead_lag_correlation(spark, small_dir),
               prices.build_price_monthly_changes(spark, small_dir),
               prices.build_forward_fill_daily_prices(spark, small_dir),
               histories.interest_history(spark, small_dir)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan


def test_silver_reads_one_snapshot_of_the_stored_bronze_table(spark, small_dir, tmp_path):
    bars = spark.read.parquet(f"{small_dir}/price_bars.parquet")
    days = [r.day for r in bars.groupBy(F.substring("extraction_at", 1, 10).alias("day")).count().orderBy(F.desc("count"), "day").limit(3).collect()]
    bronze = str(tmp_path / "price_bars")
    write_snapshots(landing.bronze_price_bars(bars.where(F.substring("extraction_at", 1, 10).isin(days))), bronze)
    snapshot = landing.bronze_snapshot(spark, "price_bars", days[1], lambda: None, bronze)
    assert {f.split("/")[-2] for f in snapshot.inputFiles()} == {f"snapshot_date={days[1]}"}
    got = landing.build_silver_prices(spark, small_dir, days[1], bronze=bronze)
    want = landing.silver_prices(bars, days[1])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rolling_correlations_share_one_exchange(spark):
    frame = spark.createDataFrame([("a", 1, 1.0, 2.0)], "k string, month int, x double, y double")
    plan = _plan(rolling_correlation(frame, "month", "x", {"y": "r"}, (3, 6, 12), ["k"]))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
