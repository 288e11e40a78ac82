"""Whole jobs: approximate answers within their allowed error, reruns that change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trendlake.plans import news, quality
from trendlake.plans.histories import news_records, pageview_items
from trendlake.plans.refresh import medallion_refresh


def test_approx_distinct_articles_within_five_percent(spark, small_dir):
    got = {r.project: r.articles for r in quality.build_approx_distinct_articles_by_project(spark, small_dir).collect()}
    items = pageview_items(spark, small_dir)
    exact = {r.project: r.n for r in items.groupBy("project").agg(F.count_distinct("article").alias("n")).collect()}
    assert set(got) == set(exact)
    for project, n in exact.items():
        assert abs(got[project] - n) <= 0.05 * n


def test_top_media_against_brute_force(spark, small_dir):
    got = [(r.rank, r.media, r.records) for r in news.build_approx_top_media(spark, small_dir).orderBy("rank").collect()]
    counts = {}
    for r in news_records(spark, small_dir).filter(F.col("media").isNotNull()).select("media").collect():
        counts[r.media] = counts.get(r.media, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(i + 1, m, c) for i, (m, c) in enumerate(want)]


def test_refresh_rerun_changes_nothing(spark, data_root, tmp_path):
    landed = os.path.join(data_root, "odd")
    root = str(tmp_path / "warehouse")
    first = {r.table_name: r.row_count for r in medallion_refresh(spark, landed, root).collect()}
    snapshot = spark.read.parquet(os.path.join(root, "gold", "fact_monthly_panel")).collect()
    second = {r.table_name: r.row_count for r in medallion_refresh(spark, landed, root).collect()}
    assert first == second and len(first) == 10
    again = spark.read.parquet(os.path.join(root, "gold", "fact_monthly_panel")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, snapshot))
    corr = spark.read.parquet(os.path.join(root, "gold", "fact_correlation_stats"))
    assert corr.count() == 3 * len(snapshot)
    panel = spark.read.parquet(os.path.join(root, "gold", "fact_monthly_panel"))
    bounds = panel.agg(F.min("oil_normalized"), F.max("oil_normalized")).collect()[0]
    assert bounds[0] is None or (bounds[0] >= 0 and bounds[1] <= 100)


def test_refresh_after_a_partial_run_ends_like_a_clean_run(spark, data_root, tmp_path):
    from trendlake.plans.landing import bronze_price_bars
    from trendlake.sources.sinks import write_snapshots

    landed = os.path.join(data_root, "odd")
    clean = {r.table_name: r.row_count for r in medallion_refresh(spark, landed, str(tmp_path / "clean")).collect()}
    partial = str(tmp_path / "partial")
    # a run stopped after landing half of the bars: only some snapshot dates were written
    bars = spark.read.parquet(os.path.join(landed, "price_bars.parquet"))
    write_snapshots(bronze_price_bars(bars.randomSplit([1.0, 1.0], seed=3)[0]), os.path.join(partial, "bronze", "price_bars"))
    resumed = {r.table_name: r.row_count for r in medallion_refresh(spark, landed, partial).collect()}
    assert resumed == clean
    for table in ("gold/fact_monthly_panel", "gold/fact_event_impact", "silver/prices"):
        a = spark.read.parquet(os.path.join(str(tmp_path / "clean"), table))
        b = spark.read.parquet(os.path.join(partial, table))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_news_extract_csv_reads_back_unchanged(spark, small_dir, tmp_path):
    from trendlake.plans.news import news_extract
    from trendlake.session import read_payloads
    from trendlake.sources.sinks import export_csv, read_csv

    rows = news_extract(read_payloads(spark, small_dir, "news_payloads"))
    path = str(tmp_path / "ev_news")
    written = export_csv(rows, path)
    back = read_csv(spark, path, "scrapID string, title string, date string, media string, link string, desc string")
    assert written == rows.count() == back.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_silver_pageviews_replace_the_stored_table(spark, tiny_dir, tmp_path):
    from trendlake.plans import landing

    table = str(tmp_path / "views")
    days = [r.d for r in spark.read.parquet(f"{tiny_dir}/pageview_payloads.parquet").selectExpr("substring(extraction_at, 1, 10) d").distinct().orderBy("d").collect()]
    for day in (days[0], days[-1]):
        landing.build_silver_pageviews(spark, tiny_dir, day, table=table)
        want = landing.build_silver_pageviews(spark, tiny_dir, day)
        assert sorted(map(str, spark.read.parquet(table).collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(f"{table}_quarantine").columns
