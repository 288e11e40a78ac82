"""Streaming jobs: fed in several micro-batches and restarted part-way, they end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from trendlake.operators.merge import latest_interest_fetch, merge_price_history
from trendlake.operators.monthly import monthly_price_stats
from trendlake.plans.news import dedup_links
from trendlake.plans.prices import price_monthly_changes, price_spike_events
from trendlake.sources.payloads import decode_news
from trendlake.streaming import prices as price_streams
from trendlake.streaming.changelog import landed_stream, merge_batch, stored_rows
from trendlake.streaming.feeds import interest_series, interest_series_stream, news_links, news_links_stream
from trendlake.streaming.prices import MERGED_SCHEMA, MONTHLY_SCHEMA, bronze_bars_stream, current_alerts, price_stream_job


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _land_in_parts(table, folder, parts):
    """Append ``table`` to ``folder`` in pieces; returns the pieces in landing order."""
    pieces = table.randomSplit([1.0] * parts, seed=11)
    return [lambda p=p: p.coalesce(1).write.mode("append").parquet(folder) for p in pieces]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_price_stream_restart_matches_batch(spark, odd_dir, tmp_path):
    bars = spark.read.parquet(os.path.join(odd_dir, "price_bars.parquet"))
    landed = str(tmp_path / "landed")
    land = _land_in_parts(bars, os.path.join(landed, "price_bars.parquet"), 4)
    root = str(tmp_path / "prices")
    land[0]()
    land[1]()
    price_stream_job(spark, landed_stream(spark, landed, "price_bars", files_per_batch=1), root)
    land[2]()
    land[3]()
    price_stream_job(spark, landed_stream(spark, landed, "price_bars", files_per_batch=1), root)

    merged = stored_rows(spark, os.path.join(root, "merged"), MERGED_SCHEMA)
    _same(merged.drop("stamps"), merge_price_history(bars))
    monthly = stored_rows(spark, os.path.join(root, "monthly"), MONTHLY_SCHEMA)
    stats = monthly_price_stats(merge_price_history(bars))
    _same(monthly, stats)
    _same(current_alerts(spark, root), price_spike_events(price_monthly_changes(stats)))


def test_bronze_stream_keeps_every_row_once(spark, odd_dir, tmp_path):
    bars = spark.read.parquet(os.path.join(odd_dir, "price_bars.parquet"))
    landed = str(tmp_path / "landed")
    land = _land_in_parts(bars, os.path.join(landed, "price_bars.parquet"), 3)
    out, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    land[0]()
    bronze_bars_stream(landed_stream(spark, landed, "price_bars", files_per_batch=1), out, ck)
    land[1]()
    land[2]()
    bronze_bars_stream(landed_stream(spark, landed, "price_bars", files_per_batch=1), out, ck)
    stored = spark.read.parquet(out)
    assert stored.count() == bars.count()
    _same(stored.drop("snapshot_date"), bars)


def test_news_and_interest_streams(spark, odd_dir, tmp_path):
    payloads = spark.read.parquet(os.path.join(odd_dir, "news_payloads.parquet"))
    records = spark.read.parquet(os.path.join(odd_dir, "interest_records.parquet"))
    landed = str(tmp_path / "landed")
    news_parts = _land_in_parts(payloads, os.path.join(landed, "news_payloads.parquet"), 3)
    interest_parts = _land_in_parts(records, os.path.join(landed, "interest_records.parquet"), 3)
    links = str(tmp_path / "links")
    for step in range(3):
        news_parts[step]()
        interest_parts[step]()
        news_links_stream(landed_stream(spark, landed, "news_payloads", 1), links)
        interest_series_stream(landed_stream(spark, landed, "interest_records", 1), str(tmp_path / "interest"))
    got = news_links(spark, links)
    want = dedup_links(decode_news(payloads)).select("link", "first_seen", "title", "media")
    _same(got, want)
    _same(interest_series(spark, str(tmp_path / "interest")), latest_interest_fetch(records))


def test_a_merge_stopped_while_replacing_buckets_goes_on(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k string, n long"
    add = lambda old, new: old.unionByName(new).groupBy("k").agg({"n": "sum"}).toDF("k", "n")  # repeating it would show
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    merge_batch(batch(("a", 1), ("b", 1)), path, 0, schema, "k", add)
    touched = merge_batch(batch(("a", 5)), path, 1, schema, "k", add)
    assert ("a", 6) in [tuple(r) for r in touched.collect()]
    merge_batch(batch(("a", 5)), path, 1, schema, "k", add)  # the same batch again
    assert sorted(map(tuple, stored_rows(spark, path, schema).collect())) == [("a", 6), ("b", 1)]
    merge_batch(batch(), path, 2, schema, "k", add)
    assert stored_rows(spark, path, schema).count() == 2


def test_pageview_stream_restart_matches_batch(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from trendlake.sources.payloads import pageview_items_with_dates, pageview_rejects
    from trendlake.streaming.feeds import pageviews_silver_stream

    payloads = spark.read.parquet(os.path.join(odd_dir, "pageview_payloads.parquet"))
    landed = str(tmp_path / "landed")
    parts = _land_in_parts(payloads, os.path.join(landed, "pageview_payloads.parquet"), 3)
    root = str(tmp_path / "pageviews")
    parts[0]()
    pageviews_silver_stream(landed_stream(spark, landed, "pageview_payloads", 1), root)
    parts[1]()
    parts[2]()
    pageviews_silver_stream(landed_stream(spark, landed, "pageview_payloads", 1), root)
    silver = spark.read.parquet(os.path.join(root, "silver")).drop("batch_id")
    items = pageview_items_with_dates(payloads)
    assert silver.count() == items.filter(F.col("day").isNotNull()).count()
    assert silver.select("payload_id", "item_index").distinct().count() == silver.count()
    rejects = spark.read.parquet(os.path.join(root, "payload_quarantine")).drop("batch_id")
    _same(rejects, pageview_rejects(payloads))


BAR_SCHEMA = "ticker string, date timestamp, open double, high double, low double, close double, volume bigint, extraction_at string"


def _made_up_bars(spark, closes, day):
    """Bars invented for the test: one a month for each close, fetched on ``day``."""
    rows = [("T", dt.datetime(2024, m + 1, 5), c, c, c, c, 1, f"{day}T07:00:00+07:00") for m, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1)


def test_alert_stream_restarts_after_a_stop_before_the_changes_are_written(spark, tmp_path, monkeypatch):
    landed, root = str(tmp_path / "landed"), f"file://{tmp_path}/prices"
    path = f"{landed}/price_bars.parquet"
    _made_up_bars(spark, [100.0, 150.0, 150.0], "2024-06-01").write.parquet(path)
    price_stream_job(spark, landed_stream(spark, f"file://{landed}", "price_bars"), root)
    assert [str(r.pct_change) for r in current_alerts(spark, root).collect()] == ["50.00"]

    _made_up_bars(spark, [100.0, 150.0, 300.0], "2024-07-01").write.mode("append").parquet(path)
    with monkeypatch.context() as stopped:
        stopped.setattr(price_streams, "alert_changes", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            price_stream_job(spark, landed_stream(spark, f"file://{landed}", "price_bars"), root)
    price_stream_job(spark, landed_stream(spark, f"file://{landed}", "price_bars"), root)
    assert sorted(str(r.pct_change) for r in current_alerts(spark, root).collect()) == ["100.00", "50.00"]
    changes = spark.read.parquet(f"{root}/alert_changes").orderBy("batch_id", "month").collect()
    assert [(r.change, str(r.pct_change)) for r in changes] == [("raised", "50.00"), ("raised", "100.00")]


def test_alert_stream_without_any_alert(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "prices")
    for day in ("2024-06-01", "2024-07-01"):
        _made_up_bars(spark, [100.0, 101.0], day).write.mode("append").parquet(f"{landed}/price_bars.parquet")
        price_stream_job(spark, landed_stream(spark, landed, "price_bars"), root)
    assert current_alerts(spark, root).count() == 0
