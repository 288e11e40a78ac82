"""Streaming price jobs: bronze landing, the merged price table, monthly stats and spike alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.stamps import snapshot_date
from trendlake.operators.monthly import monthly_price_stats
from trendlake.operators.upsert import merge_stored_prices, stored_prices
from trendlake.plans.landing import PRICE_BAR_COLUMNS
from trendlake.plans.prices import price_monthly_changes, price_spike_events
from trendlake.session import fresh_dir, path_exists
from trendlake.streaming.changelog import (
    for_each_batch,
    key_bucket,
    landed_stream,
    log_batch,
    merge_batch,
    read_log,
    run_until_caught_up,
    stored_rows,
)

MERGED_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, volume bigint,"
    " extraction_at timestamp, first_seen timestamp, fetches int, stamps array<string>"
)


def bronze_bars_stream(bars: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append arriving bars to a dataset partitioned by ``snapshot_date`` with the exactly-once file sink."""
    rows = bars.select(*PRICE_BAR_COLUMNS, snapshot_date("extraction_at").alias("snapshot_date"))
    writer = rows.writeStream.format("parquet").partitionBy("snapshot_date").option("path", out)
    return run_until_caught_up(writer, checkpoint)


def _with_changed_tickers(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.join(changed.select("ticker").distinct(), "ticker", "left_anti").unionByName(changed)


def _merged_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    return merge_stored_prices(stored.unionByName(new))


def price_stream_job(spark: SparkSession, bars: DataFrame, root: str, monthly: bool = True, alerts: bool = True) -> StreamingQuery:
    """Merge arriving bars into the price table; keep monthly stats and publish spike alerts of touched tickers.

    Outputs under ``root``: ``merged`` (the current bars), ``monthly`` (the current monthly stats, from
    which :func:`current_alerts` follow) and ``alert_changes`` (raised, changed and withdrawn alerts).
    The stream keeps no state of its own: what a batch needs is in the buckets of these tables.
    """
    monthly_path, changes_path = os.path.join(root, "monthly"), os.path.join(root, "alert_changes")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merged = merge_batch(stored_prices(batch), os.path.join(root, "merged"), batch_id, MERGED_SCHEMA, "ticker", _merged_bars)
        if not monthly:
            return
        tickers = batch.select("ticker").distinct()
        stats = monthly_price_stats(merged.join(tickers, "ticker", "left_semi"))
        # Changes are published before the stats they are compared with go. If they are there, a stopped batch runs again.
        if alerts and not path_exists(spark, f"{changes_path}/batch_id={batch_id}"):
            buckets = [r[0] for r in tickers.select(key_bucket(F.col("ticker"))).distinct().collect()]  # at most 64
            before = read_log(spark, monthly_path, MONTHLY_SCHEMA).filter(F.col("bucket").isin(*buckets)).drop("bucket", "batch_id")
            log_batch(alert_changes(alerts_of(before.join(tickers, "ticker", "left_semi")), alerts_of(stats)), changes_path, batch_id)
        merge_batch(stats, monthly_path, batch_id, MONTHLY_SCHEMA, "ticker", _with_changed_tickers)

    return run_until_caught_up(bars.writeStream.foreachBatch(for_each_batch(on_batch)), os.path.join(root, "checkpoint"))


MONTHLY_SCHEMA = (
    "ticker string, month date, bars bigint, avg_close decimal(18,2), min_close decimal(18,2), max_close decimal(18,2)"
)


def alerts_of(stats: DataFrame) -> DataFrame:
    """The spike alerts that follow from the monthly stats of whole tickers."""
    return price_spike_events(price_monthly_changes(stats))


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that hold after the last batch."""
    return alerts_of(stored_rows(spark, os.path.join(root, "monthly"), MONTHLY_SCHEMA))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Raised, changed and withdrawn alerts between two alert sets of the same tickers."""
    b = before.select("ticker", "month", F.col("pct_change").alias("old_pct"))
    a = after.select("ticker", "month", "pct_change", "event_type", "event_label")
    both = a.join(b, ["ticker", "month"], "full")
    change = (
        F.when(F.col("old_pct").isNull(), F.lit("raised"))
        .when(F.col("pct_change").isNull(), F.lit("withdrawn"))
        .when(F.col("pct_change") != F.col("old_pct"), F.lit("changed"))
    )
    return both.select("ticker", "month", change.alias("change"), "pct_change", "event_type", "event_label").filter(
        F.col("change").isNotNull()
    )


def build_stream_price_bars_bronze(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed bars into a fresh bronze dataset and returns the stored rows."""
    root = fresh_dir(spark, "stream-bronze")
    out = os.path.join(root, "price_bars")
    bronze_bars_stream(landed_stream(spark, landed_dir, "price_bars"), out, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def build_stream_price_upsert(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed bars into the merged price table; returns its current rows."""
    root = fresh_dir(spark, "stream-prices")
    price_stream_job(spark, landed_stream(spark, landed_dir, "price_bars"), root, monthly=False)
    return stored_rows(spark, os.path.join(root, "merged"), MERGED_SCHEMA).drop("stamps")


def build_stream_monthly_price_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed bars and keeps monthly stats current; returns them."""
    root = fresh_dir(spark, "stream-prices")
    price_stream_job(spark, landed_stream(spark, landed_dir, "price_bars"), root, alerts=False)
    return stored_rows(spark, os.path.join(root, "monthly"), MONTHLY_SCHEMA)


def build_stream_price_spike_alerts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed bars and keeps spike alerts current; returns the current alerts."""
    root = fresh_dir(spark, "stream-prices")
    price_stream_job(spark, landed_stream(spark, landed_dir, "price_bars"), root)
    return current_alerts(spark, root)
