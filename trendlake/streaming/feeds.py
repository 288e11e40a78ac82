"""Streaming jobs over the payload and interest feeds: pageview silver, news link dedup, latest interest fetch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.stamps import bar_date, stamp_instant
from trendlake.session import fresh_dir
from trendlake.sources.payloads import decode_news, pageview_items_with_dates, pageview_rejects
from trendlake.streaming.changelog import (
    for_each_batch,
    landed_stream,
    log_batch,
    merge_batch,
    read_log,
    run_until_caught_up,
    stored_rows,
)


SILVER_SCHEMA = (
    "payload_id bigint, item_index int, date date, extraction_at timestamp, project string, article string,"
    " access string, agent string, granularity string, views bigint"
)


def pageviews_silver_stream(payloads: DataFrame, root: str) -> StreamingQuery:
    """Decode arriving payloads into typed rows, with payload and item quarantines, exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        items = pageview_items_with_dates(batch)
        good = items.filter(F.col("day").isNotNull()).select(
            "payload_id", "item_index", F.col("day").alias("date"),
            stamp_instant("extraction_at").alias("extraction_at"),
            "project", "article", "access", "agent", "granularity", "views",
        )
        log_batch(good, os.path.join(root, "silver"), batch_id)
        log_batch(items.filter(F.col("day").isNull()).select("payload_id", "item_index", "date"),
                  os.path.join(root, "item_quarantine"), batch_id)
        log_batch(pageview_rejects(batch), os.path.join(root, "payload_quarantine"), batch_id)

    writer = payloads.writeStream.foreachBatch(for_each_batch(on_batch))
    return run_until_caught_up(writer, os.path.join(root, "checkpoint"))


LINK_SCHEMA = "link string, first_seen timestamp, payload_id bigint, position int, title string, media string"


def first_sightings(records: DataFrame) -> DataFrame:
    """Each link's record with the earliest instant, then smallest payload and position."""
    first = F.min(F.struct("first_seen", "payload_id", "position", "title", "media")).alias("f")
    return records.groupBy("link").agg(first).select("link", "f.*")


def news_links_stream(payloads: DataFrame, root: str) -> StreamingQuery:
    """Keep the table ``links`` under ``root`` with every link's first sighting; an earlier one that arrives late corrects it."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        records = decode_news(batch).filter(F.col("link").isNotNull()).withColumn("first_seen", stamp_instant("extraction_at"))
        merge_batch(first_sightings(records), os.path.join(root, "links"), batch_id, LINK_SCHEMA, "link",
                    lambda stored, new: first_sightings(stored.unionByName(new)))

    return run_until_caught_up(payloads.writeStream.foreachBatch(for_each_batch(on_batch)), os.path.join(root, "checkpoint"))


def news_links(spark: SparkSession, root: str) -> DataFrame:
    """The links that :func:`news_links_stream` keeps."""
    return stored_rows(spark, os.path.join(root, "links"), LINK_SCHEMA).select("link", "first_seen", "title", "media")


def interest_fetch_rows(records: DataFrame, prefix: str = "2015-01-01 ") -> DataFrame:
    """The values of full-history fetches, one row per (keyword, geo, stamp, date)."""
    full = records.filter(F.col("timeframe").startswith(prefix))
    return full.groupBy("keyword", "geo", "extraction_at", bar_date("date").alias("date")).agg(
        F.max("interest").alias("interest"), F.bool_or("isPartial").alias("is_partial")
    )


FETCH_SCHEMA = "keyword string, geo string, extraction_at string, date date, interest bigint, is_partial boolean"


def newest_fetches(rows: DataFrame) -> DataFrame:
    """From per-fetch rows, keep each (keyword, geo)'s latest fetch by instant (ties: larger stamp)."""
    fetches = rows.select("keyword", "geo", "extraction_at").distinct()
    latest = fetches.groupBy("keyword", "geo").agg(
        F.max(F.struct(stamp_instant("extraction_at").alias("at"), F.col("extraction_at"))).getField("extraction_at").alias("extraction_at")
    )
    return rows.join(latest, ["keyword", "geo", "extraction_at"])


def _with_newer_fetches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """A fetch may arrive in pieces, so its rows in both are merged; superseded fetches go."""
    return newest_fetches(stored.unionByName(new)).groupBy("keyword", "geo", "extraction_at", "date").agg(
        F.max("interest").alias("interest"), F.bool_or("is_partial").alias("is_partial")
    )


def interest_series_stream(records: DataFrame, root: str) -> StreamingQuery:
    """Keep the table ``series`` under ``root`` equal to each series' newest full-history fetch."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(interest_fetch_rows(batch), os.path.join(root, "series"), batch_id, FETCH_SCHEMA, "keyword", _with_newer_fetches)

    return run_until_caught_up(records.writeStream.foreachBatch(for_each_batch(on_batch)), os.path.join(root, "checkpoint"))


def interest_series(spark: SparkSession, root: str) -> DataFrame:
    """The current series that :func:`interest_series_stream` keeps."""
    return stored_rows(spark, os.path.join(root, "series"), FETCH_SCHEMA).select(
        "keyword", "geo", "date", "interest", "is_partial", stamp_instant("extraction_at").alias("extraction_at")
    )


def build_stream_pageviews_silver(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed payloads into typed pageview rows with quarantines; returns the rows."""
    root = fresh_dir(spark, "stream-pageviews")
    pageviews_silver_stream(landed_stream(spark, landed_dir, "pageview_payloads"), root)
    return read_log(spark, os.path.join(root, "silver"), SILVER_SCHEMA).drop("batch_id", "bucket")


def build_stream_news_dedup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed news payloads into first sightings per link; returns the current links."""
    root = fresh_dir(spark, "stream-news")
    news_links_stream(landed_stream(spark, landed_dir, "news_payloads"), root)
    return news_links(spark, root)


def build_stream_interest_latest_fetch(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Streams the landed interest records; returns each series' latest full fetch."""
    root = fresh_dir(spark, "stream-interest")
    interest_series_stream(landed_stream(spark, landed_dir, "interest_records"), root)
    return interest_series(spark, root)
