"""The refresh of what is new: every landed snapshot date is processed once.

For each feed a ledger lists the snapshot dates already merged and what each one changed. A run
merges only the rows of other dates, into only the partitions they touch, then brings the monthly
tables of those months and the gold facts up to date.

A run plans first: it works out what the new dates change and stores that beside the ledger. Then it merges, and
last it moves the plan to the ledger. A run that finds a plan not yet in the ledger was preceded by
one that stopped; it carries the plan out, since merging the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.stamps import bar_date, snapshot_date, stamp_instant
from trendlake.operators.changes import changes_by_date, row_changes, series_changes
from trendlake.operators.merge import PAGEVIEW_KEY, dated_views, full_history_fetches, price_rank
from trendlake.operators.monthly import monthly_price_stats, monthly_views
from trendlake.operators.upsert import (
    KEY,
    VIEW_SERIES_KEY,
    month_part,
    series_part,
    stored_part,
    stored_prices,
    touched_parts,
    upsert_interest,
    upsert_prices,
    upsert_views,
)
from trendlake.plans.histories import view_series
from trendlake.plans.panel import (
    PANEL_ARTICLE,
    PANEL_TICKER,
    correlation_stats,
    event_impact,
    panel_correlation_measures,
    panel_from_months,
    panel_interest,
    panel_metrics,
    panel_prices,
    panel_views,
)
from trendlake.session import fresh_dir, path_exists, read_landed, read_payloads, use_utc
from trendlake.sources.payloads import pageview_items_with_dates
from trendlake.sources.sinks import finish_replacement, materialize_table, replace_partitions, stored_table

LOG = "snapshot_date date, added bigint, changed bigint, removed bigint, months bigint"


@dataclass(frozen=True)
class Feed:
    """How one feed is merged and judged."""

    name: str
    landed: DataFrame
    #: Landed rows made ready for the steps below, each of which reads them.
    prepare: Callable[[DataFrame], DataFrame]
    #: Ready rows as rows of the stored table, and the expression that table is partitioned by.
    typed: Callable[[DataFrame], DataFrame]
    part: Column
    #: What new rows change in the stored ones.
    changes: Callable[[DataFrame, DataFrame], DataFrame]
    upsert: Callable[[DataFrame, str], DataFrame]
    #: Monthly table derived from the merged one, by months; None if series are replaced whole.
    monthly: Callable[[DataFrame], DataFrame] | None


def _interest_rows(records: DataFrame) -> DataFrame:
    return full_history_fetches(records).select(
        "keyword", "geo", bar_date("date").alias("date"), "interest", F.col("isPartial").alias("is_partial"),
        stamp_instant("extraction_at").alias("extraction_at"), F.col("extraction_at").alias("stamp"),
    )


def _feeds(spark: SparkSession, landed_dir: str) -> list[Feed]:
    def price_changes(base: DataFrame, bars: DataFrame) -> DataFrame:
        new = stored_prices(bars).withColumn("snapshot_date", snapshot_date(F.col("stamps")[0]))
        # Ranks hold the prices, so rows need not carry them twice.
        return row_changes(base, new, KEY, F.col("extraction_at"), price_rank())

    def decoded(payloads: DataFrame) -> DataFrame:
        return stored_table(pageview_items_with_dates(payloads), "pageview-items")  # bodies are parsed once

    def view_changes(base: DataFrame, items: DataFrame) -> DataFrame:
        new = dated_views(items, snapshot_date("extraction_at").alias("snapshot_date"))
        return row_changes(base, new, PAGEVIEW_KEY, F.struct("extraction_at", "payload_id", "item_index"), ["views"])

    def as_landed(rows: DataFrame) -> DataFrame:
        return rows

    return [
        Feed("prices", read_landed(spark, landed_dir, "price_bars"), as_landed, stored_prices, month_part(), price_changes, upsert_prices, monthly_price_stats),
        Feed("search_interest", read_landed(spark, landed_dir, "interest_records"), as_landed, _interest_rows, series_part(), series_changes, upsert_interest, None),
        Feed("pageviews", read_payloads(spark, landed_dir, "pageview_payloads"), decoded, dated_views, month_part(), view_changes, upsert_views,
             lambda views: monthly_views(views, VIEW_SERIES_KEY)),
    ]


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def _refresh_months(merged: DataFrame, parts: list, monthly: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Work out the monthly rows of some months anew and replace theirs alone."""
    rows = monthly(merged.where(month_part().isin(*parts))).withColumn("part", F.col("month"))
    finish_replacement(merged.sparkSession, path, "part", rows.schema)
    replace_partitions(rows, path, "part")


def refresh_feed(feed: Feed, root: str) -> None:
    """Merge the feed's snapshot dates that the ledger doesn't list yet."""
    spark = feed.landed.sparkSession
    table, ledger, plan = (f"{root}/{kind}/{feed.name}" for kind in ("silver", "ledger", "planned"))
    landed = feed.landed.withColumn("snapshot_date", snapshot_date("extraction_at"))
    while True:
        # Ledgers and plans have a row for each calendar date, few enough for every task.
        done = F.broadcast(_log(spark, ledger).select("snapshot_date"))
        planned = _log(spark, plan).join(done, "snapshot_date", "left_anti")
        resumed = not planned.isEmpty()
        days = planned.select("snapshot_date") if resumed else landed.select("snapshot_date").distinct().join(done, "snapshot_date", "left_anti")
        dates = days.collect()  # looked up once, not by every step below
        if not dates:
            return
        days = spark.createDataFrame(dates, "snapshot_date date")
        new = feed.prepare(landed.join(F.broadcast(days), "snapshot_date", "left_semi").drop("snapshot_date"))
        typed = feed.typed(new)
        parts = touched_parts(typed, feed.part)
        if not resumed:
            schema = typed.withColumn("part", feed.part).schema
            base = typed.limit(0)
            if path_exists(spark, table):
                finish_replacement(spark, table, "part", schema)
                base = stored_part(spark, table, schema, parts)
            changes_by_date(feed.changes(base, new), days).coalesce(1).write.mode("overwrite").parquet(plan)
            planned = _log(spark, plan)
        merged = feed.upsert(new, table)
        if feed.monthly:
            _refresh_months(merged, parts, feed.monthly, f"{root}/monthly/{feed.name}")
        planned.coalesce(1).write.mode("append").parquet(ledger)
        if not resumed:
            return


def refresh_facts(spark: SparkSession, root: str) -> None:
    """Replace the three gold facts of the flagship series, read from the monthly tables and the merged interest."""
    prices = spark.read.parquet(f"{root}/monthly/prices").where(F.col("ticker") == PANEL_TICKER)
    views = view_series(spark.read.parquet(f"{root}/monthly/pageviews")).where(F.col("article") == PANEL_ARTICLE)
    interest = spark.read.parquet(f"{root}/silver/search_interest")
    months = panel_prices(prices), panel_interest(interest), panel_views(views)
    panel = materialize_table(panel_from_months(spark, *months), "gold.fact_monthly_panel", f"{root}/gold")
    materialize_table(event_impact(panel, panel_metrics()), "gold.fact_event_impact", f"{root}/gold")
    materialize_table(correlation_stats(panel, "oil_avg_usd", panel_correlation_measures()), "gold.fact_correlation_stats", f"{root}/gold")


def refresh_new_snapshots(spark: SparkSession, landed_dir: str, root: str) -> DataFrame:
    """Process the snapshot dates that landed since the last run; return the ledger of all dates.

    One row a feed and date: how many merged rows the date added, changed and removed, and in how many
    months. Dates that land together are logged as if each had been merged in turn. A date that lands
    after later ones is logged by what it still changed. Without new dates nothing is written.
    """
    use_utc(spark)
    feeds = _feeds(spark, landed_dir)
    for feed in feeds:
        refresh_feed(feed, root)
    logs = [_log(spark, f"{root}/ledger/{f.name}").withColumn("feed", F.lit(f.name)) for f in feeds]
    # The facts are as new as the ledger if as many dates went into them.
    dates, marker = sum(log.count() for log in logs), f"{root}/ledger/facts"
    if not path_exists(spark, marker) or spark.read.schema("dates long").parquet(marker).agg(F.max("dates")).first()[0] != dates:
        refresh_facts(spark, root)
        spark.createDataFrame([(dates,)], "dates long").write.mode("append").parquet(marker)
    return logs[0].unionByName(logs[1]).unionByName(logs[2]).select("feed", "snapshot_date", "added", "changed", "removed", "months")


def build_refresh_new_snapshots(spark: SparkSession, landed_dir: str, root: str | None = None) -> DataFrame:
    """Refreshes the warehouse at ``root``, by default a new one, and reports what each snapshot date changed."""
    return refresh_new_snapshots(spark, landed_dir, root or fresh_dir(spark, "refresh"))
