"""The rerunnable medallion refresh and the relational silver load.

Each step replaces its table whole (bronze: only the snapshot dates it writes), and
gold is built from the stored panel, so a run stopped part-way and started again ends
in the same state as one clean run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.stamps import bar_date
from trendlake.operators.merge import latest_interest_fetch, merge_pageviews, merge_price_history
from trendlake.operators.monthly import date_dimension
from trendlake.plans.landing import (
    bronze_pageviews,
    bronze_price_bars,
    bronze_search_interest,
    latest_interest_day,
    latest_pageview_day,
    latest_snapshot_with,
    silver_pageviews,
    silver_prices,
    silver_search_interest,
)
from trendlake.plans.panel import (
    PANEL_KEYWORDS,
    correlation_stats,
    event_impact,
    monthly_panel,
    panel_correlation_measures,
    panel_metrics,
)
from trendlake.session import fresh_dir, read_landed, read_payloads
from trendlake.sources.payloads import with_item_dates
from trendlake.sources.sinks import replace_jdbc_table, replace_table, stored_table, write_snapshots


def medallion_refresh(spark: SparkSession, landed_dir: str, root: str) -> DataFrame:
    """Land bronze, merge silver, rebuild the calendar and the three gold facts under ``root``.

    Returns one row per table with the number of rows it holds after the run.
    """
    counts: list[tuple[str, int]] = []
    bars = read_landed(spark, landed_dir, "price_bars")
    records = read_landed(spark, landed_dir, "interest_records")
    payloads = read_payloads(spark, landed_dir, "pageview_payloads")

    bronze = {
        "bronze.price_bars": (bronze_price_bars(bars), "price_bars"),
        "bronze.search_interest": (bronze_search_interest(records), "search_interest"),
        "bronze.pageviews": (bronze_pageviews(payloads), "pageviews"),
    }
    for name, (df, folder) in bronze.items():
        path = os.path.join(root, "bronze", folder)
        write_snapshots(df, path)
        counts.append((name, spark.read.parquet(path).count()))

    bronze_bars = spark.read.parquet(os.path.join(root, "bronze", "price_bars"))
    bronze_items = with_item_dates(spark.read.parquet(os.path.join(root, "bronze", "pageviews")))
    silver_dir = os.path.join(root, "silver")
    prices, n = replace_table(merge_price_history(bronze_bars.drop("snapshot_date")), os.path.join(silver_dir, "prices"),
                              ("ticker", "date"))
    counts.append(("silver.prices", n))
    interest, n = replace_table(latest_interest_fetch(records), os.path.join(silver_dir, "search_interest"),
                                 ("keyword", "geo", "date"))
    counts.append(("silver.search_interest", n))
    views, n = replace_table(merge_pageviews(bronze_items), os.path.join(silver_dir, "pageviews"))
    counts.append(("silver.pageviews", n))
    _, n = replace_table(date_dimension(spark), os.path.join(silver_dir, "dim_date"))
    counts.append(("silver.dim_date", n))

    gold_dir = os.path.join(root, "gold")
    panel, n = replace_table(monthly_panel(spark, prices, interest, views).orderBy("month"),
                             os.path.join(gold_dir, "fact_monthly_panel"))
    counts.append(("gold.fact_monthly_panel", n))
    _, n = replace_table(event_impact(panel, panel_metrics()), os.path.join(gold_dir, "fact_event_impact"))
    counts.append(("gold.fact_event_impact", n))
    _, n = replace_table(
        correlation_stats(panel, "oil_avg_usd", panel_correlation_measures()),
        os.path.join(gold_dir, "fact_correlation_stats"),
    )
    counts.append(("gold.fact_correlation_stats", n))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_medallion_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Runs the full refresh into a fresh warehouse folder and reports each table's rows."""
    return medallion_refresh(spark, landed_dir, fresh_dir(spark, "warehouse"))


def load_silver_to_warehouse(spark: SparkSession, landed_dir: str, root: str, price_day: str | None = None,
                             interest_day: str | None = None, pageview_day: str | None = None,
                             jdbc_url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the three relational silver tables with one snapshot date of each feed.

    Feeds may land on different days, so each has its own date; by default the latest on which
    it has rows. A feed that lacks its date fails the job, naming both, before any table is
    replaced. With ``jdbc_url`` the tables are written over JDBC; otherwise they are catalog
    tables stored under ``root``. Returns the rows written to each table.
    """
    bars = read_landed(spark, landed_dir, "price_bars")
    records = read_landed(spark, landed_dir, "interest_records")
    payloads = read_payloads(spark, landed_dir, "pageview_payloads")
    frames = {
        "silver.oil_prices": silver_prices(bars, price_day or latest_snapshot_with(bars)),
        "silver.ev_google_trends": silver_search_interest(records, interest_day or latest_interest_day(records)),
        "silver.ev_wiki_trends": silver_pageviews(payloads, pageview_day or latest_pageview_day(payloads))[0],
    }
    counts = []
    if jdbc_url is None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS silver LOCATION '{os.path.join(root, 'silver.db')}'")
    for name, df in frames.items():
        obs = Observation(name)
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if jdbc_url is None:
            counted.write.mode("overwrite").option("path", os.path.join(root, name)).saveAsTable(name)
        else:
            replace_jdbc_table(counted, jdbc_url, name, properties)
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_load_silver_to_warehouse(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Loads each feed's latest snapshot date into the relational silver tables."""
    return load_silver_to_warehouse(spark, landed_dir, fresh_dir(spark, "relational"))


def calendar_with_bars(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """The calendar with ``has_bars``: whether any landed bar, of whatever ticker or close, has that date."""
    days = bars.select(bar_date("date").alias("date")).distinct().withColumn("has_bars", F.lit(True))
    return calendar.join(days, "date", "left").na.fill(False, ["has_bars"])


def build_date_dimension(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the stored calendar, one row a day, and returns it."""
    days = calendar_with_bars(date_dimension(spark), read_landed(spark, landed_dir, "price_bars"))
    return stored_table(days, "calendar", table)
