"""The merged silver histories every analytic starts from, read from the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.merge import (
    latest_interest_fetch,
    merge_pageviews,
    merge_price_history,
    price_history_versions,
)
from trendlake.operators.upsert import upsert_interest, upsert_prices, upsert_views
from trendlake.session import fresh_dir, read_landed, read_payloads
from trendlake.sources.payloads import decode_news, decode_pageviews, pageview_items_with_dates
from trendlake.sources.sinks import bucketed_table, stored_table

#: The pageview series the panels read: English project, all access methods and agents, monthly.
VIEW_SERIES = {"project": "en.encyclo", "access": "all-access", "agent": "all-agents", "granularity": "monthly"}


def price_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merged price history (one current row per ticker and bar date) from the landed bars."""
    bars = read_landed(spark, landed_dir, "price_bars")
    return merge_price_history(bars)


def interest_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each keyword and geo's series from its latest full-history fetch."""
    return latest_interest_fetch(read_landed(spark, landed_dir, "interest_records"))


def pageview_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One current row per pageview series and date from the landed payloads."""
    payloads = read_payloads(spark, landed_dir, "pageview_payloads")
    return merge_pageviews(pageview_items_with_dates(payloads))


def pageview_items(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every decoded pageview item, before any date parsing or merging."""
    return decode_pageviews(read_payloads(spark, landed_dir, "pageview_payloads"))


def news_records(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Titled news records decoded from the landed payloads."""
    return decode_news(read_payloads(spark, landed_dir, "news_payloads"))


def view_series(history: DataFrame, series: dict[str, str] = VIEW_SERIES) -> DataFrame:
    """Rows of the panels' pageview series (one project, access, agent and granularity)."""
    cond = F.lit(True)
    for k, v in series.items():
        cond = cond & (F.col(k) == F.lit(v))
    return history.filter(cond)


#: The merged histories as tables: what each holds, the columns that name its series, and the order within one.
STORED_HISTORIES = {
    "price_history": (price_history, ("ticker",), ("date",)),
    "interest_history": (interest_history, ("keyword", "geo"), ("date",)),
    "pageview_history": (pageview_history, ("article",), (*VIEW_SERIES, "date")),
}


def store_histories(spark: SparkSession, landed_dir: str, database: str = "histories") -> DataFrame:
    """Merge each feed once into a table bucketed by its series, for the reports that read them all.

    Returns the series and rows of each table. The reports by topic take ``database`` as ``histories=``.
    """
    report = []
    for name, (merge, series, order) in STORED_HISTORIES.items():
        stored = bucketed_table(merge(spark, landed_dir), f"{database}.{name}", series, order)
        report.append(stored.groupBy(*series).count().agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("series"), F.coalesce(F.sum("count"), F.lit(0)).alias("row_count")
        ))
    return reduce(DataFrame.unionByName, report)


def merged_histories(spark: SparkSession, landed_dir: str, database: str | None = None) -> list[DataFrame]:
    """Prices, interest and pageviews: the stored tables of a ``database``, or merged from the landed rows."""
    if database:
        return [spark.table(f"{database}.{name}") for name in STORED_HISTORIES]
    return [merge(spark, landed_dir) for merge, *_ in STORED_HISTORIES.values()]


def build_upsert_price_history(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Upserts the landed bars into the price history: one current row per ticker and bar date."""
    return upsert_prices(read_landed(spark, landed_dir, "price_bars"), table or fresh_dir(spark, "price-history"))


def build_price_history_versions(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Stores every state each price bar has had, so the merged history can be read as of any instant."""
    return stored_table(price_history_versions(read_landed(spark, landed_dir, "price_bars")), "price-versions", table)


def build_upsert_search_interest(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Upserts the landed series: each keyword and geo has that of its latest full-history fetch."""
    return upsert_interest(read_landed(spark, landed_dir, "interest_records"), table or fresh_dir(spark, "interest-history"))


def build_upsert_pageviews(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Upserts the landed items: one current row per pageview series and date, latest payload winning."""
    items = pageview_items_with_dates(read_payloads(spark, landed_dir, "pageview_payloads"))
    return upsert_views(items, table or fresh_dir(spark, "pageview-history"))


def build_interest_rescale_chain(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each keyword and geo's fetches, monthly and daily, stitched into one series on the newest history's scale."""
    from trendlake.operators.rescale import stitch_fetches

    return stitch_fetches(read_landed(spark, landed_dir, "interest_records"))
