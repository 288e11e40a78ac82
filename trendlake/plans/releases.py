"""What the topics' panel said when each month first appeared in it, beside what it says today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.numeric import MEASURE, exact_mean
from trendlake.functions.stamps import month_start
from trendlake.operators.as_of import months_present, totals_at
from trendlake.operators.merge import interest_fetch_versions, pageview_versions, price_history_versions
from trendlake.operators.monthly import calendar_months
from trendlake.plans.histories import view_series
from trendlake.plans.topics import monthly_panel_by_topic, topic_keywords, topic_rows
from trendlake.session import read_landed, read_payloads
from trendlake.sources.payloads import pageview_items_with_dates
from trendlake.sources.sinks import stored_table

TOPIC_MONTH = ["topic_id", "month"]


def first_releases(spark: SparkSession, topics: DataFrame, prices: DataFrame, interest: DataFrame, views: DataFrame) -> DataFrame:
    """When each topic's month first had prices, interest and pageviews together: ``at``.

    The three histories hold versions. Prices and pageviews only ever gain months, but a newer fetch of a keyword's
    interest may lack a month that the one before had.
    """
    def first(versions: DataFrame, key: str, name: str) -> DataFrame:
        return versions.groupBy(key, month_start("date").alias("month")).agg(F.min("valid_from").alias(name))

    ready = (
        topic_rows(topics).select("topic_id", "ticker", "article")
        .join(first(prices, "ticker", "priced"), "ticker")
        .join(first(views, "article", "viewed"), ["article", "month"])
        .join(calendar_months(spark).select("month"), "month")
        .select(*TOPIC_MONTH, "ticker", "article", F.greatest("priced", "viewed").alias("ready"))
    )
    searched = topic_keywords(topics).join(months_present(interest, ["keyword", "geo"]), ["keyword", "geo"])
    together = ready.join(searched, TOPIC_MONTH).filter(F.col("valid_to").isNull() | (F.col("ready") < F.col("valid_to")))
    return together.groupBy(*TOPIC_MONTH, "ticker", "article").agg(F.min(F.greatest("ready", "valid_from")).alias("at"))


def panel_first_release(spark: SparkSession, topics: DataFrame, prices: DataFrame, interest: DataFrame, views: DataFrame) -> DataFrame:
    """Every topic's months with their first figures and today's, which are NULL if the month is gone.

    ``prices``, ``interest`` and ``views`` hold all versions of their rows.
    """
    released = stored_table(first_releases(spark, topics, prices, interest, views), "first-releases")
    closes = totals_at(prices, released, ["ticker"], "close")
    counts = totals_at(views, released, ["article"], "views")
    searches = released.join(topic_keywords(topics), "topic_id").select(*TOPIC_MONTH, "keyword", "geo", "at")
    means = searches.join(totals_at(interest, searches, ["keyword", "geo"], "interest"), ["keyword", "geo", "month", "at"]).groupBy(
        *TOPIC_MONTH
    ).agg(exact_mean(F.sum("total"), F.sum("values")).alias("first_interest_all"))
    price = F.when(F.col("values") > 0, F.round(F.col("total") / F.col("values"), 2).cast(MEASURE))
    first = (
        released
        .join(closes.select("ticker", "month", "at", price.alias("first_oil_avg_usd")), ["ticker", "month", "at"])
        .join(counts.select("article", "month", "at", F.when(F.col("values") > 0, F.col("total").cast("long")).alias("first_wiki_views_total")),
              ["article", "month", "at"])
        .join(means, TOPIC_MONTH)
    )
    current = [versions.filter(F.col("valid_to").isNull()) for versions in (prices, interest, views)]
    today = monthly_panel_by_topic(spark, topics, *current)
    return first.join(today, TOPIC_MONTH, "left").select(
        *TOPIC_MONTH, F.col("at").alias("released_at"), "first_oil_avg_usd", "first_interest_all", "first_wiki_views_total",
        "oil_avg_usd", "interest_all", "wiki_views_total",
    )


def build_panel_first_release(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The figures each topic's month was first published with, beside today's."""
    topics = read_landed(spark, landed_dir, "topics")
    items = pageview_items_with_dates(read_payloads(spark, landed_dir, "pageview_payloads"))
    # Each history is read several times, so its versions are stored once, and only those of series that topics name.
    versions = {
        "price": price_history_versions(read_landed(spark, landed_dir, "price_bars").join(topics.select("ticker"), "ticker", "semi"))
        .select("ticker", "date", "close", "valid_from", "valid_to"),
        "interest": interest_fetch_versions(read_landed(spark, landed_dir, "interest_records"))
        .join(topic_keywords(topics), ["keyword", "geo"], "semi"),
        "view": view_series(pageview_versions(items)).join(topics.select("article"), "article", "semi"),
    }
    return panel_first_release(spark, topics, *[stored_table(df, f"{name}-versions") for name, df in versions.items()])
