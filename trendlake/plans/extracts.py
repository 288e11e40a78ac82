"""Weekly research extracts: search interest, long-run prices and numbered news, as CSV folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.shaping import select_series
from trendlake.plans.histories import interest_history
from trendlake.plans.landing import long_run_history
from trendlake.plans.news import EXTRACT_QUERY, news_extract
from trendlake.session import fresh_dir, read_payloads
from trendlake.sources.sinks import export_csv

#: Defaults of the weekly extracts: the keyword and window of the interest extract and
#: the long-run series exported with its last twenty calendar years.
EXTRACT_KEYWORD = "electric car"
EXTRACT_START = "2015-01-01"
LONG_RUN_SERIES = "crude_spot_monthly"
LONG_RUN_YEARS = 20


def interest_extract(history: DataFrame, keyword: str = EXTRACT_KEYWORD, geo: str = "",
                     start: str = EXTRACT_START, end: str | None = None) -> DataFrame:
    """One keyword's worldwide series from its latest full fetch, ``date`` and a column named by the keyword."""
    rows = select_series(history.filter(F.col("geo") == geo), "keyword", [keyword], start, end)
    return rows.select("date", F.col("interest").alias(keyword)).orderBy("date")


def long_price_extract(payloads: DataFrame, series: str = LONG_RUN_SERIES, years: int = LONG_RUN_YEARS) -> DataFrame:
    """The last ``years`` calendar years of one series' latest valid payload, sorted by date."""
    return long_run_history(payloads, years, series).select("date", "price_usd").orderBy("date")


def research_extracts(spark: SparkSession, landed_dir: str, out_dir: str) -> DataFrame:
    """Write the three extracts under ``out_dir`` independently and report rows written per extract."""
    extracts = {
        "ev_trends": lambda: interest_extract(interest_history(spark, landed_dir)),
        "oil_price_20year": lambda: long_price_extract(read_payloads(spark, landed_dir, "price_pair_payloads")),
        "ev_news": lambda: news_extract(read_payloads(spark, landed_dir, "news_payloads"), EXTRACT_QUERY),
    }
    counts = []
    for name, build in extracts.items():
        counts.append((name, export_csv(build(), os.path.join(out_dir, name))))
    return spark.createDataFrame(counts, "extract string, row_count bigint")


def build_research_extracts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Writes the three weekly CSV extracts to a fresh folder and reports rows written per extract."""
    return research_extracts(spark, landed_dir, fresh_dir(spark, "extracts"))


def build_long_price_extract(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Writes the long-run price CSV to a fresh folder and returns its rows."""
    df = long_price_extract(read_payloads(spark, landed_dir, "price_pair_payloads"))
    export_csv(df, os.path.join(fresh_dir(spark, "long-price"), "oil_price_20year"))
    return df


def build_news_extract_csv(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Writes the news CSV to a fresh folder and returns its rows."""
    df = news_extract(read_payloads(spark, landed_dir, "news_payloads"))
    export_csv(df, os.path.join(fresh_dir(spark, "news"), "ev_news"))
    return df


def build_interest_extract(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Writes the CSV of worldwide interest in the tracked keyword to a fresh folder and returns its rows."""
    df = interest_extract(interest_history(spark, landed_dir))
    export_csv(df, os.path.join(fresh_dir(spark, "interest"), "ev_trends"))
    return df
