"""Data-quality reports over the landed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.histories import pageview_items
from trendlake.session import LANDED_TABLES, read_landed, read_payloads
from trendlake.sources.fields import payload_fields


#: Wide text columns that are compared by their SHA-256, so their text is not shuffled.
DIGESTED = {"pageview_payloads": ("body",), "price_pair_payloads": ("body",), "news_payloads": ("body",)}


def duplicate_rows(df: DataFrame, name: str, digested: Sequence[str] = ()) -> DataFrame:
    """One row: ``table_name``, rows, distinct rows (NULLs equal, NaNs equal) and exact repeats.

    The table is read once and grouped by all its columns; copies collapse before the
    shuffle. Columns named in ``digested`` are compared by their SHA-256.
    """
    compared = [F.sha2(F.col(f"`{c}`"), 256).alias(c) if c in digested else F.col(f"`{c}`") for c in df.columns]
    per_row = df.groupBy(*compared).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def duplicate_rows_report(spark: SparkSession, landed_dir: str, tables: Sequence[str] = LANDED_TABLES) -> DataFrame:
    """Rows, distinct rows and exact repeats of every landed table, one row per table."""
    parts = [duplicate_rows(read_landed(spark, landed_dir, t), t, DIGESTED.get(t, ())) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def keyword_normal_form(c):
    """Outer white space removed, inner runs as one blank, full Unicode lower case."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def keyword_variants(records: DataFrame) -> DataFrame:
    """Normal forms landed under at least two distinct raw spellings."""
    per_raw = records.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_raw.groupBy(keyword_normal_form(F.col("keyword")).alias("normalized")).agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_list("keyword")).alias("raw_keywords"),
        F.sum("n").alias("row_count"),
    )
    return grouped.filter(F.col("variants") >= 2)


def approx_distinct_articles(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL articles per project with a HyperLogLog++ sketch per group."""
    return items.groupBy("project").agg(F.approx_count_distinct("article", rsd).alias("articles"))


def build_duplicate_rows_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every landed table."""
    return duplicate_rows_report(spark, landed_dir)


def build_keyword_variants(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Search keywords landed under several spellings that differ only in case or blanks."""
    return keyword_variants(read_landed(spark, landed_dir, "interest_records"))


def build_approx_distinct_articles_by_project(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Estimated distinct articles per pageview project."""
    return approx_distinct_articles(pageview_items(spark, landed_dir))


def build_payload_schema_drift(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every field of the raw payloads with its type, frequency and first and last sighting, for each feed."""
    feeds = [
        payload_fields(read_payloads(spark, landed_dir, feed)).select(F.lit(feed).alias("feed"), "*") for feed in DIGESTED
    ]
    return reduce(DataFrame.unionByName, feeds)
