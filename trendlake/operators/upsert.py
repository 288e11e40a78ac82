"""Upserts of newly landed fetches into stored tables of merged rows.

A stored table keeps, besides each key's current row, what settles later merges, so an upsert needs
only the stored table and the new rows, never the whole landing history. New keys are inserted, a
later stamp replaces the row, an older one never does, and upserting the same rows again changes
nothing. Price and pageview tables are partitioned by month, so a fetch of recent days rewrites a month
or two; the interest table by hash buckets of its series. An upsert replaces the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.operators.merge import (
    PAGEVIEW_KEY,
    PRICE_COLUMNS,
    dated_views,
    latest_interest_fetch,
    newest_views,
    price_rank,
    price_rows,
)
from trendlake.session import path_exists
from trendlake.sources.sinks import finish_replacement, replace_partitions

KEY = ("ticker", "date")
#: What names a pageview series.
VIEW_SERIES_KEY = tuple(c for c in PAGEVIEW_KEY if c != "date")


def price_order(at: str = "at") -> Column:
    """Latest instant first, then the largest (close, open, high, low, volume), NULL and NaN lowest."""
    return F.struct(F.col(at), *price_rank())


def merge_stored_prices(rows: DataFrame) -> DataFrame:
    """Merge rows of the stored price table: per key the best row, the earliest instant and all stamps seen."""
    return rows.withColumnsRenamed({"extraction_at": "at", "first_seen": "first_at"}).groupBy(*KEY).agg(
        F.max_by(F.struct(*PRICE_COLUMNS, "at"), price_order()).alias("w"),
        F.min("first_at").alias("first_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("stamps")))).alias("stamps"),
    ).select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS], F.col("w.at").alias("extraction_at"),
        "first_seen", F.size("stamps").cast("int").alias("fetches"), "stamps",
    )


#: Hash buckets of the interest table, whose series are replaced whole.
BUCKETS = 64


def month_part() -> Column:
    """What the price and pageview tables are partitioned by."""
    return F.trunc("date", "month")


def series_part() -> Column:
    """What the interest table is partitioned by."""
    return F.pmod(F.xxhash64("keyword", "geo"), F.lit(BUCKETS)).cast("int")


def _upsert(new: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame], part: Column, in_order: Sequence[str] = ()) -> DataFrame:
    """Merge ``new``, rows as ``merge`` returns them, into the table at ``path``; return a scan of it.

    Rows that ``merge`` compares must agree in ``part``, by which the table is partitioned. Only
    the partitions of the new rows are read and replaced, and a stop at any point loses none.

    ``in_order`` names columns in which compared rows agree too, and whose order is that of ``part``. Tasks then get
    ranges of these, each within few partitions, so merged rows are written where they are instead of crossing
    the network again.
    """
    spark = new.sparkSession
    schema = new.withColumn("part", part).schema
    rows = new
    if path_exists(spark, path):
        finish_replacement(spark, path, "part", schema)
        rows = stored_part(spark, path, schema, touched_parts(new, part)).unionByName(new)
    if in_order:
        rows = rows.repartitionByRange(*in_order)
    replace_partitions(merge(rows).withColumn("part", part), path, "part", clustered=bool(in_order))
    return spark.read.schema(schema).parquet(path).drop("part")


def touched_parts(rows: DataFrame, part: Column) -> list:
    """The partitions that rows fall into: calendar months or hash buckets, so few."""
    return [r.part for r in rows.select(part.alias("part")).distinct().collect()]


def stored_part(spark: SparkSession, path: str, schema: StructType, parts: list) -> DataFrame:
    """The rows of some partitions of a stored table; the scan skips the others."""
    return spark.read.schema(schema).parquet(path).filter(F.col("part").isin(*parts)).drop("part")


def stored_prices(bars: DataFrame) -> DataFrame:
    """Landed bars as rows of the stored price table."""
    return price_rows(bars).withColumn("stamps", F.array("extraction_at")).select(
        *KEY, *PRICE_COLUMNS, F.col("at").alias("extraction_at"), F.col("at").alias("first_seen"),
        F.lit(1).alias("fetches"), "stamps",
    )


def upsert_prices(bars: DataFrame, path: str) -> DataFrame:
    """Merge landed bars into the price table at ``path``, as :func:`merge_price_history` merges all bars.

    The table also keeps each key's ``stamps``, so a fetch that lands again is not counted twice.
    """
    return _upsert(stored_prices(bars), path, merge_stored_prices, month_part(), ("date", "ticker")).drop("stamps")


def upsert_interest(records: DataFrame, path: str) -> DataFrame:
    """Merge landed records into the interest table at ``path``: a series is replaced whole by a later full fetch.

    The table also keeps the fetch's ``stamp`` text, which settles ties.
    """

    def merge(rows: DataFrame) -> DataFrame:
        fetched = rows.select(
            "keyword", "geo", "date", "interest", F.col("is_partial").alias("isPartial"),
            F.col("stamp").alias("extraction_at"), F.lit("").alias("timeframe"),
        )
        return latest_interest_fetch(fetched, prefix="", with_stamp=True)

    new = latest_interest_fetch(records, with_stamp=True)
    return _upsert(new, path, merge, series_part()).drop("stamp")


def upsert_views(items: DataFrame, path: str) -> DataFrame:
    """Merge decoded pageview items into the table at ``path``, as :func:`merge_pageviews` merges all items.

    The table also keeps the winner's ``item_index``, which settles ties.
    """
    return _upsert(dated_views(items), path, newest_views, month_part(), ("date", *VIEW_SERIES_KEY)).drop("item_index")
