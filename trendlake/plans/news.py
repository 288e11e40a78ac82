"""News-search records: numbering, first sightings, publication dates and media volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.stamps import local_wall_time, snapshot_date, stamp_instant
from trendlake.functions.text import scrap_id
from trendlake.operators.sequence import gap_free_numbers
from trendlake.plans.histories import news_records
from trendlake.session import read_payloads
from trendlake.sources.payloads import decode_news
from trendlake.sources.sinks import stored_table

#: The query whose latest run the weekly news extract exports.
EXTRACT_QUERY = "electric car"
ARRIVAL_ORDER = ("at", "page", "payload_id", "position")


def numbered_by_query(records: DataFrame) -> DataFrame:
    """Every query's records numbered gap-free in arrival order, ``SCRAP-001`` onwards."""
    rows = records.withColumn("at", stamp_instant("extraction_at"))
    numbered = gap_free_numbers(rows, ["query"], ARRIVAL_ORDER, out="n")
    return numbered.select("query", scrap_id(F.col("n")).alias("scrapID"), "title", "media", "link")


def latest_query_run(payloads: DataFrame, query: str = EXTRACT_QUERY) -> DataFrame:
    """Payloads of ``query`` from its latest snapshot date (a one-row aggregate joined back)."""
    mine = payloads.filter(F.col("query") == query).withColumn("snapshot_date", snapshot_date("extraction_at"))
    latest = mine.agg(F.max("snapshot_date").alias("snapshot_date"))
    return mine.join(F.broadcast(latest), "snapshot_date").drop("snapshot_date")


def news_extract(payloads: DataFrame, query: str = EXTRACT_QUERY) -> DataFrame:
    """Titled records of one query's latest run, numbered gap-free in arrival order."""
    records = decode_news(latest_query_run(payloads, query)).withColumn("at", stamp_instant("extraction_at"))
    numbered = gap_free_numbers(records, [], ARRIVAL_ORDER, out="n")
    return numbered.orderBy("n").select(
        scrap_id(F.col("n")).alias("scrapID"), "title", "date", "media", "link", "desc"
    )


def dedup_links(records: DataFrame) -> DataFrame:
    """One row per distinct link: first sighting (earliest instant, payload, position), counts."""
    rows = records.filter(F.col("link").isNotNull()).withColumn("at", stamp_instant("extraction_at"))
    first = F.min(F.struct("at", "payload_id", "position", "title", "media"))
    agg = rows.groupBy("link").agg(
        first.alias("f"),
        F.count(F.lit(1)).alias("times_seen"),
        F.count_distinct("query").alias("queries"),
    )
    return agg.select(
        "link", F.col("f.at").alias("first_seen"), F.col("f.title").alias("title"),
        F.col("f.media").alias("media"), "times_seen", "queries",
    )


#: Relative date units of the news feeds (Indonesian and English) and their length.
RELATIVE_UNITS = {
    "menit lalu": "minutes",
    "jam lalu": "hours",
    "hours ago": "hours",
    "hari yang lalu": "days",
    "days ago": "days",
}


def with_published_date(records: DataFrame) -> DataFrame:
    """Add ``published_date`` and ``date_kind``, read from each record's free-text date.

    The text is ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``<n> <unit>`` ago. Relative dates count
    back from the stamp's local wall time in its own offset.
    Anything else, an impossible date, one before year 1 or NULL, is ``unparsed`` with a NULL date.
    """
    text = F.regexp_replace(F.col("date"), r"^\s+|\s+$", "")
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    dmy = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    units = "|".join(RELATIVE_UNITS)
    rel_pattern = rf"(?i)^(\d+) ({units})$"
    amount = F.regexp_extract(text, rel_pattern, 1)
    unit = F.lower(F.regexp_extract(text, rel_pattern, 2))
    n = amount.try_cast("long")
    wall = local_wall_time("extraction_at")
    minutes = (
        F.when(unit == "menit lalu", n)
        .when(unit.isin("jam lalu", "hours ago"), F.try_multiply(n, F.lit(60)))
        .when(unit.isin("hari yang lalu", "days ago"), F.try_multiply(n, F.lit(1440)))
    )
    since_year_1 = F.timestamp_diff("MINUTE", F.lit("0001-01-01 00:00:00").cast("timestamp"), wall)
    relative = F.when(
        text.rlike(rel_pattern) & (minutes < since_year_1), F.to_date(F.timestamp_add("MINUTE", -minutes, wall))
    )
    absolute = F.coalesce(iso, dmy)
    kind = (
        F.when(absolute.isNotNull(), F.lit("absolute"))
        .when(relative.isNotNull(), F.lit("relative"))
        .otherwise(F.lit("unparsed"))
    )
    return records.withColumns({"published_date": F.coalesce(absolute, relative), "date_kind": kind})


def published_dates(records: DataFrame) -> DataFrame:
    """Each record's place in its payload and its date of publication (see :func:`with_published_date`)."""
    return with_published_date(records).select("payload_id", "position", "published_date", "date_kind")


def volume_by_media(records: DataFrame) -> DataFrame:
    """Records and distinct non-NULL links per (media, query); NULL media is its own group."""
    return records.groupBy("media", "query").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("link").alias("distinct_links")
    )


def top_media(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` media with the most titled records.

    Counts are exact: a per-media count is a tiny partial aggregate before the shuffle,
    and exact counts lie within any allowed estimation error.
    """
    counts = records.filter(F.col("media").isNotNull()).groupBy("media").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("media").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("records").desc(), F.col("media").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "media", "records")


def build_bronze_news(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Titled news records decoded from every landed payload, stored as a bronze table."""
    return stored_table(news_records(spark, landed_dir), "bronze-news", table)


def build_numbered_news_by_query(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every query's titled records numbered gap-free in arrival order."""
    return numbered_by_query(news_records(spark, landed_dir))


def build_news_dedup_links(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per distinct news link with its first sighting and counts."""
    return dedup_links(news_records(spark, landed_dir))


def build_news_published_dates(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each titled record's free-text date resolved to a calendar date."""
    return published_dates(news_records(spark, landed_dir))


def build_news_volume_by_media(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Titled records and distinct links per media outlet and query."""
    return volume_by_media(news_records(spark, landed_dir))


def build_approx_top_media(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten media outlets supplying the most titled records."""
    return top_media(news_records(spark, landed_dir))


def build_news_extract(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The default query's latest run, numbered (the CSV writer is in :mod:`trendlake.plans.extracts`)."""
    return news_extract(read_payloads(spark, landed_dir, "news_payloads"))
