"""Decode landed JSON payloads into rows, keeping every reported value as given.

Bodies are parsed on the executors with ``from_json`` against explicit schemas, so a
malformed body becomes NULL instead of failing the job, and rows stay distributed.
Arrays are exploded with the ``_outer`` generators and the empty rows filtered after:
a plain ``posexplode`` makes the optimizer add a ``size(from_json(body)) > 0`` filter
below the scan, which parses every body twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.stamps import epoch_millis_utc, snapshot_date
from trendlake.operators.shaping import require_text

PAGEVIEW_ITEM = (
    "struct<project:string, article:string, granularity:string, timestamp:string,"
    " access:string, agent:string, views:bigint, date:string>"
)
PAGEVIEW_BODY = f"struct<items:array<{PAGEVIEW_ITEM}>>"
PRICE_PAIR_BODY = "struct<data:array<array<double>>>"
NEWS_RECORD = "struct<title:string, date:string, media:string, link:string, desc:string>"
NEWS_BODY = f"array<{NEWS_RECORD}>"


def _raw_field(body: Column, field: str) -> Column:
    """A top-level field of a JSON object as its raw JSON text (NULL if absent or null)."""
    return F.from_json(body, f"struct<`{field}`:string>").getField(field)


def _is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def decode_pageviews(payloads: DataFrame) -> DataFrame:
    """One row per element of a body's ``items`` array, with its 0-based ``item_index``.

    Bodies that do not parse, lack ``items`` or hold an empty array give no rows. ``date``
    is the item's ``date`` when present and not null, else its ``timestamp``; nothing is
    parsed here. ``snapshot_date`` is the stamp's local date.
    """
    parsed = payloads.select(
        "payload_id",
        "extraction_at",
        F.from_json("body", PAGEVIEW_BODY).getField("items").alias("items"),
    )
    items = parsed.select(
        "payload_id", "extraction_at", F.posexplode_outer("items").alias("item_index", "item")
    ).filter(F.col("item_index").isNotNull())
    return items.select(
        "payload_id",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("item.project").alias("project"),
        F.col("item.article").alias("article"),
        F.col("item.granularity").alias("granularity"),
        F.col("item.access").alias("access"),
        F.col("item.agent").alias("agent"),
        F.col("item.views").alias("views"),
        F.coalesce(F.col("item.date"), F.col("item.timestamp")).alias("date"),
        "extraction_at",
        snapshot_date("extraction_at").alias("snapshot_date"),
    )


def pageview_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no pageview rows, with why: ``unparseable``, ``no_items`` or ``empty_items``."""
    body = F.col("body")
    items = F.from_json(body, PAGEVIEW_BODY).getField("items")
    raw = _raw_field(body, "items")
    reason = (
        F.when(~_is_json_object(body) | body.isNull(), F.lit("unparseable"))
        .when(raw.isNotNull() & raw.startswith("[") & (F.json_array_length(raw) == 0), F.lit("empty_items"))
        .otherwise(F.lit("no_items"))
    )
    return payloads.filter(F.coalesce(F.size(items) <= 0, F.lit(True))).select(
        "payload_id", "extraction_at", reason.alias("reason")
    )


def pageview_items_with_dates(payloads: DataFrame) -> DataFrame:
    """Decoded items with their ``day`` (see :func:`with_item_dates`)."""
    return with_item_dates(decode_pageviews(payloads))


def with_item_dates(items: DataFrame) -> DataFrame:
    """Add ``day``: the first eight characters of ``date`` read as yyyyMMdd, NULL if impossible."""
    return items.withColumn("day", F.try_to_date(F.substring("date", 1, 8), "yyyyMMdd"))


def decode_price_pairs(payloads: DataFrame) -> DataFrame:
    """One row per ``[epoch_ms, price]`` pair, in no particular order, with its 0-based ``position``.

    ``date`` is the UTC wall time of the epoch value as a zone-less timestamp. Pairs are
    neither deduplicated nor sorted. Payloads without a data array give no rows (see
    :func:`price_pair_rejects`); an empty array gives none either.
    """
    parsed = payloads.select(
        "payload_id", "series", "extraction_at",
        F.from_json("body", PRICE_PAIR_BODY).getField("data").alias("data"),
    )
    pairs = parsed.select(
        "payload_id", "series", "extraction_at", F.posexplode_outer("data").alias("position", "pair")
    ).filter(F.col("position").isNotNull())
    return pairs.select(
        "payload_id",
        "series",
        "extraction_at",
        F.col("position").cast("int").alias("position"),
        epoch_millis_utc(F.get("pair", 0)).alias("date"),
        F.get("pair", 1).alias("price_usd"),
    )


def has_data_array(body: Column) -> Column:
    """True when a body is a JSON object whose ``data`` is an array (possibly empty)."""
    raw = _raw_field(body, "data")
    return F.coalesce(_is_json_object(body) & raw.isNotNull() & raw.startswith("["), F.lit(False))


def price_pair_rejects(payloads: DataFrame) -> DataFrame:
    """``payload_id`` of payloads whose body does not parse or carries no data array."""
    return payloads.filter(~has_data_array(F.col("body"))).select("payload_id")


def decode_news(payloads: DataFrame) -> DataFrame:
    """One row per titled record of a body's JSON array, with its 1-based ``position``.

    ``position`` is counted before untitled records (missing, NULL or empty title) are
    dropped; blank-only titles stay. Bodies that are not JSON arrays give no rows.
    Every string is kept exactly as given.
    """
    is_array = F.col("body").rlike(r"^\s*\[")
    parsed = payloads.filter(is_array).select(
        "payload_id", "query", "page", "extraction_at",
        F.from_json("body", NEWS_BODY).alias("records"),
    )
    records = parsed.select(
        "payload_id", "query", "page", "extraction_at",
        F.posexplode_outer("records").alias("position", "r"),
    ).filter(F.col("position").isNotNull())
    return require_text(records.select(
        "payload_id",
        (F.col("position") + 1).cast("int").alias("position"),
        "query",
        "page",
        F.col("r.title").alias("title"),
        F.col("r.date").alias("date"),
        F.col("r.media").alias("media"),
        F.col("r.link").alias("link"),
        F.col("r.desc").alias("desc"),
        "extraction_at",
    ), "title")
