"""Merge overlapping landed fetches into one current row per key.

Feeds re-send history: one price bar lands in many fetches, a search-interest series
is re-fetched whole on a new scale, and pageview payloads overlap. These merges pick a
single winner per key by the fetch's stamp read as an instant, with deterministic
tie-breaks, so the result does not depend on row order, batching or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.numeric import clean_double
from trendlake.functions.stamps import bar_date, stamp_instant

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


def price_rows(bars: DataFrame) -> DataFrame:
    """Landed bars with the bar's calendar date, NaN closes as NULL and the stamp's instant."""
    return bars.select(
        "ticker",
        bar_date("date").alias("date"),
        "open", "high", "low",
        clean_double("close").alias("close"),
        "volume",
        "extraction_at",
        stamp_instant("extraction_at").alias("at"),
    )


def price_rank() -> list[Column]:
    """Sort fields that pick the row kept among those of one instant: the largest by close, open, high, low, volume.

    NULL and NaN are lowest; the last fields only settle which of the two is kept.
    """
    prices = [clean_double(c).alias(f"{c}_rank") for c in ("close", "open", "high", "low")]  # structs order NULL lowest
    return [*prices, F.col("volume"), *[F.col(c).isNotNull() for c in ("open", "high", "low")]]


def merge_price_history(bars: DataFrame) -> DataFrame:
    """One current row per (ticker, bar date): the latest fetch wins, whatever the arrival order.

    Among rows of the same instant the largest by (close, open, high, low, volume) wins,
    NULL and NaN lowest. ``fetches`` counts distinct ``extraction_at`` strings holding the
    key and ``first_seen`` is the earliest instant among them.

    Plan: a single hash shuffle on (ticker, date) feeds both aggregation levels
    (per fetch, then per key), so raw rows cross the network once. A hot ticker spreads
    over its dates; a single (ticker, date) only holds as many rows as fetches re-sent it.
    """
    rows = price_rows(bars)
    order = F.struct(F.col("at"), *price_rank())
    keep = F.struct(*[F.col(c) for c in PRICE_COLUMNS])
    per_fetch = (
        rows.repartition("ticker", "date")
        .groupBy("ticker", "date", "extraction_at")
        .agg(F.max_by(keep, order).alias("row"), F.max(order).alias("rank"), F.min("at").alias("at"))
    )
    merged = per_fetch.groupBy("ticker", "date").agg(
        F.max_by(F.struct("row", "at"), "rank").alias("win"),
        F.min("at").alias("first_seen"),
        F.count(F.lit(1)).cast("int").alias("fetches"),
    )
    return merged.select(
        "ticker",
        "date",
        *[F.col(f"win.row.{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("win.at").alias("extraction_at"),
        "first_seen",
        "fetches",
    )


def price_history_versions(bars: DataFrame) -> DataFrame:
    """Every state a (ticker, bar date) has had, with the instants between which it was current.

    At any instant the state is what :func:`merge_price_history` gives for the rows stamped until
    then. A refetch of equal values opens no new version (NULL equals NULL, NaN equals NaN), a
    value that comes back does. ``valid_to`` is NULL for the current version.

    Plan: one shuffle on (ticker, date) serves the aggregation and both windows, which run over
    the fetches of a single bar.
    """
    state = F.struct(*[F.col(c) for c in PRICE_COLUMNS])
    states = (
        price_rows(bars).repartition("ticker", "date")
        .groupBy("ticker", "date", "at")
        .agg(F.max_by(state, F.struct(*price_rank())).alias("state"))
    )
    in_time = Window.partitionBy("ticker", "date").orderBy("at")
    changes = states.withColumn("before", F.lag("state").over(in_time)).filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return changes.select(
        "ticker", "date", "state.*", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to")
    )


def full_history_fetches(records: DataFrame, prefix: str = "2015-01-01 ") -> DataFrame:
    """Search-interest records of full-history fetches; rolling ``today 3-m`` fetches are left out."""
    return records.filter(F.col("timeframe").startswith(prefix))


def latest_interest_fetch(records: DataFrame, prefix: str = "2015-01-01 ", with_stamp: bool = False) -> DataFrame:
    """Per (keyword, geo), the series of its latest full-history fetch, one row per date.

    A fetch is the rows sharing keyword, geo and ``extraction_at``, scaled to its own
    maximum, so older fetches are dropped whole. The latest is chosen by instant, ties by
    the larger stamp text. A repeated date keeps its largest interest and is partial if
    any copy is. ``with_stamp`` adds the fetch's stamp text as ``stamp``.

    Plan: fetch identities are aggregated first (one row per fetch, far fewer than
    records), the winner per series is joined back on the full fetch key so a hot
    keyword spreads over its fetches, and the small winner table is broadcast by AQE
    only when its measured size allows.
    """
    full = full_history_fetches(records, prefix)
    fetches = full.groupBy("keyword", "geo", "extraction_at").agg(F.count(F.lit(1)).alias("rows"))
    latest = fetches.groupBy("keyword", "geo").agg(
        F.max(F.struct(stamp_instant("extraction_at").alias("at"), F.col("extraction_at"))).alias("w")
    ).select("keyword", "geo", F.col("w.extraction_at").alias("extraction_at"))
    kept = full.join(latest, ["keyword", "geo", "extraction_at"], "inner")
    # Only one stamp per series survives the join, so grouping by it as well changes
    # nothing but lets a shuffled join's partitioning serve the aggregation too.
    per_date = kept.groupBy("keyword", "geo", "extraction_at", bar_date("date").alias("date")).agg(
        F.max("interest").alias("interest"),
        F.bool_or("isPartial").alias("is_partial"),
    )
    return per_date.select(
        "keyword", "geo", "date", "interest", "is_partial", stamp_instant("extraction_at").alias("extraction_at"),
        *([F.col("extraction_at").alias("stamp")] if with_stamp else []),
    )


def interest_fetch_versions(records: DataFrame, prefix: str = "2015-01-01 ") -> DataFrame:
    """Every full-history series with the instants between which it was its keyword and geo's latest.

    At any instant the rows valid then are what :func:`latest_interest_fetch` gives for the
    records stamped until then. ``valid_to`` is NULL for the latest fetch of all.
    """
    full = full_history_fetches(records, prefix)
    fetches = full.groupBy("keyword", "geo", stamp_instant("extraction_at").alias("valid_from")).agg(
        F.max("extraction_at").alias("extraction_at")
    )
    in_time = Window.partitionBy("keyword", "geo").orderBy("valid_from")
    spans = fetches.withColumn("valid_to", F.lead("valid_from").over(in_time))
    series = full.groupBy("keyword", "geo", "extraction_at", bar_date("date").alias("date")).agg(F.max("interest").alias("interest"))
    return series.join(spans, ["keyword", "geo", "extraction_at"]).drop("extraction_at")


PAGEVIEW_KEY = ("project", "article", "access", "agent", "granularity", "date")


def merge_pageviews(items: DataFrame) -> DataFrame:
    """One current row per pageview series and date: the latest payload wins.

    ``items`` are decoded pageview items with ``day`` parsed (see
    :func:`trendlake.sources.payloads.pageview_items_with_dates`); items without a real
    date are left out. Ties on the instant go to the larger ``payload_id``, then the
    larger ``item_index``. NULL key parts group together.
    """
    return newest_views(dated_views(items)).drop("item_index")


def dated_views(items: DataFrame, *more: Column) -> DataFrame:
    """Decoded pageview items with a real date, and their stamp as an instant; ``more`` columns may follow."""
    return items.filter(F.col("day").isNotNull()).select(
        "project", "article", "access", "agent", "granularity",
        F.col("day").alias("date"), "views", stamp_instant("extraction_at").alias("extraction_at"),
        "payload_id", "item_index", *more,
    )


def newest_views(rows: DataFrame) -> DataFrame:
    """The winner of every pageview key among :func:`dated_views`, in the same columns."""
    order = F.struct("extraction_at", "payload_id", "item_index")
    merged = rows.groupBy(*PAGEVIEW_KEY).agg(F.max_by(F.struct("views", "extraction_at", "payload_id", "item_index"), order).alias("w"))
    return merged.select(*PAGEVIEW_KEY, "w.*")


def pageview_versions(items: DataFrame) -> DataFrame:
    """Every count a pageview key has had, with the instants between which it was current."""
    newest = F.max_by("views", F.struct("payload_id", "item_index")).alias("views")
    states = dated_views(items).groupBy(*PAGEVIEW_KEY, F.col("extraction_at").alias("valid_from")).agg(newest)
    in_time = Window.partitionBy(*PAGEVIEW_KEY).orderBy("valid_from")
    return states.withColumn("valid_to", F.lead("valid_from").over(in_time))
