"""Bronze landing and silver typing: dated snapshots of the landed feeds and one-date silver loads."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.numeric import clean_double
from trendlake.functions.stamps import bar_date, snapshot_date, stamp_instant
from trendlake.operators.monthly import monthly_interest, monthly_views
from trendlake.operators.shaping import align_series, select_series, trailing_years
from trendlake.plans.histories import interest_history, pageview_history
from trendlake.plans.panel import PANEL_KEYWORDS
from trendlake.session import fresh_dir, path_exists, read_landed, read_payloads
from trendlake.sources.sinks import read_snapshot, stored_table, write_snapshots
from trendlake.sources.payloads import (
    decode_pageviews,
    decode_price_pairs,
    has_data_array,
    pageview_items_with_dates,
    pageview_rejects,
    price_pair_rejects,
    with_item_dates,
)

PRICE_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "extraction_at")


def bronze_price_bars(bars: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Every landed bar as given (repeats and NaN kept), plus its local ``snapshot_date``.

    ``tickers`` optionally keeps only those instruments (the filter reaches the scan).
    """
    if tickers is not None:
        bars = select_series(bars, "ticker", tickers, time="date") if tickers else bars.limit(0)
    return bars.select(*PRICE_BAR_COLUMNS, snapshot_date("extraction_at").alias("snapshot_date"))


def bronze_search_interest(records: DataFrame, keywords: Sequence[str] = PANEL_KEYWORDS, geo: str = "") -> DataFrame:
    """Wide bronze interest: one row per fetch stamp and period, one column per keyword.

    Each keyword's records of the geo become a column named by the keyword text; holes
    are NULL and a keyword without records gives an all-NULL column. ``isPartial`` is
    dropped but its rows stay. A repeated (keyword, stamp, date) keeps its largest value.
    """
    if not keywords:
        return records.select("date", "extraction_at", snapshot_date("extraction_at").alias("snapshot_date")).limit(0)
    mine = select_series(records.filter(F.col("geo") == geo), "keyword", keywords)
    wide = align_series(mine, "date", "keyword", "interest", keywords, keys=("extraction_at",))
    return wide.select(
        "date", *[F.col(f"`{k}`") for k in keywords], "extraction_at",
        snapshot_date("extraction_at").alias("snapshot_date"),
    )


def bronze_pageviews(payloads: DataFrame) -> DataFrame:
    """One bronze row per reported pageview item (see :func:`decode_pageviews`)."""
    return decode_pageviews(payloads)


def bronze_price_pairs(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded pairs, rejected payload ids)."""
    return decode_price_pairs(payloads), price_pair_rejects(payloads)


def _one_snapshot(df: DataFrame, day: str, feed: str) -> DataFrame:
    """The feed's rows of one snapshot date; fails, naming both, when there are none."""
    rows = df.filter(F.col("extraction_at").startswith(day))
    if not day or rows.isEmpty():
        raise ValueError(f"{feed}: no snapshot for {day or 'any date'}")
    return rows


def typed_prices(bars: DataFrame) -> DataFrame:
    """Bars typed for silver: date, stamp instant, ticker, close (NaN as NULL) and their snapshot date."""
    return bars.select(
        bar_date("date").alias("date"),
        stamp_instant("extraction_at").alias("extraction_at"),
        "ticker",
        clean_double("close").alias("close_price"),
        snapshot_date("extraction_at").alias("snapshot_date"),
    )


def typed_interest(wide: DataFrame, keywords: Sequence[str] = PANEL_KEYWORDS) -> DataFrame:
    """Wide bronze interest as long silver rows, keeping NULL cells, with their snapshot date."""
    ids = ["date", "extraction_at", "snapshot_date"]
    return wide.unpivot(ids, [f"`{k}`" for k in keywords], "keyword", "interest").select(
        bar_date("date").alias("date"),
        stamp_instant("extraction_at").alias("extraction_at"),
        "keyword",
        F.col("interest").cast("bigint").alias("interest"),
        "snapshot_date",
    )


def typed_pageviews(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed items, quarantined items whose date is not a real yyyyMMdd), both with their snapshot date."""
    stamped = items.withColumn("snapshot_date", snapshot_date("extraction_at"))
    good = stamped.filter(F.col("day").isNotNull()).select(
        F.col("day").alias("date"), stamp_instant("extraction_at").alias("extraction_at"), "article", "views",
        "snapshot_date",
    )
    bad = stamped.filter(F.col("day").isNull()).select("payload_id", "item_index", "date", "snapshot_date")
    return good, bad


def silver_prices(bars: DataFrame, day: str) -> DataFrame:
    """One snapshot date's bars typed for silver: date, stamp instant, ticker, close (NaN as NULL)."""
    return typed_prices(_one_snapshot(bars, day, "prices")).drop("snapshot_date")


def silver_search_interest(records: DataFrame, day: str, keywords: Sequence[str] = PANEL_KEYWORDS, geo: str = "") -> DataFrame:
    """One snapshot date of wide bronze interest as long rows, keeping NULL cells."""
    wide = _one_snapshot(bronze_search_interest(records, keywords, geo), day, "search interest")
    return typed_interest(wide, keywords).drop("snapshot_date")


def silver_pageviews(payloads: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """(typed items of one snapshot date, quarantined items whose date is not a real yyyyMMdd)."""
    good, bad = typed_pageviews(_one_snapshot(pageview_items_with_dates(payloads), day, "pageviews"))
    return good.drop("snapshot_date"), bad.drop("snapshot_date")


def long_run_history(payloads: DataFrame, years: int = 20, series: str | None = None) -> DataFrame:
    """Per series, the last ``years`` calendar years of its latest payload that carries a data array.

    The latest payload is picked by stamp instant, ties by the larger ``payload_id``; the
    window is anchored on that payload's own last year, not on today.
    """
    valid = payloads.filter(has_data_array(F.col("body")))
    if series is not None:
        valid = valid.filter(F.col("series") == series)
    latest = valid.groupBy("series").agg(
        F.max(F.struct(stamp_instant("extraction_at").alias("at"), F.col("payload_id"))).getField("payload_id").alias("payload_id")
    )
    chosen = valid.join(latest, ["series", "payload_id"], "left_semi")
    pairs = decode_price_pairs(chosen)
    return trailing_years(pairs, "date", years, keys=("payload_id",)).select("series", "date", "price_usd")


def land_snapshots(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as dated snapshots under ``path`` and return a scan of the stored dataset."""
    if write_snapshots(df, path) == 0 and not path_exists(spark, path):
        return df
    return spark.read.parquet(path)


def build_bronze_price_bars(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Lands every bar into a fresh dated snapshot dataset and returns the stored rows."""
    df = bronze_price_bars(read_landed(spark, landed_dir, "price_bars"))
    return land_snapshots(spark, df, os.path.join(fresh_dir(spark, "bronze"), "price_bars"))


def build_bronze_pageviews(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Lands every decoded pageview item into a fresh dated snapshot dataset and returns the stored rows."""
    df = bronze_pageviews(read_payloads(spark, landed_dir, "pageview_payloads"))
    return land_snapshots(spark, df, os.path.join(fresh_dir(spark, "bronze"), "pageviews"))


def build_bronze_price_pairs(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Decoded long-run price pairs, written as Parquet with the rejected payload ids beside them."""
    pairs, rejects = bronze_price_pairs(read_payloads(spark, landed_dir, "price_pair_payloads"))
    out = fresh_dir(spark, "bronze")
    pairs.write.parquet(os.path.join(out, "price_pairs"))
    rejects.write.parquet(os.path.join(out, "price_pair_rejects"))
    return spark.read.parquet(os.path.join(out, "price_pairs"))


def build_bronze_search_interest(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Wide bronze interest of the four tracked keywords, worldwide, per fetch stamp and period."""
    return bronze_search_interest(read_landed(spark, landed_dir, "interest_records"))


def build_pageview_payload_quarantine(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Writes the payloads that yield no items, with the reason, to a fresh quarantine table."""
    path = os.path.join(fresh_dir(spark, "quarantine"), "pageview_payloads")
    pageview_rejects(read_payloads(spark, landed_dir, "pageview_payloads")).write.parquet(path)
    return spark.read.parquet(path)


def latest_snapshot_with(df: DataFrame) -> str:
    """The latest snapshot date present (a one-value lookup, used only to pick a default date)."""
    row = df.agg(F.max(F.substring("extraction_at", 1, 10)).alias("d")).first()
    return row["d"] if row and row["d"] else ""


def latest_interest_day(records: DataFrame) -> str:
    """The latest snapshot date with worldwide records of a tracked keyword."""
    return latest_snapshot_with(records.filter((F.col("geo") == "") & F.col("keyword").isin(*PANEL_KEYWORDS)))


def latest_pageview_day(payloads: DataFrame) -> str:
    """The latest snapshot date whose payloads report items; as a rule only the newest payloads are parsed."""
    day = latest_snapshot_with(payloads)
    if decode_pageviews(payloads.filter(F.substring("extraction_at", 1, 10) == day)).isEmpty():
        return latest_snapshot_with(decode_pageviews(payloads))
    return day


def bronze_snapshot(spark: SparkSession, dataset: str, day: str, landed: Callable[[], DataFrame], bronze: str | None) -> DataFrame:
    """One snapshot date as bronze stores it: a scan of that date's folder alone.

    ``bronze`` is the path of the stored dataset. Without it the date's ``landed`` rows are stored in
    a new one first.
    """
    if bronze is None:
        bronze = os.path.join(fresh_dir(spark, "bronze"), dataset)
        write_snapshots(landed(), bronze)
    return read_snapshot(spark, bronze, day)


def build_silver_prices(spark: SparkSession, landed_dir: str, day: str | None = None, table: str | None = None,
                        bronze: str | None = None) -> DataFrame:
    """Replaces the silver price table with one bronze snapshot's bars (the latest date when none is given)."""
    bars = read_landed(spark, landed_dir, "price_bars")
    day = day or latest_snapshot_with(bars)
    snapshot = bronze_snapshot(spark, "price_bars", day, lambda: bronze_price_bars(_one_snapshot(bars, day, "prices")), bronze)
    return stored_table(typed_prices(snapshot).drop("snapshot_date"), "silver-prices", table)


def build_silver_search_interest(spark: SparkSession, landed_dir: str, day: str | None = None, table: str | None = None,
                                 bronze: str | None = None) -> DataFrame:
    """Replaces the silver interest table with one bronze snapshot's tracked series (the latest date when none is given)."""
    records = read_landed(spark, landed_dir, "interest_records")
    day = day or latest_interest_day(records)
    snapshot = bronze_snapshot(spark, "search_interest", day, lambda: _one_snapshot(bronze_search_interest(records), day, "search interest"), bronze)
    return stored_table(typed_interest(snapshot).drop("snapshot_date"), "silver-interest", table)


def build_silver_pageviews(spark: SparkSession, landed_dir: str, day: str | None = None, table: str | None = None,
                           bronze: str | None = None) -> DataFrame:
    """Replaces the silver pageview table with one bronze snapshot's items (the latest date when none is given).

    Items with impossible dates replace the table beside it, named with ``_quarantine`` at the end.
    """
    payloads = read_payloads(spark, landed_dir, "pageview_payloads")
    day = day or latest_pageview_day(payloads)
    snapshot = bronze_snapshot(spark, "pageviews", day, lambda: _one_snapshot(bronze_pageviews(payloads), day, "pageviews"), bronze)
    good, bad = typed_pageviews(with_item_dates(snapshot))
    table = (table or fresh_dir(spark, "silver-pageviews")).rstrip("/")
    stored_table(bad.drop("snapshot_date"), "silver-pageviews-quarantine", f"{table}_quarantine")
    return stored_table(good.drop("snapshot_date"), "silver-pageviews", table)


def silver_backfill(spark: SparkSession, landed_dir: str, root: str) -> DataFrame:
    """Type every landed snapshot date into the three silver tables under ``root``; report each date.

    The tables are partitioned by snapshot date and a run replaces the dates it loads. One row
    per date found in any feed: a feed's row count is NULL when it has nothing usable that day,
    which stops neither the other feeds nor the other dates. Pageview items without a real date
    go to a quarantine table.
    """
    bars = read_landed(spark, landed_dir, "price_bars")
    records = read_landed(spark, landed_dir, "interest_records")
    payloads = read_payloads(spark, landed_dir, "pageview_payloads")
    decoded = pageview_items_with_dates(payloads).select(
        "payload_id", "item_index", "date", "day", "extraction_at", "article", "views"
    )
    items = stored_table(decoded, "pageview-items")  # bodies are parsed once for both outputs
    views, rejected = typed_pageviews(items)
    tables = {
        "price_rows": ("oil_prices", typed_prices(bars)),
        "interest_rows": ("ev_google_trends", typed_interest(bronze_search_interest(records))),
        "view_rows": ("ev_wiki_trends", views),
        "rejected_rows": ("ev_wiki_trends_quarantine", rejected),
    }
    days = [df.select(snapshot_date("extraction_at").alias("snapshot_date")) for df in (bars, records, payloads)]
    report = days[0].union(days[1]).union(days[2]).distinct()
    for count, (table, df) in tables.items():
        stored = land_snapshots(spark, df, os.path.join(root, table))
        report = report.join(stored.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias(count)), "snapshot_date", "left")
    rejects = F.coalesce("rejected_rows", F.lit(0))
    # A date all of whose items were rejected was loaded, with no rows.
    view_rows = F.coalesce("view_rows", F.when(rejects > 0, F.lit(0)))
    return report.select(
        "snapshot_date", "price_rows", "interest_rows",
        view_rows.cast("long").alias("pageview_rows"),
        rejects.cast("long").alias("quarantined_items"),
        (F.col("price_rows").isNotNull() & F.col("interest_rows").isNotNull() & view_rows.isNotNull()).alias("complete"),
    )


def build_silver_backfill(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Loads every landed snapshot date into fresh silver tables and reports what each date held."""
    return silver_backfill(spark, landed_dir, fresh_dir(spark, "silver-backfill"))


def build_long_run_price_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each long-run series' last twenty calendar years from its latest valid payload."""
    return long_run_history(read_payloads(spark, landed_dir, "price_pair_payloads"))


def build_monthly_interest_pivot(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per geo and month: mean interest over all keywords and per tracked keyword."""
    from trendlake.operators.monthly import slug

    hist = interest_history(spark, landed_dir)
    out = monthly_interest(hist, PANEL_KEYWORDS, keys=("geo",), all_name="interest_all",
                           names=[slug(k) for k in PANEL_KEYWORDS])
    return out


def build_monthly_view_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly items, total and mean views per project, article and granularity (all access, all agents)."""
    hist = pageview_history(spark, landed_dir).filter(
        (F.col("access") == "all-access") & (F.col("agent") == "all-agents")
    )
    return monthly_views(hist, keys=("project", "article", "granularity"))
