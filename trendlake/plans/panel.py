"""The gold facts: monthly panel, spike events and rolling correlations, for one series or per topic.

Plan shape: each source is merged and aggregated to (keys, month) first, the three
monthly frames are inner-joined with the broadcast calendar, and only then do windows
run, partitioned by the keys over at most twelve rows a year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.events import label_events, stack_metrics, threshold_events
from trendlake.operators.monthly import calendar_months, monthly_interest, monthly_price_stats, monthly_views, slug
from trendlake.operators.windows import (
    minmax_normalize,
    previous_values,
    rolling_correlation,
)
from trendlake.plans.histories import interest_history, pageview_history, price_history, view_series
from trendlake.sources.sinks import stored_table

#: Default series of the flagship panel: the benchmark crude ticker, four tracked
#: search keywords (exact text) and one encyclopedia article.
PANEL_TICKER = "XBR1=F"
PANEL_KEYWORDS = ("electric car", "EV charger", "sodium-ion battery", "home battery")
PANEL_ARTICLE = "Electric_car"
PANEL_GEO = ""
CORRELATION_WINDOWS = (3, 6, 12)


def panel_sources(
    prices: DataFrame,
    interest: DataFrame,
    views: DataFrame,
    ticker: str = PANEL_TICKER,
    keywords: Sequence[str] = PANEL_KEYWORDS,
    article: str = PANEL_ARTICLE,
    geo: str = PANEL_GEO,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three monthly frames of the flagship panel, before they are joined."""
    return (
        panel_prices(monthly_price_stats(prices.filter(F.col("ticker") == ticker), keys=())),
        panel_interest(interest, keywords, geo),
        panel_views(monthly_views(view_series(views).filter(F.col("article") == article))),
    )


def panel_prices(monthly: DataFrame) -> DataFrame:
    """The panel's price columns from one ticker's monthly price stats."""
    names = {"avg_close": "oil_avg_usd", "min_close": "oil_min_usd", "max_close": "oil_max_usd"}
    return monthly.select("month", *[F.col(c).alias(n) for c, n in names.items()])


def panel_interest(interest: DataFrame, keywords: Sequence[str] = PANEL_KEYWORDS, geo: str = PANEL_GEO) -> DataFrame:
    """The panel's monthly interest columns from the interest history."""
    names = [f"google_{slug(k)}" for k in keywords]
    return monthly_interest(interest.filter(F.col("geo") == geo), keywords, all_name="google_interest_all", names=names)


def panel_views(monthly: DataFrame) -> DataFrame:
    """The panel's pageview columns from one article's monthly views."""
    return monthly.select("month", F.col("views_total").alias("wiki_views_total"), F.col("views_avg").alias("wiki_views_avg_daily"))


def assemble_panel(
    spark: SparkSession,
    price_m: DataFrame,
    interest_m: DataFrame,
    views_m: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Inner-join the monthly frames on (keys, month) and the calendar, then normalise.

    A month absent from any source, or outside the calendar, disappears; a month whose
    values are all NULL stays. Normalisation sees only the kept months.
    """
    on = [*keys, "month"]
    joined = price_m.join(interest_m, on).join(views_m, on).join(calendar_months(spark), "month")
    return minmax_normalize(
        joined, {"oil_avg_usd": "oil_normalized", "wiki_views_total": "wiki_normalized"}, keys
    )


def monthly_panel(
    spark: SparkSession,
    prices: DataFrame,
    interest: DataFrame,
    views: DataFrame,
    ticker: str = PANEL_TICKER,
    keywords: Sequence[str] = PANEL_KEYWORDS,
    article: str = PANEL_ARTICLE,
    geo: str = PANEL_GEO,
) -> DataFrame:
    """The 16-column monthly fact of one price, search interest and one article's views."""
    return panel_from_months(spark, *panel_sources(prices, interest, views, ticker, keywords, article, geo), keywords)


def panel_from_months(spark: SparkSession, price_m: DataFrame, interest_m: DataFrame, views_m: DataFrame,
                      keywords: Sequence[str] = PANEL_KEYWORDS) -> DataFrame:
    """The flagship panel from its three monthly frames, as :func:`panel_sources` returns them."""
    panel = assemble_panel(spark, price_m, interest_m, views_m)
    names = [f"google_{slug(k)}" for k in keywords]
    return panel.select(
        "month", "year", "quarter", "month_name",
        "oil_avg_usd", "oil_min_usd", "oil_max_usd",
        "google_interest_all", *names,
        F.col("wiki_views_total").cast("bigint").alias("wiki_views_total"),
        "wiki_views_avg_daily", "oil_normalized", "wiki_normalized",
    )


def panel_metrics(keywords: Sequence[str] = PANEL_KEYWORDS) -> dict[str, str]:
    """Event metric names and their panel columns."""
    metrics = {"oil_price": "oil_avg_usd", "google_all": "google_interest_all"}
    metrics.update({f"google_{slug(k)}": f"google_{slug(k)}" for k in keywords})
    metrics["wiki_views"] = "wiki_views_total"
    return metrics


def event_impact(panel: DataFrame, metrics: dict[str, str], threshold: float = 15,
                 keys: Sequence[str] = (), ids: Sequence[str] = ("year", "quarter", "month_name")) -> DataFrame:
    """Month-over-month moves of at least ``threshold`` percent in each metric, labelled.

    The previous value is the previous panel row's, whatever the gap in months. The events
    of a single series come in order; those of many are left where they are.
    """
    with_prev = previous_values(panel, "month", list(metrics.values()), keys)
    stacked = stack_metrics(with_prev, [*keys, "month", *ids], metrics)
    events = label_events(threshold_events(stacked, threshold))
    events = events.select(
        *keys, "month", *ids, "metric", "current_value", "prev_value", "pct_change", "event_type", "event_label"
    )
    return events if keys else events.orderBy("month", "metric")


def correlation_stats(panel: DataFrame, anchor: str, others: dict[str, str],
                      windows: Sequence[int] = CORRELATION_WINDOWS, keys: Sequence[str] = ()) -> DataFrame:
    """Rolling Pearson r of ``anchor`` with each measure over the last w rows, one row per month and w.
    """
    stats = rolling_correlation(panel, "month", anchor, others, windows, keys)
    return stats if keys else stats.orderBy("month", "window_months")


def panel_correlation_measures(keywords: Sequence[str] = PANEL_KEYWORDS) -> dict[str, str]:
    """Panel measures correlated with the price and their output column names."""
    measures = {"google_interest_all": "corr_oil_vs_google_all"}
    measures.update({f"google_{slug(k)}": f"corr_oil_vs_{slug(k)}" for k in keywords})
    measures["wiki_views_total"] = "corr_oil_vs_wiki"
    return measures


def panel_month_coverage(price_m: DataFrame, interest_m: DataFrame, views_m: DataFrame,
                         spark: SparkSession, keys: Sequence[str] = ()) -> DataFrame:
    """For every month in any source: which sources have it, whether the calendar does, and so the panel."""
    on = [*keys, "month"]
    p = price_m.select(*on, F.lit(True).alias("has_price"))
    i = interest_m.select(*on, F.lit(True).alias("has_interest"))
    v = views_m.select(*on, F.lit(True).alias("has_views"))
    cal = calendar_months(spark).select("month", F.lit(True).alias("in_calendar"))
    months = p.join(i, on, "full").join(v, on, "full").join(cal, "month", "left")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_price", "has_interest", "has_views", "in_calendar")}
    out = months.withColumns(flags)
    out = out.withColumn("in_panel", F.col("has_price") & F.col("has_interest") & F.col("has_views") & F.col("in_calendar"))
    return out.select(*on, "has_price", "has_interest", "has_views", "in_calendar", "in_panel").orderBy(*on)


def landed_panel(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The flagship monthly panel, worked out from the landed tables."""
    return monthly_panel(spark, price_history(spark, landed_dir), interest_history(spark, landed_dir),
                         pageview_history(spark, landed_dir))


def build_monthly_panel(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the flagship monthly fact and returns it, ordered by month."""
    return stored_table(landed_panel(spark, landed_dir), "monthly-panel", table).orderBy("month")


def build_event_impact(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the table of spike events in the flagship panel's seven measures and returns it in order."""
    events = event_impact(landed_panel(spark, landed_dir), panel_metrics())
    return stored_table(events, "event-impact", table).orderBy("month", "metric")


def build_correlation_stats(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the table of rolling correlations of the flagship panel's price and returns it in order."""
    stats = correlation_stats(landed_panel(spark, landed_dir), "oil_avg_usd", panel_correlation_measures())
    return stored_table(stats, "correlation-stats", table).orderBy("month", "window_months")


def build_panel_month_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Which months reach the flagship panel, and which source each one lacks."""
    price_m, interest_m, views_m = panel_sources(
        price_history(spark, landed_dir), interest_history(spark, landed_dir), pageview_history(spark, landed_dir)
    )
    return panel_month_coverage(price_m, interest_m, views_m, spark)

