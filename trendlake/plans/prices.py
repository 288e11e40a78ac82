"""Per-ticker price analytics over the merged daily history.

Every analytic here starts from :func:`merge_price_history`, whose per-ticker size is
bounded by the number of trading days, not by how often bars were re-landed, so the
per-ticker windows below stay small even for the benchmark ticker that dominates the
raw landings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.calendar import is_weekday, next_weekday, previous_weekday, weekdays_before
from trendlake.functions.numeric import MEASURE, clean_double, pair_terms, pearson_from_sums
from trendlake.functions.stamps import bar_date, month_start, snapshot_date, stamp_instant
from trendlake.functions.text import spike_label
from trendlake.operators.events import threshold_events
from trendlake.operators.monthly import monthly_price_stats
from trendlake.operators.tracking import closest_series, monthly_series
from trendlake.operators.windows import minmax_normalize, previous_values, with_percent_change
from trendlake.operators.shaping import edge_rows
from trendlake.plans.histories import interest_history, price_history
from trendlake.session import fresh_dir, read_landed

BENCHMARK_TICKER = "XBR1=F"


def normalize_monthly_prices(stats: DataFrame) -> DataFrame:
    """Each ticker's monthly mean scaled 0-100 between its own lowest and highest month."""
    out = minmax_normalize(stats, {"avg_close": "normalized"}, keys=("ticker",))
    return out.select("ticker", "month", "avg_close", "normalized")


def price_monthly_changes(stats: DataFrame) -> DataFrame:
    """Month-over-month percent change of each ticker's monthly mean, against its previous month row."""
    prev = previous_values(stats, "month", ["avg_close"], keys=("ticker",))
    prev = prev.withColumn("prev_avg", F.col("prev_avg_close").cast(MEASURE))
    return with_percent_change(prev, "avg_close", "prev_avg").select(
        "ticker", "month", "avg_close", "prev_avg", "pct_change"
    )


def price_spike_events(changes: DataFrame, threshold: float = 15) -> DataFrame:
    """Moves of at least ``threshold`` percent, typed and labelled with the ticker."""
    events = threshold_events(changes, threshold)
    return events.withColumn("event_label", spike_label(F.col("ticker"), F.col("pct_change"))).select(
        "ticker", "month", "avg_close", "prev_avg", "pct_change", "event_type", "event_label"
    )


def top_spikes(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest moves by absolute change, then ticker and month; a distributed top-k."""
    ranked = changes.filter(F.col("pct_change").isNotNull()).orderBy(
        F.abs("pct_change").desc(), F.col("ticker").asc(), F.col("month").asc()
    ).limit(k)
    w = Window.orderBy(F.abs("pct_change").desc(), F.col("ticker").asc(), F.col("month").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "month", "pct_change")


def correlation_vs_benchmark(stats: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Pearson r of every other ticker's monthly mean with the benchmark's over shared months.

    The benchmark's monthly series (one row per month of its history) is broadcast; its
    size is bounded by the length of its history, not by the data volume.
    """
    bench = F.broadcast(
        stats.filter((F.col("ticker") == benchmark) & F.col("avg_close").isNotNull())
        .select("month", F.col("avg_close").alias("bench"))
    )
    pairs = stats.filter(F.col("ticker") != benchmark).join(bench, "month", "left")
    terms = pair_terms(F.col("avg_close"), F.col("bench"), "p")
    sums = pairs.select("ticker", *[v.alias(k) for k, v in terms.items()]).groupBy("ticker").agg(
        *[F.sum(k).alias(k) for k in terms]
    )
    out = sums.select(
        "ticker",
        F.col("p_n").cast("int").alias("months"),
        pearson_from_sums(F.col("p_n"), F.col("p_x"), F.col("p_y"), F.col("p_xy"), F.col("p_xx"), F.col("p_yy")).alias("corr"),
    )
    return out


def latest_bars(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent bars of every ticker, ``recency`` 1 for the latest."""
    last = edge_rows(history.select("ticker", "date", "close"), "date", n, last=True, keys=("ticker",))
    return last.select("ticker", F.col("position").cast("int").alias("recency"), "date", "close")


def forward_fill_weekdays(history: DataFrame) -> DataFrame:
    """Gap-free Monday-to-Friday closes per ticker, carrying the last non-NULL close forward.

    Days come from a per-ticker ``sequence`` between its first and last bar; weekend bars
    carry forward but are not output.
    """
    bounds = history.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select("ticker", F.explode(F.sequence("lo", "hi")).alias("date"))
    bars = history.select("ticker", "date", "close")
    grid = days.join(bars, ["ticker", "date"], "left")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.select(
        "ticker", "date",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"),
    )
    return filled.filter(is_weekday(F.col("date")))


def coverage_gaps(history: DataFrame, min_missing: int = 5) -> DataFrame:
    """Runs of at least ``min_missing`` missing weekdays between consecutive bars of a ticker."""
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = history.select("ticker", F.col("date").alias("d2"), F.lag("date").over(w).alias("d1"))
    gaps = pairs.filter(F.col("d1").isNotNull()).select(
        "ticker",
        next_weekday(F.col("d1")).alias("gap_start"),
        previous_weekday(F.col("d2")).alias("gap_end"),
        (weekdays_before(F.col("d2")) - weekdays_before(F.date_add("d1", 1))).cast("int").alias("missing_weekdays"),
    )
    return gaps.filter(F.col("missing_weekdays") >= min_missing)


def monthly_close_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly median and 90th percentile of merged closes per ticker.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges partial
    sketches across tasks; its rank error is at most n / ``accuracy``.
    """
    rows = history.filter(F.col("close").isNotNull())
    q = rows.groupBy("ticker", month_start("date").alias("month")).agg(
        F.count("close").alias("n"),
        F.percentile_approx("close", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("ticker", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def price_revisions(bars: DataFrame) -> DataFrame:
    """Bars whose close changed between fetches: versions, first and latest close, range.

    Plan: one shuffle on (ticker, date) feeds a per-(key, close) aggregate and the per-key
    aggregate, so exact repeats collapse without a second exchange.
    """
    rows = bars.select(
        "ticker", bar_date("date").alias("date"), clean_double("close").alias("close"),
        stamp_instant("extraction_at").alias("at"),
    ).filter(F.col("close").isNotNull())
    per_close = rows.repartition("ticker", "date").groupBy("ticker", "date", "close").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    per_key = per_close.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min(F.struct("first_at", "close")).getField("close").alias("first_close"),
        F.max(F.struct("last_at", "close")).getField("close").alias("last_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.filter(F.col("versions") >= 2)


def backfilled_bars(bars: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Bars that first landed more than ``min_lag_days`` after their date."""
    first = bars.groupBy("ticker", bar_date("date").alias("date")).agg(
        F.min(F.struct(stamp_instant("extraction_at").alias("at"), snapshot_date("extraction_at").alias("local"))).alias("f")
    )
    out = first.select(
        "ticker", "date", F.col("f.at").alias("first_extraction_at"),
        F.datediff(F.col("f.local"), F.col("date")).cast("int").alias("lag_days"),
    )
    return out.filter(F.col("lag_days") > min_lag_days)


def extract_profile(bars: DataFrame) -> DataFrame:
    """Per ticker and snapshot date: rows landed and the first and last bar date covered."""
    return bars.groupBy("ticker", snapshot_date("extraction_at").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(bar_date("date")).alias("first_date"),
        F.max(bar_date("date")).alias("last_date"),
    )


#: Reason codes of failed bar checks, in alphabetical order.
BAR_CHECKS = ("close_missing", "close_out_of_range", "high_below_low", "nonpositive_price")


def bar_check_reasons(bars: DataFrame) -> DataFrame:
    """Add ``reasons``: codes of every failed validity check, sorted (empty when the bar passes)."""
    o, h, lo, c = (clean_double(F.col(x)) for x in ("open", "high", "low", "close"))
    checks = [
        c.isNull(),
        c.isNotNull() & h.isNotNull() & lo.isNotNull() & ((c < lo) | (c > h)),
        h.isNotNull() & lo.isNotNull() & (h < lo),
        F.coalesce(o <= 0, F.lit(False)) | F.coalesce(h <= 0, F.lit(False))
        | F.coalesce(lo <= 0, F.lit(False)) | F.coalesce(c <= 0, F.lit(False)),
    ]
    codes = F.array(*[F.when(chk, F.lit(code)) for chk, code in zip(checks, BAR_CHECKS)])
    return bars.withColumn("reasons", F.array_compact(codes))


def split_valid_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing bars, failing bars with ``reasons``): the quarantine and what goes on to silver."""
    checked = bar_check_reasons(bars)
    failed = F.size("reasons") > 0
    passing = checked.filter(~failed).drop("reasons")
    failing = checked.filter(failed).select("ticker", "date", "extraction_at", "close", "reasons")
    return passing, failing


def snapshot_state(bars: DataFrame, day: str) -> DataFrame:
    """Within one snapshot date, each key's close from its latest-stamped row (ties: larger close)."""
    rows = bars.filter(F.col("extraction_at").startswith(day)).select(
        "ticker", bar_date("date").alias("date"), clean_double("close").alias("close"),
        stamp_instant("extraction_at").alias("at"),
    )
    order = F.struct("at", F.col("close").isNotNull(), F.coalesce("close", F.lit(0.0)))
    return rows.groupBy("ticker", "date").agg(F.max_by("close", order).alias("close"))


def snapshot_diff(bars: DataFrame, day_a: str, day_b: str) -> DataFrame:
    """Bars added, removed or changed (two NULLs equal) from snapshot date A to B."""
    a = snapshot_state(bars, day_a).select("ticker", "date", F.col("close").alias("close_a"), F.lit(True).alias("in_a"))
    b = snapshot_state(bars, day_b).select("ticker", "date", F.col("close").alias("close_b"), F.lit(True).alias("in_b"))
    both = a.join(b, ["ticker", "date"], "full")
    change = (
        F.when(F.col("in_a").isNull(), F.lit("added"))
        .when(F.col("in_b").isNull(), F.lit("removed"))
        .when(~F.col("close_a").eqNullSafe(F.col("close_b")), F.lit("changed"))
    )
    return both.select("ticker", "date", change.alias("change"), "close_a", "close_b").filter(F.col("change").isNotNull())


# Jobs over the landed tables.

def _stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    return monthly_price_stats(price_history(spark, landed_dir))


def build_monthly_price_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly bars, mean, lowest and highest close of every ticker's merged history."""
    return _stats(spark, landed_dir).select("ticker", "month", "bars", "avg_close", "min_close", "max_close")


def build_normalize_monthly_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each ticker's monthly mean close scaled 0-100 between its own extremes."""
    return normalize_monthly_prices(_stats(spark, landed_dir))


def build_price_monthly_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Month-over-month percent change of each ticker's monthly mean close."""
    return price_monthly_changes(_stats(spark, landed_dir))


def build_price_spike_events(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each ticker's monthly moves of at least 15 percent, labelled."""
    return price_spike_events(price_monthly_changes(_stats(spark, landed_dir)))


def build_top_spikes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The twenty largest monthly moves across all tickers."""
    return top_spikes(price_monthly_changes(_stats(spark, landed_dir)))


def build_correlation_vs_benchmark(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each ticker's correlation with the benchmark over shared months."""
    return correlation_vs_benchmark(_stats(spark, landed_dir))


def build_keywords_tracking_price(spark: SparkSession, landed_dir: str, k: int = 10, min_months: int = 24) -> DataFrame:
    """For every ticker, the ``k`` search keywords whose worldwide interest moves most closely with its price."""
    interest = interest_history(spark, landed_dir).filter(F.col("geo") == "")
    per_month = interest.groupBy("keyword", month_start("date").alias("month")).agg(F.avg("interest").alias("interest"))
    closest = closest_series(
        monthly_series(_stats(spark, landed_dir), "ticker", "avg_close", min_months),
        monthly_series(per_month, "keyword", "interest", min_months),
        k, min_months,
    )
    return closest.withColumnsRenamed({"name": "ticker", "candidate": "keyword"})


def build_latest_bars_per_ticker(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The five most recent merged bars of every ticker."""
    return latest_bars(price_history(spark, landed_dir))


def build_forward_fill_daily_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    """A gap-free weekday close per ticker, carrying the last known close forward."""
    return forward_fill_weekdays(price_history(spark, landed_dir))


def build_ticker_coverage_gaps(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Runs of at least five missing weekdays in each ticker's merged history."""
    return coverage_gaps(price_history(spark, landed_dir))


def build_approx_monthly_close_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate monthly median and 90th percentile of each ticker's merged closes."""
    return monthly_close_quantiles(price_history(spark, landed_dir))


def build_price_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Bars whose close was revised between fetches."""
    return price_revisions(read_landed(spark, landed_dir, "price_bars"))


def build_backfilled_bars(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Bars that first landed more than thirty days after their date."""
    return backfilled_bars(read_landed(spark, landed_dir, "price_bars"))


def build_extract_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows and bar-date range of each ticker's snapshot."""
    return extract_profile(read_landed(spark, landed_dir, "price_bars"))


def validate_bars(bars: DataFrame, out_dir: str) -> DataFrame:
    """Write failing bars with reasons to ``out_dir``/quarantine and passing bars to ``out_dir``/passed.

    Returns a scan of the quarantine. Both sides come from one check expression, so
    every input row lands in exactly one of them.
    """
    passing, failing = split_valid_bars(bars)
    failing.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    passing.write.mode("overwrite").parquet(os.path.join(out_dir, "passed"))
    return bars.sparkSession.read.parquet(os.path.join(out_dir, "quarantine"))


def build_price_bar_validation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Routes landed bars to a quarantine (with reasons) or on to silver; returns the quarantine."""
    return validate_bars(read_landed(spark, landed_dir, "price_bars"), fresh_dir(spark, "bar-validation"))


def latest_snapshot_dates(bars: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` latest snapshot dates present, oldest first (a tiny driver-side parameter lookup)."""
    days = bars.select(F.substring("extraction_at", 1, 10).alias("d")).distinct().orderBy(F.col("d").desc()).limit(n)
    return sorted(r["d"] for r in days.collect())


def build_snapshot_diff(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Differences between the two latest price snapshot dates."""
    bars = read_landed(spark, landed_dir, "price_bars")
    days = latest_snapshot_dates(bars, 2)
    a, b = (days[0], days[-1]) if days else ("", "")
    return snapshot_diff(bars, a, b)

