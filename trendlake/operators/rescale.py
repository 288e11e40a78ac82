"""Chain-link separately scaled search-interest fetches into one consistently scaled series.

Every fetch of a (keyword, geo) series is scaled to its own maximum (100), so values of
two fetches are not comparable. Consecutive full-history fetches overlap on many dates;
the ratio of their sums over the overlap links the older fetch to the newer one's
scale. Multiplying the links from a fetch up to the newest puts every fetch on the
newest fetch's scale; each date then takes the newest fetch that reported a value for
it. A link with no overlap, or a zero sum, breaks the chain: fetches behind the break
get no scale and contribute nothing.

Plan: values are reduced to one row per (series, fetch, date); the linking join is on
(keyword, geo, date, next fetch), so a popular keyword spreads over its fetches; the
per-series windows run over fetch-level rows (one per fetch), never over values. Both sides of
every join grow with the fetches, so all are merge joins: broadcasts would pass through the driver,
several at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.stamps import bar_date, month_start, stamp_instant
from trendlake.operators.merge import full_history_fetches

SERIES = ("keyword", "geo")


def fetch_values(records: DataFrame, prefix: str = "2015-01-01 ") -> DataFrame:
    """One value per (keyword, geo, fetch stamp, date): the largest reported, NULL if all are NULL."""
    return full_history_fetches(records, prefix).groupBy(
        *SERIES, "extraction_at", bar_date("date").alias("date")
    ).agg(F.max("interest").alias("interest"))


def fetch_links(values: DataFrame) -> DataFrame:
    """Per fetch: its instant, the next newer fetch's stamp and the overlap ratio newer / older."""
    fetches = values.groupBy(*SERIES, "extraction_at").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "at", stamp_instant("extraction_at")
    )
    newer = Window.partitionBy(*SERIES).orderBy("at", "extraction_at")
    fetches = fetches.withColumn("next_stamp", F.lead("extraction_at").over(newer))
    old = values.filter(F.col("interest").isNotNull()).join(
        fetches.select(*SERIES, "extraction_at", "next_stamp").filter(F.col("next_stamp").isNotNull()).hint("merge"),
        [*SERIES, "extraction_at"],
    )
    new = values.filter(F.col("interest").isNotNull()).select(
        *SERIES, F.col("extraction_at").alias("next_stamp"), "date", F.col("interest").alias("next_interest")
    )
    overlap = old.join(new.hint("merge"), [*SERIES, "next_stamp", "date"]).groupBy(*SERIES, "extraction_at").agg(
        F.sum("interest").alias("old_sum"), F.sum("next_interest").alias("new_sum")
    )
    ratio = F.when(F.col("old_sum") > 0, F.col("new_sum").cast("double") / F.col("old_sum"))
    return fetches.join(overlap.hint("merge"), [*SERIES, "extraction_at"], "left").select(
        *SERIES, "extraction_at", "at", "next_stamp", ratio.alias("link_ratio")
    )


def fetch_scales(links: DataFrame) -> DataFrame:
    """Per fetch, the product of links up to the newest fetch (1 for the newest, NULL past a break)."""
    newest_first = Window.partitionBy(*SERIES).orderBy(F.col("at").desc(), F.col("extraction_at").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_newest = F.col("next_stamp").isNull()
    usable = is_newest | (F.col("link_ratio") > 0)
    log_link = F.when(is_newest, F.lit(0.0)).when(F.col("link_ratio") > 0, F.log("link_ratio"))
    broken = F.sum(F.when(usable, 0).otherwise(1)).over(newest_first)
    return links.select(
        *SERIES, "extraction_at", "at",
        F.when(broken == 0, F.exp(F.sum(log_link).over(newest_first))).alias("scale"),
    )


def rescale_chain(records: DataFrame, prefix: str = "2015-01-01 ") -> DataFrame:
    """One consistently scaled value per (keyword, geo, date), on the newest fetch's scale."""
    values = fetch_values(records, prefix)
    scales = fetch_scales(fetch_links(values))
    scaled = values.filter(F.col("interest").isNotNull()).join(scales.hint("merge"), [*SERIES, "extraction_at"]).filter(
        F.col("scale").isNotNull()
    )
    picked = scaled.groupBy(*SERIES, "date").agg(
        F.max_by(F.struct((F.col("interest") * F.col("scale")).alias("v"), "at", "scale"),
                 F.struct("at", "extraction_at")).alias("w"),
        F.count(F.lit(1)).cast("int").alias("fetches"),
    )
    return picked.select(
        *SERIES, "date",
        F.round(F.col("w.v"), 4).alias("interest"),
        F.col("w.at").alias("source_extraction_at"),
        F.col("w.scale").alias("scale_factor"),
        "fetches",
    )


#: Days that a fetch must report of a month for the two to be compared.
FULL_MONTH_DAYS = 28


def rescale_daily(records: DataFrame, monthly: DataFrame, timeframe: str = "today 3-m") -> DataFrame:
    """Put the short daily fetches on the scale of a ``monthly`` history of the same series.

    A fetch is multiplied by the ratio of the history to the fetch's own monthly means, over the
    months that it covers whole. Fetches without such a month, or all zero there, have no known
    scale and give nothing. Each day takes the newest fetch that reported it.
    """
    days = records.filter((F.col("timeframe") == timeframe) & F.col("interest").isNotNull()).groupBy(
        *SERIES, "extraction_at", bar_date("date").alias("date")
    ).agg(F.max("interest").alias("value"))
    means = days.groupBy(*SERIES, "extraction_at", month_start("date").alias("month")).agg(
        F.avg("value").alias("own"), F.count(F.lit(1)).alias("days")
    ).filter(F.col("days") >= FULL_MONTH_DAYS)
    known = monthly.select(*SERIES, F.col("date").alias("month"), F.col("interest").alias("history"))
    sums = means.join(known.hint("merge"), [*SERIES, "month"]).groupBy(*SERIES, "extraction_at").agg(
        F.sum("own").alias("own"), F.sum("history").alias("history")
    )
    scales = sums.filter((F.col("own") > 0) & (F.col("history") > 0)).select(
        *SERIES, "extraction_at", (F.col("history") / F.col("own")).alias("scale")
    )
    scaled = days.join(scales.hint("merge"), [*SERIES, "extraction_at"]).withColumn("at", stamp_instant("extraction_at"))
    newest = F.max_by(F.struct("value", "scale", "at"), F.struct("at", "extraction_at"))
    return scaled.groupBy(*SERIES, "date").agg(newest.alias("w"), F.count(F.lit(1)).cast("int").alias("fetches")).select(
        *SERIES, "date",
        F.round(F.col("w.value") * F.col("w.scale"), 4).alias("interest"),
        F.col("w.at").alias("source_extraction_at"),
        F.col("w.scale").alias("scale_factor"),
        "fetches",
    )


def stitch_fetches(records: DataFrame) -> DataFrame:
    """Monthly histories and daily fetches of every series on one scale; ``period`` is month or day."""
    monthly = rescale_chain(records)
    both = monthly.withColumn("period", F.lit("month")).unionByName(rescale_daily(records, monthly).withColumn("period", F.lit("day")))
    return both.select(*SERIES, "period", "date", "interest", "source_extraction_at", "scale_factor", "fetches")
