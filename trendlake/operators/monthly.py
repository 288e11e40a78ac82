"""Monthly aggregates and the calendar dimension.

Raw rows shrink here, through partial aggregation on (keys, month), before any join or
window: a monthly series holds at most twelve rows a year whatever the landing volume.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    iso_day_of_week,
    month_name,
)
from trendlake.functions.numeric import exact_mean, mean_of_prices, round_measure
from trendlake.functions.stamps import month_start


def slug(text: str) -> str:
    """Column-name form of a keyword: lower case, runs of other characters as one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


def date_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with calendar attributes.

    ``day_of_week`` is 1 (Monday) to 7, weekends are days 6 and 7, and ``month_name`` is
    the English name blank-padded to 9 characters.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(max(days, 0)).select(d.alias("date"))
    dow = iso_day_of_week(F.col("date"))
    return base.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        month_name(F.col("date")).alias("month_name"),
        F.quarter("date").alias("quarter"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def calendar_months(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The dimension's first days of month, keyed by ``month`` (a date), for joins with monthly facts.

    Its size is fixed by the span (twelve rows a year), so it is safe to broadcast.
    """
    days = date_dimension(spark, start, end)
    return F.broadcast(
        days.filter(F.dayofmonth("date") == 1).select(
            F.col("date").alias("month"), "year", "quarter", "month_name"
        )
    )


def monthly_price_stats(history: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Per key and month: count, mean, minimum and maximum of non-NULL closes, to cents.

    A month whose closes are all NULL keeps its row, with ``bars`` 0 and NULL measures.
    The mean is taken over exact decimals so it does not depend on partitioning.
    """
    return history.groupBy(*keys, month_start("date").alias("month")).agg(
        F.count("close").alias("bars"),
        mean_of_prices("close").alias("avg_close"),
        round_measure(F.min("close")).alias("min_close"),
        round_measure(F.max("close")).alias("max_close"),
    )


def monthly_interest(
    series: DataFrame,
    keywords: Sequence[str] = (),
    keys: Sequence[str] = (),
    all_name: str = "interest_all",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per key and month: mean interest over all rows, plus one mean per named keyword.

    The overall mean is of rows, whatever their keyword; NULL interest is ignored. Each
    mean is rounded half away from zero from its exact sum and count.
    """
    names = list(names) if names is not None else [slug(k) for k in keywords]
    aggs = [F.sum("interest").alias("_s0"), F.count("interest").alias("_n0")]
    for i, kw in enumerate(keywords, start=1):
        hit = F.when(F.col("keyword") == F.lit(kw), F.col("interest"))
        aggs += [F.sum(hit).alias(f"_s{i}"), F.count(hit).alias(f"_n{i}")]
    sums = series.groupBy(*keys, month_start("date").alias("month")).agg(*aggs)
    means = [exact_mean(F.col("_s0"), F.col("_n0")).alias(all_name)]
    means += [exact_mean(F.col(f"_s{i}"), F.col(f"_n{i}")).alias(name) for i, name in enumerate(names, start=1)]
    return sums.select(*keys, "month", *means)


def monthly_views(views: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and month: reported items, total views and their mean to 2 places."""
    sums = views.groupBy(*keys, month_start("date").alias("month")).agg(
        F.count("views").alias("items"),
        F.sum("views").alias("views_total"),
    )
    return sums.withColumn("views_avg", exact_mean(F.col("views_total"), F.col("items")))


def interest_sums(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and month, the sum and count of non-NULL interest (partial state for later means)."""
    return series.groupBy(*keys, month_start("date").alias("month")).agg(
        F.sum("interest").alias("interest_sum"), F.count("interest").alias("interest_n")
    )

