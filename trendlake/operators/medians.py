"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranks are estimated to 1 in this many rows.
RANK_ACCURACY = 10_000


def count_mean_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: the ``count`` of non-NULL doubles, their ``mean`` and their exact ``median``.

    The median of an even number of values is the mean of the middle two.

    Plan: a sketch gives two values that surely enclose the median. Everything below is only counted, and just the
    distinct values between them, under a hundredth of the rows, are put in order. So no
    task holds a whole group.
    """
    rows = rows.filter(F.col(value).isNotNull())
    slack = 20 / RANK_ACCURACY
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
        F.percentile_approx(value, [0.5 - slack, 0.5 + slack], RANK_ACCURACY).alias("_near"),
    )
    low, high = F.col("_near")[0], F.col("_near")[1]
    middle = rows.join(stats.select(*keys, "_near"), list(keys)).filter(F.col(value) <= high)
    counts = middle.groupBy(*keys, F.when(F.col(value) >= low, F.col(value)).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    ranked = counts.withColumn("_upto", upto).join(stats.select(*keys, "count"), list(keys))
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_v")))
    medians = ranked.groupBy(*keys).agg(
        ((at(F.floor((F.col("count") + 1) / 2)) + at(F.floor(F.col("count") / 2) + 1)) / 2).alias("median")
    )
    return stats.drop("_near").join(medians, list(keys))
