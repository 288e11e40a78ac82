"""Monthly figures as they stood at chosen moments, from histories that keep every version of a row.

A version is a row with ``valid_from`` and ``valid_to``, the instants between which it was current
(``valid_to`` is NULL for the current one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.numeric import EXACT_PRICE
from trendlake.functions.stamps import month_start


def monthly_moves(versions: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """By how much each month's ``total`` and ``values`` (non-NULL ones) moved at each instant ``at``."""
    amount = F.coalesce(F.col(value).cast(EXACT_PRICE), F.lit(0).cast(EXACT_PRICE))
    one = F.when(F.col(value).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    moves = F.array(
        F.struct(F.col("valid_from").alias("at"), amount.alias("total"), one.alias("values")),
        F.struct(F.col("valid_to").alias("at"), (-amount).alias("total"), (-one).alias("values")),
    )
    return versions.select(*keys, month_start("date").alias("month"), F.inline(moves)).filter(F.col("at").isNotNull()).groupBy(
        *keys, "month", "at"
    ).agg(F.sum("total").alias("total"), F.sum("values").alias("values"))


def totals_at(versions: DataFrame, moments: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each month's ``total`` and number of ``values`` as they stood at the ``moments`` (keys, month, at).

    Plan: versions become moves of a running total, so one window over a month's moves and
    moments serves all moments, however many ask for the same month.
    """
    moves = monthly_moves(versions, keys, value).withColumn("asked", F.lit(False))
    asked = moments.select(*keys, "month", "at").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy(*keys, "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in ("total", "values")]
    rows = moves.unionByName(asked, allowMissingColumns=True)
    return rows.select(*keys, "month", "at", "asked", *running).filter("asked").drop("asked")


def months_present(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The spans of time in which each month had any row; spans that touch are joined."""
    month = [*keys, "month"]
    spans = versions.select(*keys, month_start("date").alias("month"), "valid_from", "valid_to").distinct()
    in_time = Window.partitionBy(*month).orderBy("valid_from")
    # The latest end so far, where an open end counts as the latest of all.
    open_end = F.max(F.col("valid_to").isNull()).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    last_end = F.max("valid_to").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.coalesce(open_end, F.lit(False)) | (F.col("valid_from") <= last_end), 0).otherwise(1)
    numbered = spans.withColumn("_starts", starts).withColumn("_span", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*month, "_span").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~F.bool_or(F.col("valid_to").isNull()), F.max("valid_to")).alias("valid_to"),
    )
    return joined.drop("_span")
