"""What each landed snapshot date changes in the merged tables, worked out for many dates at once.

``base`` is the merged table as stored before, ``new`` the rows of the dates to judge. For each date
the state is what the merge gives for everything up to it. The results have a row for each change:
snapshot_date, date (the changed row's) and kind: added, changed or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.stamps import bar_date, snapshot_date, stamp_instant
from trendlake.operators.merge import full_history_fetches

_SERIES = ("keyword", "geo")


def row_changes(base: DataFrame, new: DataFrame, keys: Sequence[str], rank: Column, values: Sequence[str | Column]) -> DataFrame:
    """Changes where the row with the highest ``rank`` wins each key, ties by the larger ``values``, and rows never go.

    ``new`` has a snapshot_date besides the columns of ``base``. A winner with equal values
    changes nothing. The window runs over the rows that landed for a key; only the first row of a day
    can differ from the one before it.
    """
    best = F.struct(rank.alias("rank"), F.struct(*values).alias("state")).alias("best")
    landed = new.select(*keys, F.col("snapshot_date").alias("day"), best)
    before_all = base.select(*keys, F.lit(None).cast("date").alias("day"), best)
    in_time = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("day"))  # a day's rows are peers and get one state
    running = before_all.unionByName(landed).withColumn("state", F.max("best").over(in_time)["state"])
    compared = running.withColumn("before", F.lag("state").over(in_time))
    return compared.where(F.col("day").isNotNull() & ~F.col("state").eqNullSafe(F.col("before"))).select(
        F.col("day").alias("snapshot_date"), "date", F.when(F.col("before").isNull(), "added").otherwise("changed").alias("kind")
    )


def series_changes(base: DataFrame, records: DataFrame) -> DataFrame:
    """Changes where the latest full-history fetch replaces a series of search interest whole.

    ``base`` is the stored interest table with its ``stamp``. Fetches are ranked first; only the rows of
    those that were ever the latest are compared, each with the fetch it replaced.
    """
    values = F.struct("interest", "is_partial").alias("row")
    fetched = full_history_fetches(records).select(*_SERIES, bar_date("date").alias("date"), "interest", "isPartial", F.col("extraction_at").alias("stamp"))
    rows = fetched.groupBy(*_SERIES, "stamp", "date").agg(F.max("interest").alias("interest"), F.bool_or("isPartial").alias("is_partial"))
    rows = rows.select(*_SERIES, "stamp", "date", values).unionByName(base.select(*_SERIES, "stamp", "date", values))

    fetch = F.struct(stamp_instant("stamp").alias("at"), "stamp").alias("fetch")
    latest = fetched.groupBy(*_SERIES, snapshot_date("stamp").alias("day")).agg(F.max(fetch).alias("fetch"))
    known = base.groupBy(*_SERIES).agg(F.max(fetch).alias("fetch")).withColumn("day", F.lit(None).cast("date"))
    in_time = Window.partitionBy(*_SERIES).orderBy(F.asc_nulls_first("day"))
    running = latest.unionByName(known).withColumn("now", F.max("fetch").over(in_time.rowsBetween(Window.unboundedPreceding, 0))["stamp"])
    turns = running.withColumn("before", F.lag("now").over(in_time)).where(F.col("day").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")))
    sides = turns.select(*_SERIES, "day", F.explode(F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("now").alias("stamp")), F.struct(F.lit(False).alias("is_new"), F.col("before").alias("stamp")),
    )).alias("side")).select(*_SERIES, "day", "side.*").where("stamp is not null")
    pairs = rows.join(sides, [*_SERIES, "stamp"]).groupBy(*_SERIES, "day", "date").agg(
        F.max(F.when(F.col("is_new"), F.col("row"))).alias("now"), F.max(F.when(~F.col("is_new"), F.col("row"))).alias("before")
    )
    kind = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("now").eqNullSafe(F.col("before"))).select(F.col("day").alias("snapshot_date"), "date", kind.alias("kind"))


def changes_by_date(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Count each of ``days``' changes and the months they fall into; a day without any has zeros."""
    counts = changes.groupBy("snapshot_date").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("added", "changed", "removed")],
        F.count_distinct(F.trunc("date", "month")).alias("months"),
    )
    return days.join(counts, "snapshot_date", "left").na.fill(0)
