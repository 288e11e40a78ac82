"""Gap-free numbering in a total order without sending a whole group through one task.

``row_number`` over ``Window.partitionBy(group)`` puts every row of a group into one task, which
breaks when one search query holds a quarter of all records. Here all rows are cut into slices of
about equal size, at positions that Spark samples from the order itself. Rows are numbered within their
slice, and the number of the group's rows in earlier slices is added, from a table of one row for
each group in a slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import fresh_dir


def in_slices(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Store the rows, range-partitioned by ``groups`` and ``order``, and return them with their ``_slice``.

    Being stored, a row has the same slice however often and with whatever partitioning it is read.
    """
    path = fresh_dir(df.sparkSession, "slices")
    df.repartitionByRange(*groups, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def gap_free_numbers(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "seq") -> DataFrame:
    """Add ``out``: 1, 2, ... within each group following the columns ``order``, which must be unique per group."""
    sliced = in_slices(df, groups, order)
    numbered = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order)))
    counts = sliced.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_slice", *groups]
    offsets = counts.select(
        *[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    same = reduce(Column.__and__, [numbered[k].eqNullSafe(offsets[f"_of{i}"]) for i, k in enumerate(keys)])
    return (
        numbered.join(offsets, same)
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_offset", "_local", "_slice", *[f"_of{i}" for i in range(len(keys))])
    )
