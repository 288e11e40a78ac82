"""Column shaping and row selection used by the landing and extract jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stamp_lineage(df: DataFrame, extraction_at: str, **tags: str) -> DataFrame:
    """Add the run's logical time as ``extraction_at`` (an ISO string) and constant tags.

    The stamp is a job argument, never the wall clock, so a rerun writes identical rows.
    """
    return df.withColumns({"extraction_at": F.lit(extraction_at), **{k: F.lit(v) for k, v in tags.items()}})


def conform_columns(df: DataFrame, renames: Mapping[str, str] = {}, drop: Sequence[str] = ()) -> DataFrame:
    """One aliased ``select``: rename a column only when its target is absent, drop optional ones.

    Column names are compared exactly (``Date`` and ``date`` count as different here),
    and dropped names that are absent are ignored.
    """
    present = set(df.columns)
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        target = renames.get(c)
        name = target if target and target not in present else c
        cols.append(F.col(f"`{c}`").alias(name))
    return df.select(*cols)


def select_series(df: DataFrame, column: str, values: Sequence[str], start: str | None = None,
                  end: str | None = None, time: str = "date") -> DataFrame:
    """Rows of the named series, optionally within a date range (both ends included); pushed to the scan."""
    cond = F.col(column).isin(*values)
    if start is not None:
        cond = cond & (F.col(time) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(time) < F.date_add(F.lit(end).cast("date"), 1))
    return df.filter(cond)


def trailing_years(df: DataFrame, time: str, years: int = 20, keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose year is greater than the series' own last year minus ``years``.

    The window is anchored on the data, not on today: the last year per key is a small
    aggregate joined back on the keys.
    """
    if not keys:
        # One series: its last year is a one-row aggregate, broadcast on a constant key.
        last_year = df.agg(F.max(F.year(time)).alias("_y")).withColumn("_one", F.lit(1))
        tagged = df.withColumn("_one", F.lit(1))
        joined = tagged.join(F.broadcast(last_year), "_one")
        return joined.filter(F.year(time) > F.col("_y") - years).drop("_y", "_one")
    last = df.groupBy(*keys).agg(F.max(F.year(time)).alias("_y"))
    return df.join(last, list(keys)).filter(F.year(time) > F.col("_y") - years).drop("_y")


def require_text(df: DataFrame, column: str = "title") -> DataFrame:
    """Drop rows whose text is NULL or empty; blank-only text stays."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != ""))


def align_series(long: DataFrame, time: str, name: str, value: str, names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long (time, name, value) rows to one column per listed name, NULL in the holes.

    A single pivot on (keys, time) replaces N - 1 outer joins; a listed name without any
    row gives an all-NULL column. Input must hold one value per key, time and name; the
    largest is kept otherwise.
    """
    wide = long.groupBy(*keys, time).pivot(name, list(names)).agg(F.max(value))
    return wide.select(*keys, time, *[F.col(f"`{n}`") for n in names])


def edge_rows(df: DataFrame, time: str, n: int = 5, last: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """The first (or last) ``n`` rows of each series by ``time``, with their 1-based ``position``."""
    order = F.col(time).desc() if last else F.col(time).asc()
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    if not keys:
        top = df.orderBy(order).limit(n)
        return top.withColumn("position", F.row_number().over(w))
    return df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
