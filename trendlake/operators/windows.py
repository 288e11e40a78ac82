"""Window operators over monthly series.

All windows partition by the series ``keys``. With no keys a window covers one series,
which is safe only because the inputs are monthly aggregates bounded by the calendar
(at most twelve rows a year); they never run over raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.numeric import MEASURE, pair_terms, pearson_from_sums, percent_change, scaled_position


def _series(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def minmax_normalize(df: DataFrame, columns: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``(x - min) / (max - min) * 100`` to 2 places for each ``{source: target}``.

    Minimum and maximum are over the whole series; NULL for a flat series or a NULL value.
    """
    w = _series(keys)
    bounds = {}
    for i, src in enumerate(columns):
        bounds[f"_lo{i}"] = F.min(F.col(src).cast(MEASURE)).over(w)
        bounds[f"_hi{i}"] = F.max(F.col(src).cast(MEASURE)).over(w)
    out = df.withColumns(bounds)
    scaled = {
        target: scaled_position(F.col(src), F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        for i, (src, target) in enumerate(columns.items())
    }
    return out.withColumns(scaled).drop(*bounds)


def previous_values(df: DataFrame, time: str, columns: Sequence[str], keys: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """The previous row's value of each column (rows, not calendar steps; NULLs not skipped)."""
    w = Window.partitionBy(*keys).orderBy(time) if keys else Window.orderBy(time)
    return df.withColumns({f"{prefix}{c}": F.lag(F.col(c)).over(w) for c in columns})


def with_percent_change(df: DataFrame, current: str, previous: str, target: str = "pct_change") -> DataFrame:
    """Add the exact rounded percent change of ``current`` against ``previous``."""
    return df.withColumn(target, percent_change(F.col(current), F.col(previous)))


def rolling_correlation(
    df: DataFrame,
    time: str,
    anchor: str,
    others: Mapping[str, str],
    windows: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pearson r of ``anchor`` with each ``{source: target}`` over the last 3, 6, ... rows.

    Returns keys, time, window_months and the targets, one row for each of ``windows``. A window's
    sums over pairs without a NULL are the running sums at its last row less those before its first.
    The sums are exact decimals, so nothing is lost, and one pass over the series serves all widths.
    """
    order = Window.partitionBy(*keys).orderBy(time) if keys else Window.orderBy(time)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    terms = {target: pair_terms(F.col(anchor), F.col(src), target) for src, target in others.items()}
    sums = [F.coalesce(F.sum(v).over(so_far), F.lit(0)).alias(name) for pair in terms.values() for name, v in pair.items()]
    running = df.select(*keys, time, F.struct(*sums).alias("upto"))
    framed = running.select(*keys, time, "upto", *[F.lag("upto", w).over(order).alias(f"before_{w}") for w in windows])

    def within(name: str, w: int) -> Column:
        return F.col("upto")[name] - F.coalesce(F.col(f"before_{w}")[name], F.lit(0))

    rows = [
        F.struct(F.lit(w).cast("int").alias("window_months"),
                 *[pearson_from_sums(*(within(name, w) for name in pair)).alias(target) for target, pair in terms.items()])
        for w in windows
    ]
    return framed.select(*keys, time, F.inline(F.array(*rows)))
