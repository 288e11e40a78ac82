"""Find, for each monthly series, the series of another set that move most closely with it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.numeric import COEFFICIENT
from trendlake.session import let_workers_import
from trendlake.sources.sinks import stored_table

#: Series of one side that a task compares at a time; two blocks of monthly series take a few MB.
BLOCK_SERIES = 2000
#: Series whose pairs with a block are screened together; the matrices of their pairs stay smaller than the block.
SCREENED_SERIES = 8
#: How far a screened correlation may lie below the k-th best and still win: a rounding step of 4 places, and as much again.
MARGIN = 2e-4


def monthly_series(rows: DataFrame, name: str, value: str, min_months: int) -> DataFrame:
    """One row per series: its months, counted from year 0, and their values.

    Series that can't correlate with any other are left out: shorter ones and constant ones.
    Its size is bounded by the calendar.
    """
    month = (F.year("month") * 12 + F.month("month")).alias("month")
    series = rows.filter(F.col(value).isNotNull()).groupBy(F.col(name).alias("name")).agg(
        F.collect_list(F.struct(month, F.col(value).cast("double").alias("value"))).alias("points")
    )
    values = F.col("points.value")
    varied = (F.size("points") >= min_months) & (F.array_min(values) < F.array_max(values))
    return series.filter(varied).select("name", F.col("points.month").alias("months"), values.alias("values"))


def _grid(series: pd.DataFrame, first: int, last: int) -> np.ndarray:
    """Series by month; NaN where a series has no value."""
    grid = np.full((len(series), last - first + 1), np.nan)
    for row, months, values in zip(grid, series["months"], series["values"]):
        row[np.asarray(months) - first] = values
    return grid


def correlations(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson r of one series with each row of ``others`` over the months both have, and those months' number.

    NaN where either side is constant over these months.
    """
    common = ~np.isnan(one) & ~np.isnan(others)
    months = common.sum(axis=1)
    n = np.maximum(months, 1)[:, None]

    def spread(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.broadcast_to(values, common.shape)
        mean = np.where(common, values, 0).sum(axis=1, keepdims=True) / n
        lowest = np.where(common, values, np.inf).min(axis=1)
        highest = np.where(common, values, -np.inf).max(axis=1)
        return np.where(common, values - mean, 0), lowest < highest

    x, x_varies = spread(one)
    y, y_varies = spread(others)
    varies = x_varies & y_varies
    scale = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    r = (x * y).sum(axis=1) / np.where(varies, scale, 1)
    return np.where(varies, np.clip(r, -1, 1), np.nan), months


def near_closest(some: np.ndarray, others: np.ndarray, k: int, min_months: int) -> np.ndarray:
    """For each row of ``some``, which rows of ``others`` may be among its ``k`` closest, as a matrix of flags.

    Matrix products give the sums over common months of all pairs at once, which is far cheaper than
    :func:`correlations` but rounds differently. So pairs within ``MARGIN`` of the k-th best stay in, and so do pairs
    with a nearly constant side, whose sums cancel out. The result holds every winner and few others.
    """
    x_known, y_known = (~np.isnan(side) * 1.0 for side in (some, others))
    x, y = (np.where(np.isnan(side), 0, side) for side in (some, others))
    with np.errstate(all="ignore"):  # pairs without a result are settled by the comparisons below
        n, sum_x, sum_y = x_known @ y_known.T, x @ y_known.T, x_known @ y.T
        all_x, all_y = n * ((x * x) @ y_known.T), n * (x_known @ (y * y).T)
        spread_x, spread_y = all_x - sum_x * sum_x, all_y - sum_y * sum_y
        r = np.abs(n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
        sure = (spread_x > 1e-8 * all_x) & (spread_y > 1e-8 * all_y) & np.isfinite(r)
    enough = n >= min_months
    r = np.where(enough & sure, r, -1)
    bar = np.partition(r, -k, axis=1)[:, -k, None] if k < len(others) else -1
    return enough & (~sure | (r >= bar - MARGIN))


def closest_series(series: DataFrame, candidates: DataFrame, k: int = 10, min_months: int = 24) -> DataFrame:
    """The ``k`` candidates with the strongest correlation to each series, as (name, rank, candidate, months, corr).

    Both inputs come from :func:`monthly_series`. Every candidate is compared with every series;
    pairs with fewer than ``min_months`` common months or a constant side don't count. ``corr`` is
    rounded half away from zero to 4 places; ranks go by its absolute value, then by candidate.

    Plan: both sides are cut into blocks of bounded size, and each task compares one block with
    another and keeps ``k`` candidates a series, so pairs are neither shuffled nor stored. Matrix products
    screen all pairs of two blocks; only those near the best are worked out one by one.
    """
    let_workers_import(series.sparkSession)
    sides = [stored_table(df, "monthly-series") for df in (series, candidates)]
    n_a, n_b = (1 + side.count() // BLOCK_SERIES for side in sides)
    mine, other = F.pmod(F.xxhash64("name"), F.lit(n_a)), F.pmod(F.xxhash64("name"), F.lit(n_b))
    blocks = sides[0].select(
        "*", F.lit(False).alias("is_candidate"), mine.alias("a"), F.explode(F.sequence(F.lit(0), F.lit(n_b - 1))).alias("b")
    ).unionByName(sides[1].select(
        "*", F.lit(True).alias("is_candidate"), F.explode(F.sequence(F.lit(0), F.lit(n_a - 1))).alias("a"), other.alias("b")
    ))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        targets = block[~block["is_candidate"]]
        rivals = block[block["is_candidate"]].sort_values("name")
        out = [pd.DataFrame({"name": [], "candidate": [], "months": [], "parts": []})]
        if len(targets) and len(rivals):
            first = min(min(m) for m in block["months"])
            last = max(max(m) for m in block["months"])
            names, grid = rivals["name"].to_numpy(), _grid(rivals, first, last)
            own = _grid(targets, first, last)
            for start in range(0, len(own), SCREENED_SERIES):
                some = slice(start, start + SCREENED_SERIES)
                for name, values, near in zip(targets["name"].iloc[some], own[some], near_closest(own[some], grid, k, min_months)):
                    r, months = correlations(values, grid[near])
                    found = np.flatnonzero((months >= min_months) & ~np.isnan(r))
                    parts = np.floor(np.abs(r[found]) * 10_000 + 0.5)
                    best = np.argsort(-parts, kind="stable")[:k]  # equal ones stay in the order of their names
                    rows = found[best]
                    out.append(pd.DataFrame({
                        "name": name, "candidate": names[near][rows], "months": months[rows],
                        "parts": (np.sign(r[rows]) * parts[best]).astype("int64"),
                    }))
        return pd.concat(out)

    best = blocks.groupBy("a", "b").applyInPandas(compare, "name string, candidate string, months int, parts int")
    order = Window.partitionBy("name").orderBy(F.abs("parts").desc(), "candidate")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "name", F.col("rank").cast("int").alias("rank"), "candidate", "months",
        (F.col("parts") / F.lit(10_000)).cast(COEFFICIENT).alias("corr"),
    )
