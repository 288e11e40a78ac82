"""Forecasts of many short monthly series by one model that learns from all of them.

A forecast is a weighted sum of what is known about a series: its last value, recent means and the
values a year or two before the month to come. The weights for each number of months ahead are
fitted by least squares over every month of every series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS_AHEAD = 6
#: How much the weights are held to the first guess, in products of tenths; months outweigh it soon.
STEADINESS = 10_000.0
#: Without any month to learn from, a forecast is midway between the last value and the last year's mean.
FIRST_GUESS = (0.5, 0.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0)


def known_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every month of a series and number of months ahead: the ``known`` values and the ``target``, if there is one.

    ``values`` has the keys, ``number`` (of the month, counted on through the years) and ``value``.
    Where a series is too short for a known value, the last year's mean stands in.
    """
    in_time = Window.partitionBy(*keys).orderBy("number")
    at = lambda k: F.first("value").over(in_time.rangeBetween(k, k))
    mean = lambda n: F.avg("value").over(in_time.rangeBetween(1 - n, 0))
    ever = F.avg("value").over(in_time.rangeBetween(Window.unboundedPreceding, 0))

    def known(ahead: int) -> Column:
        year_ago = F.coalesce(at(ahead - 12), mean(12))
        return F.array(F.col("value"), mean(3), mean(6), mean(12), ever, year_ago, F.coalesce(at(-12), mean(12)),
                       F.coalesce(at(ahead - 24), year_ago))

    ahead = [F.struct(F.lit(h).alias("ahead"), known(h).alias("known"), at(h).alias("target")) for h in range(1, MONTHS_AHEAD + 1)]
    rows = values.select(*keys, "number", F.lead("number").over(in_time).isNull().alias("is_last"), F.array(*ahead).alias("ahead"))
    return rows.select(*keys, "number", "is_last", F.inline("ahead"))


def fitted_weights(known: DataFrame) -> np.ndarray:
    """The weights of the known values, one row for each number of months ahead.

    Products are summed in whole tenths, so the sums, and with them the weights, don't depend on the order of rows.
    """
    size = len(FIRST_GUESS)
    tenths = lambda c: F.round(c * 10).cast("long")
    terms = [tenths(F.col("known")[i]) for i in range(size)] + [tenths(F.col("target"))]
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = known.filter(F.col("target").isNotNull()).groupBy("ahead").agg(
        *[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs]
    )
    weights = np.tile(FIRST_GUESS, (MONTHS_AHEAD, 1))
    for row in sums.collect():  # one for each number of months ahead
        products = np.zeros((size, size + 1))
        for i, j in pairs:
            products[i, j] = row[f"p{i}_{j}"]
            if j < size:
                products[j, i] = products[i, j]
        held = products[:, :size] + STEADINESS * np.eye(size)
        weights[row["ahead"] - 1] = np.linalg.solve(held, products[:, size] + STEADINESS * np.array(FIRST_GUESS))
    return weights


def forecast_series(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The next ``MONTHS_AHEAD`` months of every series: keys, ``number`` and ``forecast``, never below 0."""
    known = known_values(values, keys)
    weights = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in fitted_weights(known)])
    parts = F.zip_with("known", weights[F.col("ahead") - 1], lambda value, weight: value * weight)
    total = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    return known.filter("is_last").select(
        *keys, (F.col("number") + F.col("ahead")).alias("number"), F.greatest(total, F.lit(0.0)).alias("forecast")
    )


def forecast_errors(values: DataFrame, keys: Sequence[str], min_months: int = 24) -> DataFrame:
    """Mean absolute errors over each series' last six months, forecast without them, in one row.

    ``model`` is this module's; ``last_value`` repeats a series' last earlier value and ``mean_value`` its
    earlier mean. Series with fewer than ``min_months`` earlier months don't count.
    """
    whole = Window.partitionBy(*keys)
    marked = values.withColumn("left_out", F.col("number") > F.max("number").over(whole) - MONTHS_AHEAD)
    earlier = marked.filter(~F.col("left_out")).drop("left_out")
    simple = earlier.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"), F.max_by("value", "number").alias("last_value"), F.avg("value").alias("mean_value")
    ).filter(F.col("months") >= min_months)
    compared = marked.filter("left_out").join(forecast_series(earlier, keys), [*keys, "number"]).join(simple, list(keys))
    error = lambda c, name: F.avg(F.abs(F.col("value") - F.col(c))).alias(name)
    return compared.agg(
        F.count(F.lit(1)).alias("months"), error("forecast", "model"), error("last_value", "last_value"), error("mean_value", "mean_value")
    )
