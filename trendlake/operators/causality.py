"""Whether a monthly series helps to predict another one beyond that one's own past."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import let_workers_import

#: Months of the past that explain a month.
PAST = 3
#: Terms of the larger fit: a constant, the target's past and the driver's past.
TERMS = 1 + 2 * PAST


def _beta_share(a: float, b: float, x: float, rest: float) -> float:
    """The regularised incomplete beta function at ``x``, where ``rest`` is 1 - x, by its series of positive terms."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, rest, x)
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    term = total = math.exp(a * math.log(x) + b * math.log(rest) + scale) / a
    k = 0
    while term > total * 1e-17:
        term *= x * (a + b + k) / (a + 1 + k)
        total += term
        k += 1
    return total


def f_tail(f: float, d1: int, d2: int) -> float:
    """The probability that an F-distributed variable with ``d1`` and ``d2`` degrees of freedom exceeds ``f``."""
    whole = d2 + d1 * f
    return _beta_share(d2 / 2, d1 / 2, d2 / whole, d1 * f / whole)


def squared_errors(columns: list[list[int]]) -> tuple[Fraction, Fraction] | None:
    """Squared errors of two least-squares fits of the last column: by the first ``PAST + 1``, and by all others.

    None if the others are linearly dependent. Eliminating one term after the other from the
    matrix of products leaves the error in its last entry; whole numbers keep it exact.
    """
    values = np.array(columns, dtype=object)
    left = [[Fraction(v) for v in row] for row in values @ values.T]
    own_past = None
    for k in range(TERMS):
        if k == PAST + 1:
            own_past = left[-1][-1]
        if left[k][k] == 0:
            return None
        for i in range(k + 1, TERMS + 1):
            share = left[i][k] / left[k][k]
            left[i] = [a - share * b for a, b in zip(left[i], left[k])]
    return own_past, left[-1][-1]


def causality(target: Mapping[int, int], driver: Mapping[int, int]) -> tuple[int, float | None, float | None]:
    """The months used, the F statistic and its p-value; series map a month's number to a whole value."""
    back = range(1, PAST + 1)
    months = [m for m in target if all(m - k in target and m - k in driver for k in back)]
    if len(months) <= TERMS:
        return len(months), None, None
    past = [[series[m - k] for m in months] for series in (target, driver) for k in back]
    errors = squared_errors([[1] * len(months), *past, [target[m] for m in months]])
    if errors is None or errors[1] == 0:
        return len(months), None, None
    free = len(months) - TERMS
    f = float((errors[0] - errors[1]) * free / (errors[1] * PAST))
    return len(months), f, f_tail(f, PAST, free)


def causality_both_ways(months: DataFrame, key: str, first: str, second: str) -> DataFrame:
    """Per key, whether ``first`` helps to predict ``second``, and the reverse: two rows each.

    ``months`` has a date ``month`` and two decimal measures with 2 places. A key whose measures are
    all NULL keeps its rows, with ``n`` 0. A group is one key's months, so the calendar bounds it.
    """
    let_workers_import(months.sparkSession)
    number = (F.year("month") * 12 + F.month("month")).alias("number")

    def test(group: pd.DataFrame) -> pd.DataFrame:
        a, b = (
            {int(m): int(v.scaleb(2)) for m, v in zip(group["number"], group[c]) if v is not None} for c in ("a", "b")
        )
        rows = [(f"{first}_to_{second}", *causality(b, a)), (f"{second}_to_{first}", *causality(a, b))]
        out = pd.DataFrame(rows, columns=["direction", "n", "f_stat", "p_value"])
        return out.astype({"f_stat": "float64", "p_value": "float64"}).assign(**{key: group[key].iloc[0]})

    result = months.select(key, number, F.col(first).alias("a"), F.col(second).alias("b")).groupBy(key).applyInPandas(
        test, f"{key} long, direction string, n int, f_stat double, p_value double"
    )
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return result.select(key, "direction", "n", known("f_stat"), known("p_value"))
