"""Rounding, means, percent changes and Pearson correlation with exact decimal arithmetic.

Rounding is half away from zero (Spark's ``round``, never ``bround``). Means of integer
columns are rounded from their exact sum and count, and correlations are built from
decimal sums, so a flat series is detected exactly and never divides by zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE = "decimal(18,2)"
COEFFICIENT = "decimal(5,4)"
#: Wide enough to hold a price exactly while summing many of them.
EXACT_PRICE = "decimal(28,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_measure(c: str | Column, places: int = 2, type_: str = MEASURE) -> Column:
    """Round half away from zero and narrow to a measure type.

    A double is first read through its shortest decimal text (1.005 stays 1.005), as
    the decimal cast does, so the rounding acts on the written value.
    """
    c = _col(c)
    return F.round(c.cast(EXACT_PRICE), places).cast(type_)


def mean_of_prices(c: str | Column) -> Column:
    """Aggregate: mean of a double column via exact decimals, rounded to 2 places."""
    return F.round(F.avg(_col(c).cast(EXACT_PRICE)), 2).cast(MEASURE)


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` for integers, rounded half away from zero, exactly; NULL if ``den`` is 0 or NULL.

    ``floor((2|n|·10^p + |d|) / 2|d|)`` is taken with an exact integer division, so no
    intermediate rounding can push a value across a half.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = (F.abs(n) * (2 * 10**places) + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * 2).cast("decimal(38,0)")
    quotient = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    return F.when(d != 0, (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})"))


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Rounded mean of integers from their sum and count; NULL over no values."""
    return rounded_ratio(total, count, places).cast(MEASURE)


def _cents(c: Column) -> Column:
    """A 2-place measure as an integer number of hundredths."""
    return (c.cast(MEASURE) * 100).cast("decimal(38,0)")


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` on 2-place measures, to 2 places.

    The denominator is the signed previous value. NULL if either side is NULL or the
    previous value is 0. Computed on integer hundredths with an exact rounded division,
    so no intermediate scale can move a value across a half.
    """
    cur, prev = _cents(current), _cents(previous)
    return rounded_ratio((cur - prev) * 100, prev, 2).cast(MEASURE)


def scaled_position(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo) * 100`` on 2-place measures, to 2 places; NULL when ``hi == lo``."""
    xc, loc, hic = _cents(x), _cents(lo), _cents(hi)
    return rounded_ratio((xc - loc) * 100, hic - loc, 2).cast(MEASURE)


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from the count and exact decimal sums of x, y, xy, x² and y².

    NULL with fewer than two pairs or a constant side; rounded to 4 places.
    """
    num = n * sxy - sx * sy
    dx = n * sxx - sx * sx
    dy = n * syy - sy * sy
    r = num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double")))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (dx > 0) & (dy > 0), F.round(bounded, 4).cast(COEFFICIENT))


def pair_terms(x: Column, y: Column, prefix: str) -> dict[str, Column]:
    """Per-row terms whose sums feed :func:`pearson_from_sums`; rows missing either side give NULLs."""
    both = x.isNotNull() & y.isNotNull()
    xd = F.when(both, x.cast(MEASURE))
    yd = F.when(both, y.cast(MEASURE))
    return {
        f"{prefix}_n": F.when(both, F.lit(1)).otherwise(F.lit(0)),
        f"{prefix}_x": xd,
        f"{prefix}_y": yd,
        f"{prefix}_xy": xd * yd,
        f"{prefix}_xx": xd * xd,
        f"{prefix}_yy": yd * yd,
    }
