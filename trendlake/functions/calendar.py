"""Calendar attributes of the date dimension, independent of the JVM locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English month names, January to December; the dimension pads them to 9 characters.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_NAME_WIDTH = 9
#: The calendar dimension's default span, both ends included.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2050-12-31"


def month_name(d: Column) -> Column:
    """Blank-padded English month name, 9 characters wide."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.rpad(F.element_at(names, F.month(d)), MONTH_NAME_WIDTH, " ")


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(d) + 1


def is_weekday(d: Column) -> Column:
    """True for Monday to Friday."""
    return F.weekday(d) < 5


def weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 (a Monday) up to, not including, ``d``."""
    days = F.datediff(d, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    return (weeks * 5 + F.least(rest, F.lit(5))).cast("long")


def next_weekday(d: Column) -> Column:
    """The first Monday-to-Friday date strictly after ``d``."""
    nxt = F.date_add(d, 1)
    wd = F.weekday(nxt)
    return F.when(wd == 5, F.date_add(nxt, 2)).when(wd == 6, F.date_add(nxt, 1)).otherwise(nxt)


def previous_weekday(d: Column) -> Column:
    """The last Monday-to-Friday date strictly before ``d``."""
    prv = F.date_sub(d, 1)
    wd = F.weekday(prv)
    return F.when(wd == 5, F.date_sub(prv, 1)).when(wd == 6, F.date_sub(prv, 2)).otherwise(prv)
