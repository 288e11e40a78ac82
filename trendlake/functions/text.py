"""Event labels and record identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label suffix of a spike event ("vs last month" in Indonesian), as the dashboards show it.
EVENT_SUFFIX = "% vs bulan lalu"
#: Arrows marking a rise and a fall in an event label.
UP_ARROW = "▲"
DOWN_ARROW = "▼"
#: Prefix of gap-free news record numbers.
SCRAP_PREFIX = "SCRAP-"


def first_upper_rest_lower(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased (unlike ``initcap``, blanks do not restart)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def spike_label(name: Column, pct_change: Column, suffix: str = EVENT_SUFFIX) -> Column:
    """``Name ▲ 15.0% vs bulan lalu``: the change is rounded again to one place and shown with one decimal."""
    arrow = F.when(pct_change > 0, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))
    one_place = F.round(F.abs(pct_change), 1).cast("decimal(18,1)").cast("string")
    return F.concat(first_upper_rest_lower(name), F.lit(" "), arrow, F.lit(" "), one_place, F.lit(suffix))


def spike_type(pct_change: Column) -> Column:
    """``spike_up`` for a rise, ``spike_down`` otherwise."""
    return F.when(pct_change > 0, F.lit("spike_up")).otherwise(F.lit("spike_down"))


def scrap_id(number: Column, prefix: str = SCRAP_PREFIX) -> Column:
    """``SCRAP-007``: at least three digits, never truncated (``SCRAP-1000``)."""
    return F.format_string(prefix + "%03d", number)
