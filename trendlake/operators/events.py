"""Spike events: reshape measures to rows, keep large moves and label them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.numeric import MEASURE, percent_change
from trendlake.functions.text import spike_label, spike_type

DEFAULT_THRESHOLD = 15


def stack_metrics(df: DataFrame, ids: Sequence[str], metrics: Mapping[str, str], prev_prefix: str = "prev_") -> DataFrame:
    """One row per input row and metric: ``metric``, ``current_value``, ``prev_value``, ``pct_change``.

    ``metrics`` maps a metric name to its source column; ``prev_<column>`` must exist.
    One pass with ``inline``, instead of a union that would repeat the upstream plan.
    """
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(src).cast(MEASURE).alias("current_value"),
            F.col(f"{prev_prefix}{src}").cast(MEASURE).alias("prev_value"),
        )
        for name, src in metrics.items()
    ]
    stacked = df.select(*ids, F.inline(F.array(*structs)))
    return stacked.withColumn("pct_change", percent_change(F.col("current_value"), F.col("prev_value")))


def threshold_events(changes: DataFrame, threshold: float = DEFAULT_THRESHOLD, change: str = "pct_change") -> DataFrame:
    """Rows whose non-NULL rounded change is at least ``threshold`` in absolute value, typed up or down."""
    c = F.col(change)
    return changes.filter(c.isNotNull() & (F.abs(c) >= F.lit(threshold))).withColumn("event_type", spike_type(c))


def label_events(events: DataFrame, name: str = "metric", change: str = "pct_change") -> DataFrame:
    """Add ``event_label`` from the metric name and its change."""
    return events.withColumn("event_label", spike_label(F.col(name), F.col(change)))
