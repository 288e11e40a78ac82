"""Research on all topics at once: what follows price spikes, and what predicts what."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.causality import causality_both_ways
from trendlake.operators.medians import count_mean_median
from trendlake.plans.histories import interest_history, price_history
from trendlake.plans.panel import event_impact
from trendlake.plans.topics import TOPIC_METRICS, build_monthly_panel_by_topic, topic_interest_months, topic_price_months
from trendlake.session import read_landed
from trendlake.sources.sinks import stored_table

SPIKE_TYPES = ("spike_up", "spike_down", "none")
REACTIONS = {m: TOPIC_METRICS[m] for m in ("google_all", "wiki_views")}
MONTHS_AFTER = 6


def changes_after(panel: DataFrame, metrics: Mapping[str, str] = REACTIONS, months: int = MONTHS_AFTER,
                  labels: Sequence[str] = ()) -> DataFrame:
    """For every panel row, each metric's percent change from the month before to 0..``months`` months later.

    Months are those of the calendar. A change that lacks either month, or starts from 0, is left out.
    ``labels`` are further columns of the panel that its changes keep.
    """
    in_time = Window.partitionBy("topic_id").orderBy("number")
    value = lambda c, k: F.first(c).over(in_time.rangeBetween(k, k))
    change = lambda c, k: F.when(value(c, -1) != 0, (value(c, k) - value(c, -1)).cast("double") / value(c, -1).cast("double") * 100)
    changes = [
        F.struct(F.lit(metric).alias("metric"), F.lit(k).alias("months_after"), change(c, k).alias("change"))
        for metric, c in metrics.items() for k in range(months + 1)
    ]
    numbered = panel.withColumn("number", F.year("month") * 12 + F.month("month"))
    rows = numbered.select("topic_id", "month", *labels, F.array(*changes).alias("changes"))
    return rows.select("topic_id", "month", *labels, F.inline("changes")).filter(F.col("change").isNotNull())


def impact_of_price_spikes(panel: DataFrame, events: DataFrame) -> DataFrame:
    """How interest and pageviews moved after months with a price spike up, one down, and none.

    One row per kind of month, metric and number of months after; a kind without changes has ``changes`` 0.

    Plan: months get their kind before they are repeated for every change, so only panel rows are joined. The changes
    are stored, as their median takes several passes over them.
    """
    spikes = events.filter(F.col("metric") == "oil_price").select("topic_id", "month", "event_type")
    starts = panel.join(spikes, ["topic_id", "month"], "left").fillna("none", ["event_type"])
    keys = ["event_type", "metric", "months_after"]
    changes = stored_table(changes_after(starts, labels=["event_type"]).select(*keys, "change"), "changes-after-spikes")
    every = panel.sparkSession.range(1)
    for name, values in zip(keys, (SPIKE_TYPES, tuple(REACTIONS), range(MONTHS_AFTER + 1))):
        every = every.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    return every.join(count_mean_median(changes, keys, "change"), keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).cast("long").alias("changes"),
        F.col("mean").alias("mean_change"), F.col("median").alias("median_change"),
    )


def price_interest_causality(topics: DataFrame, prices: DataFrame, interest: DataFrame) -> DataFrame:
    """For every topic, whether past prices help to predict interest beyond its own past, and the reverse."""
    on = ["topic_id", "month"]
    p = topic_price_months(topics, prices).select(*on, F.col("oil_avg_usd").alias("price"))
    i = topic_interest_months(topics, interest).select(*on, F.col("interest_all").alias("interest"))
    months = topics.select("topic_id").join(p.join(i, on, "full"), "topic_id", "left")
    return causality_both_ways(months, "topic_id", "price", "interest")


def build_impact_of_price_spikes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How search interest and pageviews move in the six months after price spikes, over all topics."""
    panel = stored_table(build_monthly_panel_by_topic(spark, landed_dir), "topic-panel")
    return impact_of_price_spikes(panel, event_impact(panel, {"oil_price": "oil_avg_usd"}, keys=("topic_id",), ids=()))


def build_price_interest_causality(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Tests every topic for prices that lead search interest, and for interest that leads prices."""
    return price_interest_causality(
        read_landed(spark, landed_dir, "topics"), price_history(spark, landed_dir), interest_history(spark, landed_dir)
    )
