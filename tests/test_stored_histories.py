"""Stored histories: reports by topic read them without shuffling them, and one series without reading the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators.monthly import interest_sums, monthly_price_stats, monthly_views
from trendlake.plans import topics
from trendlake.plans.histories import merged_histories, store_histories, view_series
from trendlake.sources.sinks import bucketed_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_panel_from_stored_histories(spark, small_dir):
    report = {r.table_name: (r.series, r.row_count) for r in store_histories(spark, small_dir, "histories_test").collect()}
    landed, stored = (merged_histories(spark, small_dir, database) for database in (None, "histories_test"))
    for (series, rows), df, keys in zip(report.values(), landed, (["ticker"], ["keyword", "geo"], ["article"])):
        assert (series, rows) == (df.select(*keys).distinct().count(), df.count())
    prices, interest, views = stored
    for monthly in (monthly_price_stats(prices), interest_sums(interest, ("keyword", "geo")), monthly_views(view_series(views), ("article",))):
        assert "Exchange" not in _plan(monthly)
    got = topics.build_monthly_panel_by_topic(spark, small_dir, "histories_test")
    want = topics.build_monthly_panel_by_topic(spark, small_dir)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reading_one_series_skips_most_rows(spark):
    rows = spark.range(60_000).select(F.concat(F.lit("s"), F.col("id") % 600).alias("name"), F.col("id").alias("value"))
    table = bucketed_table(rows, "histories_test.series", ["name"], ["value"], buckets=2, row_group_rows=1000)
    one = table.filter("name = 's7'")
    assert one.count() == 100
    physical = one._jdf.queryExecution().executedPlan()
    physical.executeCollect()
    scan = physical.collectLeaves().head()
    assert 100 <= scan.metrics().apply("numOutputRows").value() <= 2000


def test_replacing_a_table_may_read_it(spark):
    old = bucketed_table(spark.range(9).withColumn("v", F.lit("a")), "histories_test.again", ["id"])
    assert bucketed_table(old.filter("id > 3"), "histories_test.again", ["id"]).count() == 5
