"""Forecasts of search interest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.stamps import month_start
from trendlake.operators.forecast import forecast_errors, forecast_series
from trendlake.plans.histories import interest_history
from trendlake.sources.sinks import stored_table

SERIES = ("keyword", "geo")


def monthly_values(interest: DataFrame) -> DataFrame:
    """Each series' mean interest by month, without partial periods and empty cells; months are numbered from year 0."""
    month = month_start("date")
    known = interest.filter(~F.col("is_partial") & F.col("interest").isNotNull())
    return known.groupBy(*SERIES, (F.year(month) * 12 + F.month(month) - 1).alias("number")).agg(F.avg("interest").alias("value"))


def build_forecast_interest(spark: SparkSession, landed_dir: str, errors: str | None = None) -> DataFrame:
    """Forecasts the next six months of interest for every keyword and region.

    The error on left-out months, beside that of two simple forecasts, is logged and replaces the table at ``errors``.
    """
    values = stored_table(monthly_values(interest_history(spark, landed_dir)), "monthly-interest")
    report = stored_table(forecast_errors(values, SERIES), "forecast-errors", errors)
    logging.getLogger(__name__).info("mean absolute errors on left-out months: %s", report.first().asDict())
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return forecast_series(values, SERIES).select(*SERIES, month.alias("month"), "forecast")
