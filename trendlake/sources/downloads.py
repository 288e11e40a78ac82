"""Wide price downloads: tables with a column for each pair of field and ticker.

A download's first lines are its header. The line that begins with ``Price`` names each column's
field, the one that begins with ``Ticker`` its ticker; a line that only says ``Date`` may follow.
Every other line holds a date and the cells of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.numeric import clean_double

HEADER_LABELS = ("Price", "Ticker", "Date")
PRICE_FIELDS = ("Open", "High", "Low", "Close")


def flatten_downloads(lines: DataFrame) -> DataFrame:
    """Flat bars, one per download, ticker and date with a filled cell.

    ``lines`` holds a row for each line of a download, in any order: ``extraction_at``, the
    download's stamp, and ``cells``, an array of text. Columns may come in any order; fields other
    than prices and volume are left out. Empty, NaN and unreadable cells give NULL.

    The header is one row a download. Empty cells go before the shuffle, so a wide table with
    many tickers costs no more than the bars it holds.
    """
    label = F.col("cells")[0]
    header = lines.filter(label.isin("Price", "Ticker")).groupBy("extraction_at").agg(
        F.max(F.when(label == "Price", F.col("cells"))).alias("fields"),
        F.max(F.when(label == "Ticker", F.col("cells"))).alias("tickers"),
    )
    days = lines.filter(~label.isin(*HEADER_LABELS)).join(header, "extraction_at")
    columns = F.arrays_zip("fields", "tickers", "cells")
    cells = days.select("extraction_at", F.to_date(F.substring(label, 1, 10)).alias("date"), F.explode(columns).alias("c"))
    field, text = F.col("c.fields"), F.col("c.cells")
    price = F.when(field.isin(*PRICE_FIELDS), clean_double(text.try_cast("double")))
    volume = F.when(field == "Volume", text.try_cast("decimal(20,0)").try_cast("bigint"))
    filled = cells.select(
        "extraction_at", F.col("c.tickers").alias("ticker"), "date", field.alias("field"),
        price.alias("price"), volume.alias("volume"),
    ).filter(F.col("price").isNotNull() | F.col("volume").isNotNull())
    return filled.groupBy("extraction_at", "ticker", "date").agg(
        *[F.max(F.when(F.col("field") == f, F.col("price"))).alias(f.lower()) for f in PRICE_FIELDS],
        F.max("volume").alias("volume"),
    )
