"""Sinks: dated Parquet snapshots, whole-table replacement, CSV extracts and JDBC tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.stamps import snapshot_date
from trendlake.session import fresh_dir, path_exists

#: Read-side NULL marker that never occurs in text, so an empty quoted field stays ''
#: while an empty unquoted field (how NULL is written) still reads as NULL.
NULL_SENTINEL = "\u0000"
#: Parquet layout of bronze snapshots: zstd pages, row groups of 100,000 rows.
SNAPSHOT_COMPRESSION = "zstd"
SNAPSHOT_ROW_GROUP_ROWS = 100_000


def write_snapshots(
    df: DataFrame,
    path: str,
    compression: str = SNAPSHOT_COMPRESSION,
    row_group_rows: int = SNAPSHOT_ROW_GROUP_ROWS,
    on_empty: str = "skip",
) -> int:
    """Write ``df`` as a Parquet dataset partitioned by ``snapshot_date``; return the rows written.

    Dynamic partition overwrite replaces exactly the snapshot dates present in ``df`` and
    leaves every other date intact, so a rerun is idempotent. An empty input writes
    nothing (``on_empty="skip"``) or raises (``on_empty="error"``).
    """
    if "snapshot_date" not in df.columns:
        df = df.withColumn("snapshot_date", snapshot_date("extraction_at"))
    if df.isEmpty():
        if on_empty == "error":
            raise ValueError(f"no rows to write to {path}")
        return 0
    obs = Observation("snapshot_rows")
    # Each task gets a few whole dates, so files stay few; adaptive execution splits a date
    # that holds a large share of the rows over several tasks.
    # Counted above the exchange, so a map task that runs again is not counted twice.
    counted = df.hint("rebalance", "snapshot_date").observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counted.sortWithinPartitions("snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Scan exactly one snapshot date of a dataset; raise, naming the date, if it is absent."""
    part = os.path.join(path, f"snapshot_date={day}")
    try:
        df = spark.read.option("basePath", path).parquet(part)
    except Exception as exc:
        raise FileNotFoundError(f"snapshot {day} not found under {path}") from exc
    return df


def replace_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Replace a Parquet table whole; return a scan of what was written and its row count.

    Rows are counted as they are written. Reading back the written table cuts the
    lineage, so later steps read the stored table rather than recomputing it.
    """
    obs = Observation(f"rows:{path}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if sort_by:
        counted = counted.sortWithinPartitions(*sort_by)
    counted.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def stored_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it.

    Without a path the table gets a new folder under the shared one.
    """
    return replace_table(df, path or fresh_dir(df.sparkSession, name))[0]


def export_csv(df: DataFrame, path: str) -> int:
    """Write a CSV folder with a header, overwriting; return the rows written (0 writes nothing).

    Quotes are doubled and blanks kept, so titles with commas, quotes, newlines or outer
    blanks read back unchanged with :func:`read_csv`.
    """
    if df.isEmpty():
        return 0
    obs = Observation("csv_rows")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_SENTINEL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a relational table whole with the frame's rows."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def materialize_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace the catalog table ``name`` with the frame and return a scan of it.

    The rows are written to a new folder below ``root`` (by default the shared folder) before the
    table is pointed at it. So the frame may read the table it replaces, readers never see half a
    table, and a run that stops while writing leaves the old one as it was. Folders of
    earlier versions stay until the storage's own retention removes them.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}" if root else fresh_dir(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    known = spark.catalog.tableExists(name)
    if known and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        if known:
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def bucketed_table(df: DataFrame, name: str, by: Sequence[str], sort_by: Sequence[str] = (), buckets: int | None = None,
                   row_group_rows: int = SNAPSHOT_ROW_GROUP_ROWS) -> DataFrame:
    """Replace the catalog table ``name`` with the frame, clustered by its series, and return a scan of it.

    Series, named by the columns ``by``, lie in hash buckets, so grouping or joining by them needs no
    shuffle. Each bucket is sorted and its row groups have Bloom filters, so a read of one series
    skips most of the table. There are as many ``buckets`` as the session has shuffle partitions, unless given.
    The rows are written before the old table goes.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    draft = f"{name}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *by).write.option("path", fresh_dir(spark, name)).bucketBy(buckets, *by).sortBy(*by, *sort_by)
    for c in by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.option("parquet.block.row.count.limit", str(row_group_rows)).saveAsTable(draft)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {draft} RENAME TO {name}")
    return spark.table(name)


def _beside(path: str) -> str:
    return f"{path.rstrip('/')}-next"


def _take_over(spark: SparkSession, path: str, by: str, schema: StructType) -> None:
    """Put the partitions written beside a table in the place of its own."""
    rows = spark.read.schema(schema).parquet(_beside(path))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_beside(path))  # nothing left to do


def finish_replacement(spark: SparkSession, path: str, by: str, schema: StructType) -> None:
    """Complete a :func:`replace_partitions` that was stopped half-way; call it before reading the table."""
    if path_exists(spark, f"{_beside(path)}/_SUCCESS") and not spark.read.schema(schema).parquet(_beside(path)).isEmpty():
        _take_over(spark, path, by, schema)


def replace_partitions(df: DataFrame, path: str, by: str, clustered: bool = False) -> None:
    """Replace the partitions of a stored table that occur in ``df``; others stay as they are.

    Spark removes old partitions before it moves new ones in, so a stop in between would lose
    rows. The new partitions are therefore written beside the table first, where
    :func:`finish_replacement` finds them. ``df`` may read the table. Its rows are dealt out by partition first, unless
    each task already holds rows of few: ``clustered``.
    """
    rows = (df if clustered else df.hint("rebalance", by)).write.mode("overwrite").partitionBy(by)
    if path_exists(df.sparkSession, path):
        rows.parquet(_beside(path))
        _take_over(df.sparkSession, path, by, df.schema)
    else:
        rows.parquet(path)


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None,
               url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read chosen columns of a catalog table, or of a relational table over JDBC when ``url`` is given."""
    df = spark.read.jdbc(url, name, properties=properties or {}) if url else spark.table(name)
    return df.select(*columns) if columns else df
