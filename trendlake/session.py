"""Session helpers: reading landed tables and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

#: Landed tables this library reads, one Parquet file or folder per table.
LANDED_TABLES = (
    "price_bars",
    "interest_records",
    "pageview_payloads",
    "price_pair_payloads",
    "news_payloads",
    "topics",
)


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """Lazily scan one landed table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(os.path.join(landed_dir, f"{name}.parquet"))


def read_payloads(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """Scan a table of raw JSON payloads; their bodies are parsed by the tasks that read them."""
    return read_landed(spark, landed_dir, name)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so instants display and compare the same everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def let_workers_import(spark: SparkSession) -> None:
    """Put this package on the path of the session's Python workers, wherever it is installed."""
    home = str(Path(__file__).resolve().parents[1])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (paths, home)))


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so jobs write
    their intermediate and output tables there. Only when it is unset (a local
    session, as in tests) is a fresh private folder created and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="trendlake-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the shared folder for one run's outputs; writing to it creates it."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _status(spark: SparkSession, path: str):
    """What the path's own file system says about it: local disk, HDFS, an object store."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(there) if files.exists(there) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, on whatever storage it names."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()
