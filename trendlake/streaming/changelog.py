"""What ``foreachBatch`` stores: change logs with a partition per micro-batch, and current tables by hash bucket."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.session import is_folder, path_exists


def landed_stream(spark: SparkSession, landed_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one landed table (a ``<name>.parquet`` file or folder) as they arrive."""
    path = os.path.join(landed_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(landed_dir)


def log_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay replaces it, never duplicates."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def key_bucket(c, buckets: int = 64):
    """Stable hash bucket of a key column."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a log or table with their ``batch_id`` and ``bucket``; none if nothing was stored yet."""
    schema = f"{schema}, bucket int, batch_id long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that :func:`merge_batch` keeps; none if no batch came yet."""
    return read_log(spark, path, schema).drop("batch_id", "bucket")


def merge_batch(rows: DataFrame, path: str, batch_id: int, schema: str, bucket_of: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 64) -> DataFrame:
    """Merge a micro-batch into the table at ``path``; return all rows of the buckets it touched.

    ``merge`` gets the stored rows of those buckets and the batch's rows, and returns the rows
    to keep. So a batch costs what its buckets hold, however many batches came before.

    The merged buckets are written beside the table before they replace the old ones. A batch
    that was stopped while replacing them goes on from there when it runs again. The result is
    valid until the next batch. One table belongs to one stream and its checkpoint.
    """
    spark, beside = rows.sparkSession, f"{path}-next"

    def prepared() -> DataFrame:
        return read_log(spark, beside, schema)

    last = prepared().select("batch_id").first() if path_exists(spark, f"{beside}/_SUCCESS") else None
    if last is None or last.batch_id != batch_id:
        bucket = key_bucket(F.col(bucket_of), buckets)
        touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
        old = read_log(spark, path, schema).filter(F.col("bucket").isin(*touched)).drop("batch_id", "bucket")
        merged = merge(old, rows).withColumns({"batch_id": F.lit(batch_id).cast("long"), "bucket": bucket})
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("batch_id", "bucket").parquet(beside)
    (
        prepared().drop("batch_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
    return prepared().drop("batch_id", "bucket")


def run_until_caught_up(query_writer, checkpoint: str) -> StreamingQuery:
    """Start a writer with ``availableNow``: process everything present, then stop."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(fn: Callable[[DataFrame, int], None]):
    """Wrap a batch function so its micro-batch DataFrame is persisted while several outputs read it."""

    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()

    return run
