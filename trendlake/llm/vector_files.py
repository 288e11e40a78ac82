"""Vector columns as integer arrays in files, for fits that pass over all vectors many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.shared_files import load_arrays, save_arrays

#: Vectors a file holds at most.
FILE_VECTORS = 1 << 16
#: Integer components stay below this size, so sums of their squares fit in 64 bits.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """The rows with a usable vector, and that vector as ``whole``: each component x as floor(steps * x).

    Left out are null and empty vectors, those with a null, non-finite or huge component
    (``LARGEST`` steps or more), and those of another length than most (on a tie, the shorter).
    """
    cells = F.col(f"`{column}`").cast("array<double>")
    usable = F.forall(cells, lambda x: x.isNotNull() & (F.abs(x * steps) < LARGEST))  # NaN counts as larger
    rows = vectors.where(cells.isNotNull() & (F.size(cells) > 0) & usable)
    common = rows.groupBy(F.size(cells).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    return rows.where(F.size(cells) == length).withColumn("whole", F.transform(cells, lambda x: F.floor(x * steps)))


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long integer lists as a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def write_vector_files(rows: DataFrame, folder: str) -> DataFrame:
    """Store the ``whole`` vectors of ``rows`` in files; return a stored table with a ``uri`` for each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def save() -> pa.RecordBatch:
            uri = save_arrays(folder, vectors=np.concatenate(waiting))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([uri])], names=["uri"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if sum(map(len, waiting)) + batch.num_rows > FILE_VECTORS and waiting:
                yield save()
            waiting.append(as_matrix(batch.column("whole")).astype(np.int32))
        if waiting:
            yield save()

    rows.select("whole").mapInArrow(write, "uri string").write.parquet(f"{folder}/list")
    return spread(rows.sparkSession.read.parquet(f"{folder}/list"))


def spread(files: DataFrame) -> DataFrame:
    """Deal a list of files out to the cluster's cores: few rows, much work each."""
    return files.repartition(max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism)))


def sum_over_files(files: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up what ``work`` makes of each file's vectors: an array of fixed size.

    Tasks add up their own files first, so a task sends one array, however many vectors it read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                part = work(load_arrays(uri)["vectors"]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    sums = files.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    found = sorted(sums.collect())  # one row a value of that array
    return np.array([r.value for r in found])
