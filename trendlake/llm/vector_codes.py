"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The codebooks are fitted by Lloyd's rounds over all vectors: assign every part to its nearest entry,
then move each entry to the mean of its parts. Late rounds move few entries. Each part's entry and
exact distance are stored, so a part whose entry stayed where it was is compared with the moved
entries only. All other parts are compared with the whole codebook.

Everything is computed in integers, so the result depends neither on order nor on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.shared_files import load_arrays, save_arrays, work_folder
from trendlake.llm.vector_files import as_matrix, spread, whole_vectors, write_vector_files

#: Vector components are turned into integers of this many steps a unit.
STEPS = 4096


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact distances of every part to every entry: in floating point while every sum fits, else in 64 bits."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4.0 * parts.shape[1] * float(largest) ** 2 < 2**53:
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)
    return np.stack([((parts.astype(np.int64) - e) ** 2).sum(axis=1) for e in entries.astype(np.int64)], axis=1)


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lower one on a tie, and its distance."""
    distances = squared_distances(parts, entries)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, nearest: np.ndarray, distance: np.ndarray) -> None:
    """Bring :func:`assign`'s results up to date in place, after the entries marked in ``moved`` have moved."""
    lost = moved[nearest]
    nearest[lost], distance[lost] = assign(parts[lost], entries)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(rest):
        best, away = assign(parts[rest], entries[active])
        best = active[best]
        better = (away < distance[rest]) | ((away == distance[rest]) & (best < nearest[rest]))
        nearest[rest[better]], distance[rest[better]] = best[better], away[better]


def _round(files: DataFrame, folder: str, books: np.ndarray, moved: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Assign all parts; return the files with their new state, and each entry's sum and number of parts."""
    parts, entries, width = books.shape
    stored = files.columns == ["uri", "state"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        files = [f for batch in batches for f in batch.to_pylist()]
        for last, f in enumerate(files, 1 - len(files)):
            vectors = load_arrays(f["uri"])["vectors"].astype(np.int64)
            state = load_arrays(f["state"]) if stored else {k: np.zeros((parts, len(vectors)), t) for k, t in (("nearest", np.int32), ("distance", np.int64))}
            for p in range(parts):
                part, nearest = vectors[:, p * width : (p + 1) * width], state["nearest"][p]
                reassign(part, books[p], moved[p], nearest, state["distance"][p])
                np.add.at(totals[p], nearest, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
            sums = None if last else totals.ravel().tolist()  # the task's last file carries its sums
            yield pa.RecordBatch.from_arrays([pa.array([f["uri"]]), pa.array([save_arrays(folder, **state)]), pa.array([sums], pa.list_(pa.int64()))], names=["uri", "state", "sums"])

    files.mapInArrow(run, "uri string, state string, sums array<long>").write.parquet(f"{folder}/list")
    done = files.sparkSession.read.parquet(f"{folder}/list")
    sums = done.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = sorted(sums.collect())  # one row a number of the codebooks
    return spread(done.select("uri", "state")), np.array([r.value for r in found], np.int64).reshape(parts, entries, width + 1)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, column: str = "embedding") -> np.ndarray:
    """Fit a codebook for each of ``parts`` equal parts of all vectors: (parts, entries, width) integers.

    ``vectors`` has vec_id and ``column``; see :func:`whole_vectors` for the rows that take part.
    The entries start as the vectors with the smallest vec_ids (null last), so a table of fewer
    vectors has fewer entries, and an empty one has none. An entry without parts stays. Repeated rows
    all count. A length that isn't a multiple of ``parts`` is an error.
    """
    rows = whole_vectors(vectors.select("vec_id", column), column, STEPS).select("vec_id", "whole")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0].whole) % parts:
        raise ValueError(f"vectors of {len(first[0].whole)} components can't be cut into {parts} equal parts")
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    folder = work_folder(vectors.sparkSession, "codes")
    files, moved = write_vector_files(rows, f"{folder}/vectors"), np.ones(books.shape[:2], bool)
    for n in range(rounds):
        files, totals = _round(files, f"{folder}/round{n}", books, moved)
        used = totals[:, :, -1:]
        means = np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), books)
        moved = (means != books).any(axis=2)
        books = means
        if not moved.any():
            break  # further rounds would change nothing
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """Name the nearest entries of every usable vector.

    Keeps the columns of ``vectors`` but ``column``, and adds code, two hexadecimal digits a part, and
    error, the squared distance to the entries in integer steps; columns of these names are replaced.
    """
    parts, entries, width = books.shape
    kept = [f for f in vectors.schema if f.name.lower() not in (column.lower(), "code", "error")]
    names = [f"column_{i}" for i in range(len(kept))]
    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    schema = T.StructType([*[T.StructField(n, f.dataType) for n, f in zip(names, kept)], *added])
    if not entries:
        return vectors.sparkSession.createDataFrame([], T.StructType([*kept, *added]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(entries)], "S2")
        for batch in batches:
            whole = as_matrix(batch.column("whole")) if batch.num_rows else np.zeros((0, parts * width), np.int64)
            found = [assign(whole[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
            codes = np.stack([digits[nearest] for nearest, _ in found], axis=1).view(f"S{2 * parts}").ravel().astype("U")
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(codes, pa.string()), pa.array(error)], names=schema.names)

    renamed = vectors.select(F.col(f"`{column}`").alias("vector"), *[F.col(f"`{f.name}`").alias(n) for n, f in zip(names, kept)])
    coded = whole_vectors(renamed, "vector", STEPS).drop("vector").mapInArrow(encode, schema)
    return coded.select(*[F.col(n).alias(f.name) for n, f in zip(names, kept)], "code", "error")
