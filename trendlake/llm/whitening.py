"""Embedding whitening: the strongest directions of a corpus's vectors, each scaled to variance 1.

The directions are eigenvectors of the covariance matrix, which is never built. A block of trial
directions Q is multiplied by it in passes over all vectors: X'(XQ), with X the centred vectors.
A Chebyshev polynomial of the matrix, made from a recurrence of such passes, damps every direction
below the block and lifts those above. After each polynomial the block is made orthonormal (QR) and turned
into its own eigenvectors (Rayleigh-Ritz), until what the matrix adds to them is too small to
matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.shared_files import work_folder
from trendlake.llm.vector_files import as_matrix, sum_over_files, whole_vectors, write_vector_files

#: Vector components are turned into integers of this many steps a unit.
STEPS = 256
#: Directions carried besides those wanted; the more, the faster the others fade.
GUARDS = 20
#: Degree of the polynomial between two Rayleigh-Ritz steps.
DEGREE = 8
#: An eigenvector is accepted once it can be off by this much at most.
ACCURACY = 1e-11
MOST_CYCLES = 60

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: (x - sums / n) @ directions / sqrt(variances)."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def lowest_eigenvalue(times: Product, size: int, block: int = 4, steps: int = 5) -> float:
    """A lower bound for the eigenvalues of a positive matrix, from a few Lanczos steps."""
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(size, min(block, size))))[0]
    made, new = np.zeros((size, 0)), basis
    for _ in range(steps):
        made = np.concatenate([made, times(new)], axis=1)
        rest = made[:, -new.shape[1] :]
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        outside = np.linalg.norm(rest, 2)
        if basis.shape[1] + rest.shape[1] > size:
            break
        new = np.linalg.qr(rest)[0]
        basis = np.concatenate([basis, new], axis=1)
    inner = basis[:, : made.shape[1]].T @ made
    return max(0.0, float(np.linalg.eigvalsh((inner + inner.T) / 2)[0]) - outside)


def strongest_directions(times: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive matrix, falling, and their unit eigenvectors.

    ``times`` multiplies the matrix with a block of columns.
    """
    block = min(size, wanted + GUARDS)
    low = lowest_eigenvalue(times, size) if block < size else 0.0
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(size, block)))[0]
    for _ in range(MOST_CYCLES):
        product = times(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        off = np.linalg.norm(product - q * values, axis=0)[:wanted]
        gaps = np.abs(np.diff(values, append=low))
        gaps = np.minimum(gaps, np.concatenate([[np.inf], gaps[:-1]]))[:wanted]
        rounding = 4 * size * np.finfo(float).eps * max(values[0], 0.0)
        if block == size or (off <= np.maximum(ACCURACY * gaps, rounding)).all():
            break
        # Map [low, smallest value of the block] to [-1, 1]: the polynomial is small there and grows fast above.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, rounding)
        first = scale = half / (values[0] - middle)
        before, now = q, (product - middle * q) * (scale / half)
        for _ in range(DEGREE - 1):
            next_scale = 1 / (2 / first - scale)
            before, now = now, (times(now) - middle * now) * (2 * next_scale / half) - before * (scale * next_scale)
            scale = next_scale
        q = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError("the strongest directions did not settle")
    return values[:wanted], q[:, :wanted]


def fit_whitening(vectors: DataFrame, components: int = 4, column: str = "embedding") -> Whitening:
    """Fit on every distinct vector of ``column`` once; see :func:`whole_vectors` for those that take part.

    Directions without variance are left out, so equal vectors or an empty table give none.
    """
    distinct = whole_vectors(vectors.select(column), column, STEPS).select("whole").distinct()
    files = write_vector_files(distinct, work_folder(vectors.sparkSession, "whitening"))
    found = sum_over_files(files, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "long")
    if not len(found):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, sums = int(found[-1]), found[:-1].astype(np.int64)
    mean, size = sums / n, len(sums)

    def times(block: np.ndarray) -> np.ndarray:
        def one(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ block)

        return sum_over_files(files, one).reshape(block.shape) / n

    total = float(sum_over_files(files, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    if total == 0:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    variances, directions = strongest_directions(times, size, min(components, size))
    real = variances > 1e-12 * total
    variances, directions = variances[real], directions[:, real]

    def moments(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ (directions / np.sqrt(variances))
        return np.append((z.T @ z).ravel(), z.sum(axis=0))

    k = len(variances)
    seen = sum_over_files(files, moments) / n
    covariance = seen[: k * k].reshape(k, k) - np.outer(seen[k * k :], seen[k * k :])
    return Whitening(n, sums, directions, variances, total, float(np.abs(covariance - np.eye(k)).max()))


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """Whitened components of every usable vector, repeated ones included.

    Returns a row for each vector and component: vec_id, component (from 1), whitened, and deviation, the
    vector's squared distance from the mean times n squared: exact, or null where it exceeds 64 bits.
    """
    k, n, sums = len(fit.variances), fit.n, fit.sums
    schema = "vec_id long, component int, deviation long, whitened double"
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled, mean = fit.directions / np.sqrt(fit.variances), sums / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column("whole"))
            away = x - mean
            exact = ((n * x - sums) ** 2).sum(axis=1)  # wraps around, which is harmless where the result fits
            fits = (away**2).sum(axis=1) * float(n) ** 2 < 2.0**63
            rows = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(exact[rows], mask=~fits[rows]),
                pa.array((away @ scaled).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened"])

    rows = whole_vectors(vectors.select("vec_id", column), column, STEPS)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "whole").mapInArrow(run, schema)
