"""Binary files in the folder that the whole cluster shares.

Spark's writers cover tables. Token streams, search trees and fingerprint indexes are plain
arrays instead, written by one task and read by others, so they live in the folder named by
``spark.checkpoint.dir``. Every write gets a name of its own: a task that runs twice leaves two
files, and only the name returned by the successful attempt is ever read.
"""

from __future__ import annotations

import io
import uuid
from contextlib import contextmanager
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
from pyspark.sql import SparkSession

from trendlake.session import shared_dir


def work_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for one run's files, below the cluster's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(uri: str) -> str | None:
    """The path of a ``file:`` URI or plain path; None for a store that is not mounted."""
    parts = urlparse(uri)
    return url2pathname(parts.path) if parts.scheme in ("", "file") else None


def create_file(folder: str, suffix: str):
    """Open a new binary file for writing; returns ``(uri, stream)``."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    path = local_path(uri)
    if path is not None:
        import os

        os.makedirs(os.path.dirname(path), exist_ok=True)
        return uri, open(path, "wb")
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(uri)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(inner)


def read_array(uri: str, dtype) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    path = local_path(uri)
    if path is not None:
        import os

        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.empty(0, dtype)
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(uri)
    with store.open_input_file(inner) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def save_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write named arrays as one file and return its URI."""
    uri, out = create_file(folder, ".npz")
    with out:
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        out.write(buffer.getbuffer())
    return uri


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file written by :func:`save_arrays`."""
    with np.load(io.BytesIO(read_array(uri, np.uint8).tobytes())) as found:
        return {k: found[k] for k in found.files}


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Let Spark delete a query's shuffle files as soon as its result is stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
