"""Benchmark decontamination by winnowing.

Documents and benchmark items are sequences of words. Of every 7 consecutive 7-word hashes the
smallest is kept as a fingerprint, on both sides alike. Any 13 words that two texts share hold 7
such hashes and so keep the same one: looking up a document's fingerprints among the benchmark's
finds every shared window, at a quarter of the lookups. Each match is then extended to the windows of
13 words around it, which count if the benchmark has them. Equal windows are indexed once, with their
items, and each window of a document is looked up once, so text that repeats itself costs no more.

Items of fewer words than a window are one window each and are looked up by their own length.

The benchmark's fingerprints lie in index files of bounded size in the shared folder. A task
holds one of them at a time, so neither a large benchmark nor a large corpus outgrows its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.shared_files import load_arrays, save_arrays, work_folder
from trendlake.llm.text_batches import TextPiece, text_pieces
from trendlake.llm.words import ODD, WordScan, mixed, random_values

WINDOW_WORDS = 13
GRAM_WORDS = 7
#: Text bytes of the items that share one index file.
INDEX_BYTES = 32 << 20

_LAST = np.uint64(2**64 - 1)

_loaded: dict[str, dict[str, np.ndarray]] = {}


def _byte_values() -> np.ndarray:
    """Letters a-z with A-Z as them, digits and non-ASCII bytes make up words."""
    values = random_values()
    values[:0x30] = values[0x3A:0x61] = values[0x7B:0x80] = 0
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()


def word_hashes(piece: TextPiece) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a piece, and where each text's words start."""
    words = WordScan(piece.data, piece.starts, _VALUES)
    return words.hashes(), words.starts


def _grams(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` words; runs that leave their text get the largest hash."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(size, np.uint64)
    for k in range(n):
        h = h * np.uint64(ODD) + words[k : k + size]
    h = np.minimum(mixed(h), _LAST - np.uint64(1))
    ends = starts[1:-1]
    for k in range(1, n):
        out = ends - k
        h[out[(out >= 0) & (out < size)]] = _LAST
    return h


def _winnowed(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` consecutive ones."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = grams[:n]
    for k in range(1, width):
        least = np.minimum(least, grams[k : k + n])
    padded = np.zeros(n + 2 * width - 2, np.uint64)
    padded[width - 1 : width - 1 + n] = least
    highest = padded[: len(grams)]
    for k in range(1, width):
        highest = np.maximum(highest, padded[k : k + len(grams)])
    return np.flatnonzero((grams == highest) & (grams != _LAST))


def _grams_at(words: np.ndarray, starts: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the positions ``at`` from which ``n`` words stay in their text, and the hashes of these words."""
    at = at[at + n <= starts[np.searchsorted(starts, at, "right")]]
    h = np.zeros(len(at), np.uint64)
    for k in range(n):
        h = h * np.uint64(ODD) + words[at + k]
    return at, mixed(h)


def _window_table(hashes: np.ndarray, items: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Every distinct window of ``n`` words, sorted, and the items that hold it, end to end."""
    order = np.lexsort((items, hashes))
    hashes, items = hashes[order], items[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])
    windows, firsts = np.unique(hashes[new], return_index=True)
    return {f"windows{n}": windows, f"firsts{n}": np.append(firsts, new.sum()), f"items{n}": items[new]}


def build_index(benchmark: DataFrame, folder: str) -> list[str]:
    """Write the index files of a benchmark (item_id, text) and return their URIs.

    Items without words match nothing. Rows that share an item_id are one item.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=INDEX_BYTES):
                words, starts = word_hashes(piece)
                lengths = np.diff(starts)
                grams = _grams(words, starts, GRAM_WORDS)
                names = piece.rows.column("item_id").fill_null("").to_pylist()
                arrays = {"prints": np.unique(grams[_winnowed(grams, WINDOW_WORDS - GRAM_WORDS + 1)]), "names": np.array(names, "U")}
                for n in range(1, WINDOW_WORDS + 1):
                    at = np.arange(len(words)) if n == WINDOW_WORDS else starts[:-1][lengths == n]
                    if len(at):
                        at, hashes = _grams_at(words, starts, at, n)
                        arrays |= _window_table(hashes, np.searchsorted(starts, at, "right") - 1, n)
                yield pa.RecordBatch.from_arrays([pa.array([save_arrays(folder, **arrays)])], names=["uri"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return sorted(row.uri for row in items.mapInArrow(write, "uri string").collect())  # one row a file


def _index(uri: str) -> dict[str, np.ndarray]:
    """An index file's arrays; a worker remembers the last one."""
    if uri not in _loaded:
        _loaded.clear()
        _loaded[uri] = load_arrays(uri)
    return _loaded[uri]


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are in a sorted table of distinct ones, and where in it."""
    if not len(table):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = np.flatnonzero(table[at] == keys)
    return found, at[found]


def _hits(piece: TextPiece, index_files: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """For each text of a piece: its words, those inside benchmark windows, and the items."""
    words, starts = word_hashes(piece)
    cover = np.zeros(len(words) + 1, np.int64)
    items: list[set[int]] = [set() for _ in range(len(starts) - 1)]

    def mark(at: np.ndarray, n: int) -> None:
        """Look up the windows of ``n`` words at some positions, and note the words and items of those found."""
        at, hashes = _grams_at(words, starts, at, n)
        found, window = _find(hashes, index[f"windows{n}"])
        np.add.at(cover, at[found], 1)
        np.add.at(cover, at[found] + n, -1)
        text, window = np.unique(np.stack([np.searchsorted(starts, at[found], "right") - 1, window]), axis=1)
        firsts = index[f"firsts{n}"]
        for t, a, b in zip(text.tolist(), firsts[window].tolist(), firsts[window + 1].tolist()):
            items[t].update(index[f"items{n}"][a:b].tolist())

    grams = _grams(words, starts, GRAM_WORDS)
    kept = _winnowed(grams, WINDOW_WORDS - GRAM_WORDS + 1)
    names: list[set[str]] = [set() for _ in items]
    for uri in index_files:
        index = _index(uri)
        near = np.zeros(len(words) + 1, bool)
        matching = kept[_find(grams[kept], index["prints"])[0]]
        for k in range(WINDOW_WORDS - GRAM_WORDS + 1):
            near[np.maximum(matching - k, 0)] = True
        for n in range(1, WINDOW_WORDS + 1):
            if f"windows{n}" in index:
                mark(np.flatnonzero(near[:-1]) if n == WINDOW_WORDS else np.arange(len(words)), n)
        for own, found in zip(names, items):
            own.update(str(index["names"][i]) for i in found)
            found.clear()
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return np.diff(starts), np.diff(covered[starts]), [sorted(x) for x in names]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark's windows in every whole text.

    ``docs`` keeps all its columns and gains n_words, n_hit (words inside any occurrence of a
    window) and items (the ids, as text, of the items found, sorted); columns of these names are
    replaced. Words are runs of letters a-z, digits and non-ASCII characters, with A-Z
    lower-cased. Null and blank texts have no words. An empty benchmark hits nothing.
    """
    index_files = build_index(benchmark, work_folder(docs.sparkSession, "benchmark"))
    docs = docs.drop("n_words", "n_hit", "items")
    added = [("n_words", T.LongType()), ("n_hit", T.LongType()), ("items", T.ArrayType(T.StringType()))]
    schema = T.StructType([*docs.schema.fields, *(T.StructField(*x) for x in added)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                n_words, n_hit, items = _hits(piece, index_files)
                found = [pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*piece.rows.columns, *found], names=schema.names)

    return docs.mapInArrow(scan, schema)


def is_contaminated(share: float = 0.05):
    """Condition on :func:`benchmark_hits`: at least this share of the words is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(10,6)"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    names = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c in ("n_words", "n_hit", "items")}
    found = benchmark_hits(docs.withColumnsRenamed(names), benchmark).where(~is_contaminated(share))
    return found.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])
