"""Line deduplication that documents can join and leave.

A :class:`LineIndex` remembers which documents hold which lines. Lines are told apart by a 128-bit
hash of their key, the line without outer white space and with A-Z lower-cased. The index keeps

- the references: one row for each line and document, with -1 once the document has left;
- exact reference counts, as changes that add up to the number of documents with a line;
- cuckoo filters, one a shard of the hashes, of the lines that enough documents hold.

Most lines of a corpus occur once. The filters keep those out of every later step, so only
references to lines that may be repeated are counted exactly and matched with the texts. When a
document leaves, its lines are counted down, and lines that fall below the limit leave the filter:
the other documents get them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.cuckoo import CuckooFilter
from trendlake.llm.shared_files import load_arrays, save_arrays, work_folder
from trendlake.llm.text_batches import text_pieces

#: Shards of the line hashes; each has its own filter, which a task loads whole.
SHARDS = 64
#: The id that stands for null; rows without an id count as one document.
NULL_ID = -(1 << 63)

_KEY = ["high", "low"]
_WHITE = b" \t\n\v\f\r"

_filters: dict[str, CuckooFilter] = {}


def _hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """The hash of each line of a text; None for lines too short to be judged."""
    from xxhash import xxh3_128_digest

    out = []
    for line in text.split(b"\n"):
        line = line.strip(_WHITE)
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        out.append(xxh3_128_digest(line.lower()) if long else None)
    return out


def _shard() -> Column:
    return F.shiftrightunsigned("low", 40).bitwiseAND(SHARDS - 1).cast("int")


def _id(doc_id: str | Column = "doc_id") -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy() for c in _KEY], axis=1)


def _filter(uri: str) -> CuckooFilter:
    """A stored filter; a worker remembers those of its last shards."""
    if uri not in _filters:
        while len(_filters) >= 8:
            del _filters[next(iter(_filters))]
        _filters[uri] = CuckooFilter(load_arrays(uri)["tables"])
    return _filters[uri]


class LineIndex:
    """Counts, for every line of at least ``min_chars`` characters, the documents that hold it."""

    def __init__(self, spark: SparkSession, min_docs: int = 3, min_chars: int = 20):
        self.spark, self.min_docs, self.min_chars = spark, min_docs, min_chars
        self.folder = work_folder(spark, "lines")
        self.changes = 0
        self.filters: dict[int, str] = {}  # at most one a shard

    def _stored(self, table: str, schema: str) -> DataFrame:
        if not self.changes:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{table}/{n}" for n in range(self.changes)])

    def _references(self) -> DataFrame:
        return self._stored("references", "shard int, high long, low long, doc long, sign int")

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents (doc_id, text).

        Null and empty texts have no lines to count. Rows that share a doc_id are one document, as
        are rows without one. A document must leave before another version of it can join.
        """
        min_chars = self.min_chars

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_pieces(batch):
                    found = [set(_hashes(t, min_chars)) - {None} for t in piece.texts()]
                    keys = np.frombuffer(b"".join(h for x in found for h in x), np.int64).reshape(-1, 2)
                    ids = np.repeat(piece.rows.column("doc").to_numpy(), [len(x) for x in found])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[:, 0], keys[:, 1], ids)], names=[*_KEY, "doc"])

        texts = docs.select(_id().alias("doc"), F.col("text").cast("string").alias("text"))
        lines = texts.mapInArrow(scan, "high long, low long, doc long").distinct()
        self._change(lines.select(_shard().alias("shard"), *_KEY, "doc", F.lit(1).alias("sign")))

    def remove(self, docs: DataFrame) -> None:
        """Forget documents by their doc_id; ids that are not in the index change nothing."""
        gone = docs.select(_id().alias("doc")).distinct()
        held = self._references().join(gone, "doc").groupBy("shard", *_KEY, "doc").agg(F.sum("sign").alias("held"))
        self._change(held.where("held > 0").select("shard", *_KEY, "doc", F.lit(-1).alias("sign")))

    def _change(self, references: DataFrame) -> None:
        """Store references that came or went, count them, and bring the filters up to date."""
        here = f"{self.folder}/references/{self.changes}"
        # By shard, so that a task needs few filters; a line that very many documents hold still fills several tasks.
        references.hint("rebalance", "shard").sortWithinPartitions("shard").write.parquet(here)
        counted = self.spark.read.parquet(here).groupBy("shard", *_KEY).agg(F.sum("sign").alias("n"))
        changed = f"{self.folder}/counts/{self.changes}"
        counted.write.parquet(changed)
        counted = self.spark.read.parquet(changed)
        if self.changes:
            known = self._stored("counts", "shard int, high long, low long, n long")
            before = known.join(counted.select(*_KEY), _KEY, "left_semi").groupBy(*_KEY).agg(F.sum("n").alias("before"))
            counted = counted.join(before, _KEY, "left")
        else:
            counted = counted.withColumn("before", F.lit(0))
        before = F.coalesce("before", F.lit(0))
        was, now = before >= self.min_docs, before + F.col("n") >= self.min_docs
        crossed = counted.where(was != now).select("shard", *_KEY, now.alias("joins"))
        self._refilter(crossed)
        self.changes += 1

    def _refilter(self, crossed: DataFrame) -> None:
        path = f"{self.folder}/crossed/{self.changes}"
        crossed.write.parquet(path)
        crossed = self.spark.read.parquet(path)
        sizes = {r.shard: r.n for r in crossed.groupBy("shard").agg(F.count("*").alias("n")).collect()}  # at most one a shard
        old, folder = dict(self.filters), f"{self.folder}/filters"

        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current: dict[int, CuckooFilter] = {}
            for batch in batches:
                shards, joins, keys = batch.column("shard").to_numpy(), batch.column("joins").to_numpy(zero_copy_only=False), _keys(batch)
                for shard in np.unique(shards).tolist():
                    if shard not in current:
                        current[shard] = CuckooFilter(load_arrays(old[shard])["tables"]) if shard in old else CuckooFilter.for_keys(sizes[shard])
                    current[shard].remove(keys[(shards == shard) & ~joins])
                    current[shard].add(keys[(shards == shard) & joins])
            for shard, made in current.items():
                uri = save_arrays(folder, tables=made.tables)
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([uri])], names=["shard", "uri"])

        if sizes:
            made = crossed.repartition(SHARDS, "shard").mapInArrow(update, "shard int, uri string")
            self.filters |= {r.shard: r.uri for r in made.collect()}  # at most one a shard

    def repeated(self) -> DataFrame:
        """Where repeated lines go: (doc, high, low) for each document that loses a line.

        Of the documents that hold a line, the one with the largest id keeps it.
        """
        filters = dict(self.filters)

        def maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, keys = batch.column("shard").to_numpy(), _keys(batch)
                found = np.zeros(len(keys), bool)
                for shard in set(np.unique(shards).tolist()) & filters.keys():
                    own = np.flatnonzero(shards == shard)
                    found[own] = _filter(filters[shard]).contains(keys[own])
                yield batch.filter(pa.array(found))

        references = self._references()
        candidates = references.mapInArrow(maybe, references.schema)
        held = candidates.groupBy(*_KEY, "doc").agg(F.sum("sign").alias("held")).where("held > 0").select(*_KEY, "doc")
        path = work_folder(self.spark, "held-lines")
        held.write.parquet(path)
        held = self.spark.read.parquet(path)
        lines = held.groupBy(*_KEY).agg(F.count("*").alias("n"), F.max("doc").alias("last")).where(F.col("n") >= self.min_docs)
        return held.join(lines, _KEY).where("doc <> last").select("doc", *_KEY)

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Remove from documents of the index the lines that a later document keeps.

        ``docs`` (doc_id, text, ...) keeps its columns and gains n_lines, n_dropped and kept, the
        other lines joined as they were; columns of these names are replaced. Null texts count as
        one empty line. Lines too short to be judged always stay.
        """
        min_chars = self.min_chars
        docs = docs.drop("n_lines", "n_dropped", "kept")
        own = {c: f"column_{i}" for i, c in enumerate(docs.columns)}  # clear of the names used here
        lost = self.repeated().groupBy("doc").agg(F.collect_list(F.struct(*_KEY)).alias("lost"))
        wide = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in own.items()], F.col("text").cast("string").alias("text"), _id().alias("doc"))
        joined = wide.join(lost, "doc", "left").select(*own.values(), "text", "lost")
        added = [("n_lines", T.LongType()), ("n_dropped", T.LongType()), ("kept", T.StringType())]
        schema = T.StructType([*[T.StructField(own[f.name], f.dataType) for f in docs.schema], *[T.StructField(*x) for x in added]])

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_pieces(batch):
                    lists = piece.rows.column("lost")
                    keys = np.stack([lists.flatten().field(c).to_numpy() for c in _KEY], axis=1).tobytes()
                    ends = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())]).tolist()
                    n_lines, n_dropped, kept = [], [], []
                    for text, a, b in zip(piece.texts(), ends, ends[1:]):
                        n_lines.append(text.count(b"\n") + 1)
                        if a < b:
                            gone = {keys[i : i + 16] for i in range(16 * a, 16 * b, 16)}
                            text = b"\n".join(stay := [x for x, h in zip(text.split(b"\n"), _hashes(text, min_chars)) if h not in gone])
                            n_dropped.append(n_lines[-1] - len(stay))
                        else:
                            n_dropped.append(0)
                        kept.append(text)
                    columns = [piece.rows.column(c) for c in own.values()]
                    found = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, *found], names=schema.names)

        rewritten = joined.mapInArrow(rewrite, schema)
        return rewritten.select(*[F.col(n).alias(c) for c, n in own.items()], "n_lines", "n_dropped", "kept")
