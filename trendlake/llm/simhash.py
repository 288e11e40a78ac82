"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` of 64 bits have a value between them that is within
``d / 2`` bits of each. So every distinct fingerprint stands for all its variants within half the
distance, equal variants meet, and the fingerprints behind them are linked.

The variants are dealt out by their leading bits. A fingerprint is sent only to the leading-bit
values it has variants under, and the variants themselves are made where they meet: 8 + 8 bytes
are shuffled for a few dozen targets instead of some two thousand variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.components import connected_components
from trendlake.llm.shared_files import work_folder
from trendlake.llm.text_batches import TextPiece, text_pieces

BITS = 64
#: Variants that one group makes at a time; leading bits are added until every group fits.
GROUP_VARIANTS = 1 << 20
#: Leading bits by which groups are split at a time.
STEP_BITS = 10


def _fingerprints(piece: TextPiece, shingle_words: int, seed: int) -> np.ndarray:
    from xxhash import xxh64_digest

    digests, ends = [], [0]
    for text in piece.texts():
        words = text.lower().split()  # on bytes: ASCII letters and white space only
        line = b" ".join(words)
        if len(words) > shingle_words:
            cuts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *cuts[: len(words) - shingle_words].tolist()]
            digests += [xxh64_digest(line[a:b], seed) for a, b in zip(starts, (cuts[shingle_words - 1 :] - 1).tolist())]
        elif words:
            digests.append(xxh64_digest(line, seed))
        ends.append(len(digests))
    prints = np.zeros(len(ends) - 1, np.uint64)
    if digests:
        # One byte a bit; eight at a time are added as one integer, 255 rows before a byte is full.
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).view(np.uint64).reshape(-1, 8)
        filled = [i for i in range(len(prints)) if ends[i + 1] > ends[i]]
        blocks = [range(ends[i], ends[i + 1], 255) for i in filled]
        sums = np.add.reduceat(bits, [at for b in blocks for at in b], axis=0).view(np.uint8)
        firsts = np.cumsum([0, *map(len, blocks)])[:-1]
        counts = np.add.reduceat(sums.astype(np.int64), firsts, axis=0)
        total = np.diff(ends)[filled]
        prints[filled] = np.packbits(2 * counts > total[:, None], axis=1).view(">u8").ravel()
    return prints


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Fingerprint every whole text: doc_id and fingerprint, its 64 bits as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; shingles are
    ``shingle_words`` words joined by blanks, repeats included, or all words if there are fewer.
    A bit is set if it is set in more than half the shingles' XXH64. Null and blank texts get 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                prints = _fingerprints(piece, shingle_words, seed).view(np.int64)
                yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


@lru_cache(maxsize=None)
def _ball(bits: int, flips: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``flips`` of them set."""
    return np.array([sum(1 << b for b in c) for k in range(flips + 1) for c in combinations(range(bits), k)], np.uint64)


def _split(rows: DataFrame, depth: int, bits: int, radius: int) -> DataFrame:
    """Send each row on to the values of the next ``bits`` bits that its variants can have."""
    masks = F.array(*[F.lit(int(m)).cast("long") for m in _ball(bits, radius)])
    own = F.shiftrightunsigned(F.shiftleft("fingerprint", depth), BITS - bits)
    return (
        rows.select("node", "fingerprint", "bucket", "flips", F.explode(masks).alias("mask"))
        .where(F.col("flips") + F.bit_count("mask") <= radius)
        .select(
            "node",
            "fingerprint",
            F.shiftleft("bucket", bits).bitwiseOR(own.bitwiseXOR(F.col("mask"))).alias("bucket"),
            (F.col("flips") + F.bit_count("mask")).cast("int").alias("flips"),
        )
    )


def _meet(depth: int, distance: int):
    """Link the fingerprints of one group whose variants coincide, as (node, smaller node)."""
    radius, rest = (distance + 1) // 2, BITS - depth
    low = np.uint64((1 << rest) - 1)

    def links(group: pd.DataFrame) -> pd.DataFrame:
        nodes, flips = group["node"].to_numpy(), group["flips"].to_numpy()
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        variants, owners, used = [], [], []
        for f in range(radius + 1):
            own, masks = np.flatnonzero(flips == f), _ball(rest, radius - f)
            variants.append(((prints[own] & low)[:, None] ^ masks).ravel())
            owners.append(np.repeat(own.astype(np.int32), len(masks)))
            used.append(np.tile((f + np.bitwise_count(masks)).astype(np.uint8), len(own)))
        variants = np.concatenate(variants)
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
        at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        met = np.flatnonzero(shared[at] == variants)
        at, own, used = at[met], np.concatenate(owners)[met], np.concatenate(used)[met]
        order = np.lexsort((nodes[own], used, at))
        at, own, used = at[order], own[order], used[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        centre = np.repeat(first, np.diff(first, append=len(at)))
        near = (used + used[centre] <= distance) & (own != own[centre])
        pairs = np.unique(np.stack([own[near], own[centre][near]]), axis=1)
        pairs = pairs[:, np.bitwise_count(prints[pairs[0]] ^ prints[pairs[1]]) <= distance]
        return _forest(nodes, *pairs)

    return links


def _forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The same components with at most one link a node: to the smallest node found."""
    order = np.argsort(nodes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    a, b, label = rank[a], rank[b], np.arange(len(order))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pd.DataFrame({"a": nodes[order[moved]], "b": nodes[order[label[moved]]]})


def ball_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row (node, fingerprint) for each distinct fingerprint. Returns links
    (a, b) between nodes whose components are those of all such pairs; a dense cluster yields a
    few links a fingerprint, not all its pairs.
    """
    radius = (distance + 1) // 2
    variants = sum(comb(BITS, k) for k in range(radius + 1))
    rows = prints.select("node", "fingerprint", F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("flips"))
    depth, wanted = 0, max(1, (prints.count() * variants // GROUP_VARIANTS).bit_length())
    while depth < wanted:
        bits = min(STEP_BITS, wanted - depth)
        rows, depth = _split(rows, depth, bits, radius), depth + bits

    found = None
    while True:
        # Clusters can crowd a few groups; those are split by further bits until they fit.
        left = F.create_map(*[F.lit(x) for f in range(radius + 1) for x in (f, len(_ball(BITS - depth, radius - f)))])
        crowded = rows.groupBy("bucket").agg(F.sum(left[F.col("flips")]).alias("n")).where(F.col("n") > 8 * GROUP_VARIANTS)
        path = work_folder(prints.sparkSession, "crowded")
        crowded.select("bucket").write.parquet(path)
        crowded = prints.sparkSession.read.parquet(path)
        full = depth + STEP_BITS <= BITS - 2 * radius and not crowded.isEmpty()
        fitting = rows.join(crowded, "bucket", "left_anti") if full else rows
        links = fitting.groupBy("bucket").applyInPandas(_meet(depth, distance), "a long, b long")
        found = links if found is None else found.unionByName(links)
        if not full:
            return found
        rows, depth = _split(rows.join(crowded, "bucket", "left_semi"), depth, STEP_BITS, radius), depth + STEP_BITS


def near_duplicates(docs: DataFrame, distance: int = 4, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row a document: doc_id, fingerprint (a signed long) and component_id, the smallest
    doc_id of its group. Blank and null texts all have fingerprint 0 and link like any other.
    Documents of equal fingerprint are one node, so copies cost nothing after they are counted.
    Rows that share a doc_id each get a row. Rows without a doc_id join their fingerprint's
    group but can't name one: a group of such rows alone has a null component_id.
    """
    path = work_folder(docs.sparkSession, "fingerprints")
    simhash_fingerprints(docs, shingle_words, seed).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    nodes.write.parquet(f"{path}-nodes")
    nodes = docs.sparkSession.read.parquet(f"{path}-nodes")
    groups = connected_components(ball_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    grouped = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(named, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, distance: int = 4, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Drop near-duplicates: of each group only the row with the smallest doc_id stays.

    Groups are of texts, so rows that share a doc_id but not their text are judged apart. Among
    them a hash of the text decides, and a row without a doc_id stays only if its whole group has
    none. All columns are kept as they are.
    """
    row = "row_hash"
    while row in docs.columns:
        row += "_"
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(marked.select(F.col(row).alias("doc_id"), "text"), distance, shingle_words, seed)
    members = marked.select("doc_id", row).join(groups.select(F.col("doc_id").alias(row), "component_id").distinct(), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = members.groupBy("component_id").agg(F.min_by(row, order).alias(row)).select(row)
    return marked.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
