"""Exact top-k inner-product search with ball trees.

The candidates are cut into shards of bounded size, each with a ball tree: a binary tree whose
nodes know the centre and radius of their vectors. No vector of a node can score higher with a
query than ``query . centre + |query| * radius``. A search descends only where that bound reaches
the query's current k-th best score, the most promising leaves first.

Queries are searched in blocks. A first shard gives each query a k-th score to start from; every
task then carries its queries' best scores from one shard to the next, so later shards are pruned
by what earlier ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.shared_files import load_arrays, save_arrays, work_folder

SHARD_VECTORS = 4096
LEAF_VECTORS = 128
BLOCK_QUERIES = 1024
#: Vector components are turned into integers of this many steps a unit.
STEPS = 1024

_NO_ID = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


def _integers(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and integer vectors of a batch, by length; vectors with a gap are left out."""
    lists = batch.column("vector")
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(lists.offsets.to_numpy())
    starts, ids = np.cumsum(lengths) - lengths, batch.column("vec_id").to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        vectors = flat[starts[rows][:, None] + np.arange(n)]
        whole = np.isfinite(vectors).all(axis=1)
        yield ids[rows[whole]].astype(np.int64), np.floor(vectors[whole] * STEPS)


def _stored(rows: DataFrame, folder: str, most: int, arrange) -> DataFrame:
    """Write vectors (vec_id, vector) as files of at most ``most``; one row (uri, length) a file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def save(n: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(n)))
            return pa.RecordBatch.from_arrays([pa.array([save_arrays(folder, **arrange(ids, vectors))]), pa.array([n])], names=["uri", "length"])

        for batch in batches:
            for ids, vectors in _integers(batch):
                n = vectors.shape[1]
                for at in range(0, len(ids), most):
                    part = ids[at : at + most], vectors[at : at + most]
                    if n in waiting and sum(len(x[0]) for x in waiting[n]) + len(part[0]) > most:
                        yield save(n)
                    waiting.setdefault(n, []).append(part)
        for n in list(waiting):
            yield save(n)

    return rows.mapInArrow(write, "uri string, length long")


def ball_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Order vectors into a complete binary tree: node i has the children 2i+1 and 2i+2."""
    levels = max(0, int(np.ceil(np.log2(max(len(ids), 1) / LEAF_VECTORS))))
    order = np.arange(len(ids))
    cuts = np.zeros((2 ** (levels + 1) - 1, 2), np.int64)
    cuts[0] = 0, len(ids)
    centres, radii = np.zeros((len(cuts), vectors.shape[1])), np.zeros(len(cuts))
    for node, (low, high) in enumerate(cuts):
        own = vectors[order[low:high]]
        centres[node] = own.mean(axis=0)
        radii[node] = np.sqrt(((own - centres[node]) ** 2).sum(axis=1).max())
        if 2 * node + 2 < len(cuts):
            middle = (high - low) // 2
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order[low:high] = order[low:high][np.argpartition(own[:, widest], middle)]
            cuts[2 * node + 1], cuts[2 * node + 2] = (low, low + middle), (low + middle, high)
    return {"ids": ids[order], "vectors": vectors[order], "cuts": cuts, "centres": centres, "radii": radii}


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point while every sum fits, else in 64 bits."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Improve each query's best ``scores`` and ``ids`` (rows sorted best first) from one tree."""
    norms = np.sqrt((queries**2).sum(axis=1))
    bounds = queries @ tree["centres"].T + norms[:, None] * tree["radii"]
    bounds += np.abs(bounds) * 1e-9 + 1.0  # rounding must not hide a vector
    open_ = np.ones(len(queries), bool)[:, None]
    while open_.shape[1] * 2 <= len(tree["cuts"]):  # one level at a time, down to the leaves
        first = open_.shape[1] * 2 - 1
        open_ = np.repeat(open_, 2, axis=1) & (bounds[:, first : 2 * first + 1] >= scores[:, -1:])
    leaves = len(tree["cuts"]) - open_.shape[1]
    best = np.where(open_, bounds[:, leaves:], -np.inf).max(axis=0)
    for leaf in np.argsort(-best, kind="stable"):
        low, high = tree["cuts"][leaves + leaf]
        active = np.flatnonzero(open_[:, leaf] & (bounds[:, leaves + leaf] >= scores[:, -1]))
        if not len(active):
            continue
        found = _scores(queries[active], tree["vectors"][low:high])
        found[query_ids[active][:, None] == tree["ids"][low:high]] = _NO_SCORE
        better = ((found >= scores[active, -1:]) & (found > _NO_SCORE)).any(axis=1)
        active, found = active[better], found[better]
        all_scores = np.concatenate([scores[active], found], axis=1)
        all_ids = np.concatenate([ids[active], np.broadcast_to(tree["ids"][low:high], found.shape)], axis=1)
        all_ids[all_scores == _NO_SCORE] = _NO_ID
        order = np.lexsort((all_ids, ~all_scores), axis=-1)[:, : scores.shape[1]]  # ~x falls as x rises
        scores[active], ids[active] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, column: str = "embedding") -> DataFrame:
    """Find every query's ``k`` highest inner products among all other vectors.

    ``vectors`` has vec_id and ``column``, an array of numbers x that count as floor(1024 x). Rows
    for which ``is_query`` holds are queries; candidates are all rows of another vec_id and the same
    length. Null vectors and ids, empty vectors and those with a null or non-finite component take
    no part. Repeated candidates are found as often as they occur; a repeated query is one.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query with
    fewer than ``k`` candidates gets them all.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vectors")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull())
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    asked = usable.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")).dropDuplicates(["vec_id"])

    _stored(rows, f"{folder}/trees", SHARD_VECTORS, ball_tree).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    blocks = -(-usable.where(is_query).count() // BLOCK_QUERIES)
    probes = {r["length"]: r.uri for r in shards.groupBy("length").agg(F.min("uri").alias("uri")).collect()}

    def begin(ids: np.ndarray, queries: np.ndarray) -> dict[str, np.ndarray]:
        """A block of queries with the k-th scores that a first shard gives."""
        scores, found = np.full((len(ids), k), _NO_SCORE), np.full((len(ids), k), _NO_ID)
        search_tree(load_arrays(probes[queries.shape[1]]), ids, queries, scores, found)
        return {"ids": ids, "queries": queries, "floor": scores[:, -1]}

    queries = _stored(asked.repartition(max(1, blocks)), f"{folder}/queries", BLOCK_QUERIES, begin).collect()  # one row a block

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [shard for batch in batches for shard in batch.to_pylist()]
        for length, uri in queries:
            block = load_arrays(uri)
            # Ids that lose every tie stand for the floor, so equal scores still get in.
            scores = np.repeat(block["floor"][:, None], k, axis=1)
            ids = np.full(scores.shape, _NO_ID)
            for shard in own:
                if shard["length"] == length:
                    search_tree(load_arrays(shard["uri"]), block["ids"], block["queries"], scores, ids)
            real = np.nonzero(ids != _NO_ID)
            columns = block["ids"][real[0]], ids[real], scores[real]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    queries = [(q["length"], q["uri"]) for q in queries]
    tasks = max(1, min(shards.count(), spark.sparkContext.defaultParallelism * 4))
    found = shards.repartition(tasks).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
