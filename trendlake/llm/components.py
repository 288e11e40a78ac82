"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.shared_files import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links don't matter,
    and links with a null end are ignored. Returns one row (node, component) for each node that
    is linked to another; an empty table gives an empty one.

    Alternates two rewrites until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too. Paths shrink geometrically, so the number of
    rounds grows with the logarithm of the longest one. Minima are aggregated before the shuffle
    and joined back, so a node with very many links is never gathered in one task. Each round is
    written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")

    def stored(edges: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{n}"
        edges.distinct().write.parquet(path)
        kept = spark.read.parquet(path)
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0
    )  # always from the larger node to the smaller
    step = 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        handed = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        step += 1
        edges, _ = stored(handed, step)
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        handed = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        step += 1
        edges, after = stored(handed.unionByName(smallest.select("a", F.col("low").alias("b"))), step)
        if after == state:
            break
        state = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
