"""Mix a corpus's sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed pseudo-random 42-bit slot. A source's share is taken by keeping the
documents whose slot lies below a threshold. To find it, sizes are summed by source and by the
slot's leading 14 bits; the budget runs out in one such bucket, and only that bucket is summed
again by the next 14 bits, until a single slot is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.shared_files import work_folder

SLOT_BITS = 42
LEVEL_BITS = 14

WORD = r"[^\x20\x09-\x0D]+"

_INTERNAL = ("mix_source", "mix_slot")


def _placed(docs: DataFrame) -> DataFrame:
    """Add a never-null source key and the document's slot."""
    slot = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - SLOT_BITS)
    return docs.withColumns(dict(zip(_INTERNAL, (F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), slot))))


def _targets(totals: DataFrame, budget: float, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Share ``budget`` times all sizes by weight; no source above ``most_copies`` times its size.

    What a capped source leaves is shared by the others' weights again. That ends where each gets
    the smaller of its cap and ``level * weight``. With sources in the order in which they reach
    their caps, the level is the largest of those that follow from the first k being capped.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    before = Window.orderBy(F.col("cap") / F.col("weight"), "mix_source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped, capped_weight = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = F.sum("source_size").over(everything) * float(budget) - capped
    levels = ranked.withColumn("level", left / (F.sum("weight").over(everything) - capped_weight))
    target = F.least("cap", F.greatest(F.max("level").over(everything), F.lit(0.0)) * F.col("weight"))
    return levels.select("mix_source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, budget: float, weights: Sequence[float], most_copies: float = 2.0, path: str | None = None) -> DataFrame:
    """Find each source's target and threshold.

    ``docs`` has doc_id, text and source. Sources are weighted in code-point order, null last, and
    repeat the ``weights``. Returns one row a source: mix_source, source_size, target, whole (the
    copies that every document is taken), threshold and last: documents below the threshold, and
    at it if ``last``, are taken once more.
    """
    spark = docs.sparkSession
    path = path or work_folder(spark, "mix")
    sizes = f"{path}/sizes"
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    _placed(docs).select("doc_id", "source", *_INTERNAL, size.alias("size")).write.parquet(sizes)
    placed = spark.read.parquet(sizes)
    totals = placed.groupBy("mix_source", "source").agg(F.sum("size").alias("source_size"))

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0))
    plan = (
        _targets(totals, budget, weights, most_copies)
        .withColumn("whole", whole.cast("long"))
        .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("threshold", F.lit(0).cast("long"))
    )
    for level in range(1, SLOT_BITS // LEVEL_BITS + 1):
        # One row a source, stored: small enough to be broadcast by Spark's own size check, or else joined.
        plan.write.parquet(f"{path}/level{level}")
        plan = spark.read.parquet(f"{path}/level{level}")
        bucket = F.shiftright("mix_slot", SLOT_BITS - LEVEL_BITS * level)
        inside = placed.join(plan.select("mix_source", "threshold"), "mix_source").where(F.shiftright(bucket, LEVEL_BITS) == F.col("threshold"))
        sums = inside.groupBy("mix_source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("mix_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        ends = sums.withColumn("end", F.sum("size").over(running)).join(plan.select("mix_source", "left"), "mix_source")
        # The bucket in which the budget runs out, or the last one if it never does.
        cut = ends.groupBy("mix_source").agg(
            F.coalesce(
                F.min(F.when(F.col("end") > F.col("left"), F.struct("bucket", (F.col("end") - F.col("size")).alias("before"), "size"))),
                F.max(F.struct("bucket", (F.col("end") - F.col("size")).alias("before"), "size")),
            ).alias("cut")
        )
        plan = plan.drop("size").join(cut, "mix_source").select(
            "mix_source", "source_size", "target", "whole",
            (F.col("left") - F.col("cut.before")).alias("left"), F.col("cut.bucket").alias("threshold"), F.col("cut.size").alias("size"),
        )
    plan = plan.select("mix_source", "source_size", "target", "whole", "threshold", (2 * F.col("left") >= F.col("size")).alias("last"))
    plan.write.parquet(f"{path}/plan")
    return spark.read.parquet(f"{path}/plan")


def _copies(most_copies: float) -> Column:
    below = (F.col("mix_slot") < F.col("threshold")) | ((F.col("mix_slot") == F.col("threshold")) & F.col("last"))
    return F.least(F.col("whole") + below.cast("long"), F.lit(ceil(most_copies)).cast("long"))


def mix_sizes(docs: DataFrame, budget: float, weights: Sequence[float], most_copies: float = 2.0) -> DataFrame:
    """What the mix takes of each document.

    Returns one row a document: doc_id, source, size (its words), source_size, target (its
    source's) and taken (words taken, repeats counted). Null texts have size 0. A source's taken
    words miss its target by half a document at most. Rows equal in doc_id and text are taken
    together. Reruns take the same documents. An empty table gives an empty result.
    """
    path = work_folder(docs.sparkSession, "mix")
    plan = plan_mix(docs, budget, weights, most_copies, path)
    placed = docs.sparkSession.read.parquet(f"{path}/sizes")
    return placed.join(plan, "mix_source").select("doc_id", "source", "size", "source_size", "target", (_copies(most_copies) * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, budget: float, weights: Sequence[float], most_copies: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Follows the same plan as :func:`mix_sizes`; documents taken twice are two equal rows.
    """
    plan = plan_mix(docs, budget, weights, most_copies)
    taken = _placed(docs).join(plan, "mix_source").withColumn("mix_copies", _copies(most_copies)).where("mix_copies > 0")
    once = taken.select(*docs.columns, F.explode(F.expr("array_repeat(0, int(mix_copies))")).alias("mix_copy"))
    return once.select(*docs.columns)
