"""Chat formatting: the best branches of reply trees as single training texts.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a newline. Backslashes in roles and texts are
doubled and the words of the two markers broken up by one, so a text can't close its own turn or
open another, and :func:`read_turns` gets back exactly what went in. The loss mask of a
conversation lists the spans of its assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.shared_files import work_folder

END = "</turn>\n"


def _escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.replace(F.replace(text, F.lit("<turn"), F.lit("<\\turn")), F.lit("</turn"), F.lit("<\\/turn"))
    return text


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """List every root-to-leaf path of the reply trees in ``messages`` (tree, node, parent).

    Returns one row (tree, leaf, node, above) for each message of each path, where ``above`` counts
    the replies between it and the leaf. A message whose parent is null or missing is a root.
    Messages whose ancestors run in a circle have no root and are in no path.

    Each round joins the paths with themselves shifted by 1, 2, 4, ... replies, so a thread of n
    messages takes log2(n) rounds, each stored in the shared folder.
    """
    spark = messages.sparkSession
    folder = work_folder(spark, "paths")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nodes = messages.select("tree", "node")
    replies = messages.where("parent is not null").select("tree", "node", F.col("parent").alias("up"))
    jumps = stored(replies.join(nodes.withColumnRenamed("node", "up"), ["tree", "up"], "left_semi").select("tree", "node", "up"), "jumps0")
    leaves = nodes.join(jumps.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    roots = nodes.join(jumps.select("tree", "node"), ["tree", "node"], "left_anti")
    paths = stored(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")), "paths0")
    most, reach, step = messages.count(), 1, 0
    while reach <= most and not jumps.isEmpty():
        step += 1
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + reach).alias("above"))
        paths = stored(paths.unionByName(further), f"paths{step}")
        onward = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = stored(jumps.join(onward, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), f"jumps{step}")
        reach *= 2
    if jumps.isEmpty():
        return paths
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_trees(messages: DataFrame, branches: int = 1, loss_role: str = "assistant") -> DataFrame:
    """Format the best branches of each reply tree.

    ``messages`` has tree, node, parent, role, text and score, one row for each (tree, node); other
    columns are ignored. Branches are ranked by the mean score of their messages (null: 0), then
    by leaf. Null roles and texts count as empty; messages without a tree make up one of their own.

    Returns one row a branch: tree, leaf, rank (from 1), text, and loss_spans, the character
    spans (start from 0, length) of the texts by ``loss_role``, in order.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # a struct is never null, so it always joins
    content = messages.select("tree", "node", "role", "text", "score")
    turns = reply_paths(messages).join(content, ["tree", "node"])
    head = F.concat(F.lit("<turn "), F.replace(_escape(F.col("role")), F.lit(">"), F.lit("\\>")), F.lit(">"))
    body = _escape(F.col("text"))
    order = Window.partitionBy("tree", "leaf").orderBy(F.col("above").desc())
    before = F.coalesce(F.sum(F.length(head) + F.length(body) + len(END)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((before + F.length(head)).alias("start"), F.length(body).cast("long").alias("length"))
    turn = F.struct(
        (-F.col("above")).alias("place"),
        F.concat(head, body, F.lit(END)).alias("text"),
        F.when(F.col("role") == loss_role, span).alias("loss"),
    )
    whole = (
        turns.select("tree", "leaf", F.coalesce("score", F.lit(0.0)).alias("score"), turn.alias("turn"))
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf"))
    best = whole.withColumn("rank", rank).where(F.col("rank") <= branches)
    return best.select("tree.tree", "leaf", "rank", F.array_join("turns.text", "").alias("text"), F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(text, END), lambda part: part != "")

    def head(part: Column) -> Column:
        """The role, up to the first > that isn't escaped; escapes are blanked out to find it."""
        plain = F.replace(F.replace(part, F.lit("\\\\"), F.lit("__")), F.lit("\\>"), F.lit("__"))
        first = len("<turn ") + 1
        return F.substring(part, first, F.locate(">", plain) - first)

    return F.transform(
        parts,
        lambda part: F.struct(
            _unescape(head(part)).alias("role"),
            _unescape(F.substring(part, F.length(head(part)) + len("<turn >") + 1, F.length(part))).alias("text"),
        ),
    )


def read_loss(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and end to end."""
    return _unescape(F.array_join(F.transform(loss_spans, lambda s: F.substring(text, s["start"].cast("int") + 1, s["length"].cast("int"))), ""))


def as_reply_trees(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read linear conversations (key, turn, role, text) as trees of one branch.

    Rows go by turn, null first; rows that share a turn all stay, ordered by role and text.
    """
    order = Window.partitionBy(key).orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    numbered = turns.select(F.col(key).alias("tree"), node.alias("node"), "role", "text")
    return numbered.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
