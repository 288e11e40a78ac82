"""URL filtering by host and path rules.

A rule names a host and the start of a path; it fits the host and all its subdomains. Each URL is
expanded into the (host suffix, path prefix) expressions that some rule could equal, these are
joined with the rules on the first four bytes of their digest, and the whole digest is compared
where those agree. Of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's ``url`` by the rules.

    ``rules`` has verdict, host and path, where an empty path fits all. Of several fitting rules
    the longest wins; of equal ones (a rule listed with both verdicts) ``block``. ``pages`` keeps its
    columns and gains host, path, rule (host and path of the rule, or null) and verdict; columns of
    these names are replaced. Pages that no rule fits, such as those without a URL, get ``default``.
    """
    listed = rules.where("host is not null").select("verdict", "host", F.coalesce("path", F.lit("")).alias("path"))
    shape = listed.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = shape[0] or 1, sorted(shape[1]) or [0]  # a URL's longer suffixes equal no rule
    digest = _digest(F.col("host"), F.col("path"))
    listed = listed.select("verdict", F.concat("host", "path").alias("rule"), digest.alias("digest"), F.substring(digest, 1, 8).alias("key"))

    host, path = split_url(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    places = judged.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = places.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
    expressions = expressions.withColumn("wanted", _digest(F.col("suffix"), F.col("prefix"))).withColumn("key", F.substring("wanted", 1, 8))
    fitting = expressions.join(listed, "key").where("wanted = digest")
    strongest = F.max(F.struct(F.length("rule").alias("length"), F.length("suffix").alias("host_length"), F.col("verdict"), F.col("rule")))
    best = fitting.groupBy("host", "path").agg(strongest.alias("best")).select("host", "path", "best.rule", "best.verdict")
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.join(best, ["host", "path"], "left").select(*others, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
