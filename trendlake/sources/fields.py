"""Which fields raw JSON payloads hold, whatever their format."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.stamps import snapshot_date
from trendlake.session import let_workers_import

JSON_TYPES = {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _not_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def body_fields(body: str | None) -> set[tuple[str, str]]:
    """The (path, type) pairs in one body: ``$`` is the whole, ``.name`` a member and ``[]`` any element.

    A body that is NULL or not one complete JSON value gives ``$`` as ``invalid``, and so does one
    nested too deeply to be read.
    """
    try:
        # Objects are read as tuples of their members, so repeated names are all seen.
        whole = json.loads(body or "", object_pairs_hook=tuple, parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found, left = set(), [("$", whole)]
    while left:
        path, value = left.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            left += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            left += [(f"{path}[]", element) for element in value]
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = Counter((*field, day) for body, day in zip(batch["body"], batch["day"]) for field in body_fields(body))
        # Half of a surrogate pair, which JSON can escape, has no place in a Spark string.
        rows = [(path.encode(errors="replace").decode(), *rest, n) for (path, *rest), n in seen.items()]
        yield pd.DataFrame(rows, columns=["path", "json_type", "day", "payloads"])


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Every field of the payloads' ``body`` by path and type: payloads that have it, first and last snapshot date.

    Tasks count fields as they read the bodies, so only counts are shuffled.
    """
    let_workers_import(payloads.sparkSession)
    counted = payloads.select("body", snapshot_date("extraction_at").alias("day")).mapInPandas(
        _count_fields, "path string, json_type string, day date, payloads long"
    )
    return counted.groupBy("path", "json_type").agg(
        F.sum("payloads").alias("payloads"), F.min("day").alias("first_seen"), F.max("day").alias("last_seen")
    )
