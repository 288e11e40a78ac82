"""Run a job's reference SQL in DuckDB over the same landed tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from trendlake.session import LANDED_TABLES


def duckdb_rows(landed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(landed_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(x) for x in r) for r in rows]
    return sorted(out, key=repr)
