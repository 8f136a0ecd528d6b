"""Comparing a Spark result with rows from a reference: as multisets, floats approximately."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str, tables=("feed_log", "text_log", "socket_lines", "group_commits")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    """Empty when both hold the same rows; else a short description of the difference."""
    a, b = as_bag(spark_rows), as_bag(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, reference {sum(b.values())}; only spark: {only_a}; only reference: {only_b}"
