"""Compare a Spark result with a DuckDB reference query on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("web_events", "feed_lines", "session_store", "attribution_store", "health_log")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", round(float(v), 6)) if abs(v) < 2**52 else ("int", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "num":
        return ("num",)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y, rel: float = 1e-6) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 2 and x[0] == "num" and y[0] == "num":
            return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6)
        return all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _tolerant_equal(a: Counter, b: Counter) -> bool:
    """Equal up to float tolerance: rows sorted by their non-float fields."""
    ra, rb = sorted(a.elements(), key=lambda r: repr((_coarse(r), r))), sorted(b.elements(), key=lambda r: repr((_coarse(r), r)))
    return len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))


def compare(spark_rows, duck_rows, limit: int = 8):
    """Return a list of difference lines (empty when equal as multisets)."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b or _tolerant_equal(a, b):
        return []
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    out = [f"spark rows={sum(a.values())} reference rows={sum(b.values())}"]
    out += [f"  spark only: {r}" for r in sorted(only_a, key=repr)[:limit]]
    out += [f"  reference only: {r}" for r in sorted(only_b, key=repr)[:limit]]
    return out
