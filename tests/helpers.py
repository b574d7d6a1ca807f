"""Helpers shared by the tests: result normalisation and DuckDB evaluation."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLE_NAMES = ["invoice_body", "invoice_doc", "invoice_item", "product_write", "catalogue", "shop_order"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(v) for v in r) for r in cur.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def same_rows(a, b, ordered: bool = False) -> bool:
    """Equal as multisets (or lists), floats equal up to a relative 1e-9."""
    if len(a) != len(b):
        return False
    if not ordered:
        if Counter(a) == Counter(b):
            return True
        a = sorted(a, key=lambda r: repr(_coarse(r)))
        b = sorted(b, key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(a, b))


def invoice(*lines):
    """An invoice body from (name, price, quantity) lines."""
    import json

    return json.dumps({"items": [{"productJSON": {"name": n, "price": p}, "quantity": q} for n, p, q in lines]})
