"""Compare a Spark result with the same report written in SQL for DuckDB.

Both results are turned into sorted lists of normalized tuples: decimals to
strings with their scale, floats rounded to 9 significant digits, instants to
UTC microseconds, arrays element-wise.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["markets", "accounts", "products", "price_changes", "purchases", "purchase_lines",
          "activity", "reviews", "product_vectors", "status_changes", "activity_devices", "region", "nation", "customer", "supplier",
          "part", "orders", "lineitem"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(base_dir: str, sql: str) -> list:
    return normalize(duck(base_dir).execute(sql).fetchall())


def assert_same(df, base_dir: str, sql: str, require_rows: bool = True) -> None:
    got = spark_rows(df)
    want = duck_rows(base_dir, sql)
    if require_rows:
        assert want, "reference SQL returned no rows"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duck  {w}"
