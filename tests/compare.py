"""Comparing a Spark result with DuckDB SQL over the same table folder."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("product_stg", "store_stg", "sales_stg", "inventory_stg", "product_dim", "store_dim",
          "calendar_days", "sales_fact", "inventory_fact")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row):
    return tuple((t, "" if v is None else (repr(v) if t != "n" else f"{v:.6f}")) for t, v in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both multisets of rows agree (floats to ``rel``), else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for i, (x, y) in enumerate(zip(a, b)):
        for (tx, vx), (ty, vy) in zip(x, y):
            if tx == "n" and ty == "n":
                if not math.isclose(vx, vy, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {x} != {y}"
            elif (tx, vx) != (ty, vy):
                return f"row {i}: {x} != {y}"
    return None
