"""Helpers shared by the tests: DuckDB views over Parquet tables and result comparison."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "sales_fact", "sales_landing", "date_dim", "product_dim", "customer_dim", "store_dim",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalize(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, float):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    """Order rows by value; numbers by 12 significant digits so both engines' doubles sort alike."""
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            number = float(v)
            out.append((1, math.inf if math.isnan(number) else float(f"{number:.12g}"), ""))
        else:
            out.append((2, 0.0, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> str | None:
    """None when the two row lists match (as multisets unless ``ordered``), else a description."""
    a = [tuple(normalize(v) for v in r) for r in actual]
    e = [tuple(normalize(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != expected {len(e)}; first actual {a[:3]}, first expected {e[:3]}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"row {i}: {x} != expected {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
