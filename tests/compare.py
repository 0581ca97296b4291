"""Order-free comparison of a Spark result with a DuckDB result, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("fact_bookings", "fact_aggregated_bookings", "dim_hotels", "dim_date", "dim_rooms", "booking_extract")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 3):.3f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


def mismatches(left: list[tuple], right: list[tuple], limit: int = 5, abs_tol: float = 1e-6) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    lhs = sorted(([_norm(v) for v in r] for r in left), key=_sort_key)
    rhs = sorted(([_norm(v) for v in r] for r in right), key=_sort_key)
    out = []
    for a, b in zip(lhs, rhs):
        if len(a) != len(b) or not all(_close(x, y, abs_tol) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
