"""Compare a Spark result with a DuckDB reference result, row for row.

Doubles are rounded (default six places), timestamps normalised to naive UTC,
arrays compared element-wise; both sides are sorted on every column.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _close_rows(raw, ref, places: int) -> bool:
    """Rows equal up to a tolerance of 10^-places (sorted on values rounded coarser)."""
    tol = 10.0 ** -places
    got = sorted((tuple(_norm(v, 12) for v in r) for r in raw), key=lambda r: _key(tuple(_norm(v, places - 3) for v in r)))
    want = sorted((tuple(_norm(v, 12) for v in r) for r in ref), key=lambda r: _key(tuple(_norm(v, places - 3) for v in r)))
    return all(_close(g, w, tol) for g, w in zip(got, want))


def duckdb_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, sql: str, tables: dict[str, str], places: int = 6) -> list[str]:
    """Differences between ``df`` and ``sql`` (empty when they agree)."""
    cols, ref = duckdb_rows(sql, tables)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    raw = [tuple(r) for r in df.collect()]
    got = normalised_rows(raw, places)
    want = normalised_rows(ref, places)
    if got != want and len(got) == len(want) and _close_rows(raw, ref, places):
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    if missing or extra:
        problems.append(f"only in reference: {missing}")
        problems.append(f"only in result: {extra}")
    return problems
