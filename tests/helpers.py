"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["hotel_bookings", "booking_csv_lines", "status_changes"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip("0: ") == "" else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(a, b, tol, unit=0.0):
    """Equal, or numbers within a relative ``tol`` or an absolute ``unit``; whole numbers never differ."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) or isinstance(b, int):
        return a == b
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(unit, tol * max(1.0, abs(b)))
    return a == b


def _last_place(column: str) -> float:
    """One unit in the last place of a rounded column: rates and shares have four places, means two."""
    return 0.000101 if column.endswith(("_rate", "_share")) else 0.0101


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9,
                rounded: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    units = [_last_place(c) if rounded else 0.0 for c in got.columns]
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, tol, unit) for a, b, unit in zip(rg, re_, units)), (rg, re_)
