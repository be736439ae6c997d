"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

EXTRACTS = ["customer_attr", "customer_text", "sales_orders", "order_items", "product_text", "product_mat",
            "gazetteer", "geocode_replies"]


def normalize(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) if abs(v) < 1e9 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=repr)


def duckdb_rows(source_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, want) -> None:
    """The same rows as often in any order; sums of doubles may differ in their last digits."""
    def ordered(rows):
        plain = [tuple(float(x) if isinstance(x, decimal.Decimal) else x if isinstance(x, float) else normalize(x) for x in r) for r in rows]
        exact = [tuple("" if isinstance(x, float) else x for x in r) for r in plain]
        near = [tuple(float(f"{x:.6g}") for x in r if isinstance(x, float)) for r in plain]
        return [r for *_, r in sorted(zip(map(repr, exact), near, plain, strict=True), key=lambda k: k[:2])]

    got, want = ordered(got), ordered(want)
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert len(a) == len(b)
        for x, y in zip(a, b, strict=True):
            close = isinstance(x, float) and isinstance(y, float) and (
                math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) or math.isnan(x) and math.isnan(y))
            assert close or x == y, (a, b)
