"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    """The Spark frame and the SQL give the same multiset of rows."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
