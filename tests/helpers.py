"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "newswire_lines", "abstract_lines", "rating_lines", "rating_events", "count_lines", "factor_checkpoint",
    "published_weights", "language_codes", "documents", "labels", "orders", "lineitem",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    a = normalized([tuple(r) for r in spark_rows])
    b = normalized(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
