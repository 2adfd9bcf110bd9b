"""Helpers for tests: collected rows, and a DataFrame compared with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def rows(df, *cols):
    """Collected rows as sorted tuples of the given columns (all when none given)."""
    names = list(cols) or df.columns
    return sorted(tuple(r[c] for c in names) for r in df.collect())


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cols, exp = duckdb_rows(folder, sql)
    exp = sorted(exp, key=_key)
    assert df.columns == cols
    assert len(got) == len(exp)
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b, rel)]
    assert not bad, bad[:3]
