"""Compare a Spark DataFrame with reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("datasets", "input_files", "point_lines", "weighted_points", "summary_snapshots", "embeddings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "timestamp") and not isinstance(v, (int, float)):
        return round(v.timestamp(), 6)
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_matches(spark_df, con, sql, key, tol=1e-9):
    """Same rows (matched on ``key``) with floats equal within ``tol``."""
    columns = list(spark_df.columns)
    got = rows_of(spark_df, columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(r[names.index(c)]) for c in columns) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    kidx = [columns.index(k) for k in key]
    g = {tuple(r[i] for i in kidx): r for r in got}
    w = {tuple(r[i] for i in kidx): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == w.keys(), f"keys differ, e.g. {sorted(set(g) ^ set(w), key=str)[:5]}"
    bad = [(k, g[k], w[k]) for k in g if not _close(g[k], w[k], tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
