"""Helpers to compare a Spark result with an expected pandas frame."""

import math

import numpy as np
import pandas as pd

TABLES = ["spans", "logs", "metric_points", "histogram_points", "session_rows", "session_events", "otlp_exports", "scrape_bodies", "edge_groups", "alert_rules"]


def duckdb_frame(folder, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9):
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    key_idx = [cols.index(k) for k in keys]
    a = sorted(_rows(actual, cols), key=lambda r: tuple(str(r[i]) for i in key_idx))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(str(r[i]) for i in key_idx))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r} in row {ra}"
