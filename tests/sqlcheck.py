"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["dwellings", "appraisal_requests", "cell_samples", "cell_ranges", "player_seasons",
          "images", "unlabeled_images", "points"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) >= 1:
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(r):
    out = []
    for x in r:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def mismatch(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows in any order, else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} != {len(want)}"
    a = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False, name=None)), key=_key)
    b = sorted(([_norm(v) for v in r] for r in want.itertuples(index=False, name=None)), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(tuple(x), tuple(y)):
            return f"row {i}: {x} != {y}"
    return None
