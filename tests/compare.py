"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "listings", "listing_lines", "reviews", "artists", "student_train", "student_test",
    "labelled_points", "saved_models", "lineitem", "orders", "documents", "embeddings", "part",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    """Comparable form of a cell; floats rounded to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v) or v == 0:
            return v
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def _rows(df: pd.DataFrame, digits: int) -> list:
    return [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    """Same columns and the same rows (as a multiset unless ``ordered``), floats within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got, 15), _rows(expected, 15)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        key = lambda r: repr(_norm(r, 5))  # coarse key so tiny float noise sorts alike
        g, e = sorted(g, key=key), sorted(e, key=key)
    diff = [(a, b) for a, b in zip(g, e) if not _close(a, b, rel)]
    assert not diff, diff[:5]
