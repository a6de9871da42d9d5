"""Run DuckDB SQL over the raw tables and compare its rows with a Spark DataFrame's."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["grids", "band_info", "scenes", "observations", "quality", "rois", "label_features"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sf_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def duck_rows(sf_dir: str, sql: str):
    con = duck(sf_dir)
    res = con.sql(sql)
    cols = res.columns
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sf_dir: str, sql: str, rel=1e-9, abs_=1e-9, ordered=False):
    """Spark rows equal DuckDB rows (same columns, same multiset, doubles within tolerance)."""
    cols, expected = duck_rows(sf_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
