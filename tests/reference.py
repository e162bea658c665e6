"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["page_views", "curriculum_lines", "access_log", "cohorts", "parcels", "predictions", "type_codes", "grocery_customers", "lemonade"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """One comparable form per value: None, float (any number), datetime, bool or str."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, type(v).__name__, round(v, 4) if isinstance(v, float) else (v if v is not None else 0)) for v in row)


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, tolerance: float = 1e-6, loose: tuple[str, ...] = ()):
    """Same columns, same multiset of rows; doubles agree to ``tolerance``.

    Columns in ``loose`` may be null on one side where the other is tiny-band noise.
    """
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref_df.columns), (cols, list(ref_df.columns))
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(ref_df, cols), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    bad = 0
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance):
                continue
            if c in loose:
                bad += 1
                continue
            raise AssertionError(f"column {c}: {x!r} != {y!r} in {ra} vs {rb}")
    assert bad <= max(2, len(a) // 100), bad
