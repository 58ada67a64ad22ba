"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("review_rows", "review_file_lines", "review_logits", "sentiment_terms")


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _as_utc_naive(v) -> datetime.datetime:
    """A date or timestamp (naive, or aware in any zone) as a naive UTC datetime."""
    ts = pd.Timestamp(v)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def _norm(v):
    """One comparable Python value: NULL-likes to None, numbers to float,
    arrays to tuples, dates and timestamps to naive UTC datetimes."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.date, np.datetime64)):
        return _as_utc_naive(v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    return v


def _rows(df: pd.DataFrame):
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    """Exact columns first, then floats to 9 decimals, so float noise cannot pair rows crosswise."""
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple(round(v, 9) for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-9):
    """Same columns, and the same multiset of rows up to ``tol`` on floats."""
    got_pd = spark_df.toPandas()
    want_pd = duck_frame(sql, data_dir)
    assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    got = sorted(_rows(got_pd), key=_sort_key)
    want = sorted(_rows(want_pd), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row differs:\n got  {g}\n want {w}"
