"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd

TABLES = ["runs", "grid_frames", "particle_frames", "batch_log_lines", "broker_log_lines", "dstat_lines"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_scalar(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        delta = v - datetime.datetime(1970, 1, 1)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_scalar(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else f"{v:.5g}")
        elif isinstance(v, tuple):
            out.append(str(tuple(f"{x:.5g}" if isinstance(x, float) else x for x in v)))
        else:
            out.append(repr(v))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_scalar(v) for v in r) for r in df.itertuples(index=False, name=None)]


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB query."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, duck_result, columns: Sequence[str] | None = None, rel=1e-6, abs_=1e-6):
    """Spark DataFrame and DuckDB result (names, rows) hold the same multiset of rows."""
    names, duck_list = duck_result
    columns = list(columns or spark_df.columns)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    idx = [names.index(c) for c in columns]
    left = [tuple(_norm_scalar(v) for v in r) for r in spark_df.select(*columns).collect()]
    right = [tuple(_norm_scalar(r[i]) for i in idx) for r in duck_list]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = all(close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {b}"
