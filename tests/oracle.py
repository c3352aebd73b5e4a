"""Compare a Spark result with DuckDB running SQL that states the expected result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for i, c in enumerate(df.columns):
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and len(s) and any(hasattr(v, "year") for v in s.dropna()[:5]):
            s = s.map(lambda v: None if v is None or pd.isna(v)
                      else pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None
                      else pd.Timestamp(v).tz_convert("UTC").tz_localize(None))
            s = s.map(lambda v: None if v is None or pd.isna(v) else v.value // 1000).astype(object)
        out[i] = s
    return out


def _cell_equal(a, b, rtol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=1e-9)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    if isinstance(a, (list, tuple, np.ndarray)) and isinstance(b, (list, tuple, np.ndarray)):
        return len(a) == len(b) and all(_cell_equal(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_cell_equal(a[k], b[k], rtol) for k in a)
    return a == b


def _sort_key(row):
    key = []
    for v in row:
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            key.append((0, 0.0, ""))
        elif isinstance(v, (bool, np.bool_)):
            key.append((1, float(bool(v)), ""))
        elif isinstance(v, (int, np.integer)):
            key.append((1, int(v), ""))
        elif isinstance(v, (float, np.floating)):
            key.append((1, float(f"{float(v):.7g}"), ""))
        else:
            key.append((2, 0.0, str(v)))
    return key


def assert_same_rows(spark_df, sql: str, folder: str, rtol: float = 1e-9,
                     con: duckdb.DuckDBPyConnection | None = None) -> int:
    """Assert the Spark DataFrame holds the rows of ``sql`` as a multiset."""
    con = con or duckdb_for(folder)
    want = con.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    g_rows = sorted(_normalise(got).itertuples(index=False, name=None), key=_sort_key)
    w_rows = sorted(_normalise(want).itertuples(index=False, name=None), key=_sort_key)
    for g, w in zip(g_rows, w_rows):
        assert all(_cell_equal(a, b, rtol) for a, b in zip(g, w)), f"Spark {g} != DuckDB {w}"
    return len(got)
