"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("mix_docs", "flow_docs", "api_responses", "zone_payloads")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(s: pd.Series) -> pd.Series:
    if str(s.dtype).startswith("datetime"):
        s = pd.to_datetime(s)
        if s.dt.tz is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype(str).where(s.notna(), None)
    return s.astype(object).map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else str(v))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.copy()
    e = expected.copy()
    for c in a.columns:
        if a[c].dtype.kind not in "fiu" or e[c].dtype.kind not in "fiu":
            a[c] = _norm(a[c])
            e[c] = _norm(e[c])
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    e = e.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = (x == y) | (x.isna() & y.isna())
        bad = np.where(~np.asarray(ok))[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"


def check_against_sql(df, data_dir: str, sql: str, key: list[str], tol: float = 1e-9) -> None:
    expected = duck(data_dir).sql(sql).df()
    assert_same(df.toPandas(), expected, key, tol)
