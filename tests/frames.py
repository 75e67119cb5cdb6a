"""Comparing a Spark result with a DuckDB result or an expected table."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_views(base: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif isinstance(s.dtype, pd.api.extensions.ExtensionDtype) and pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64")
        elif s.dtype == object:
            out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _sort_key(v):
    if _is_null(v):
        return (1, "")
    return (0, repr(v))


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    exact = [c for c in df.columns if not _is_float(df[c])]
    floats = [c for c in df.columns if _is_float(df[c])]
    keyed = df.copy()
    keys = []
    for c in exact:
        keyed[f"__k_{c}"] = keyed[c].map(_sort_key)
        keys.append(f"__k_{c}")
    for c in floats:
        keyed[f"__k_{c}"] = keyed[c].astype("float64").round(4).fillna(np.inf)
        keys.append(f"__k_{c}")
    if keys:
        keyed = keyed.sort_values(keys, kind="mergesort")
    return keyed[list(df.columns)].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _sorted(_normalise(actual))
    e = _sorted(_normalise(expected))
    for c in a.columns:
        x, y = a[c], e[c]
        if _is_float(x) or _is_float(y):
            xv = x.astype("float64").to_numpy()
            yv = y.astype("float64").to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} values differ, e.g. {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xa = [None if _is_null(v) else v for v in x]
            ya = [None if _is_null(v) else v for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xa, ya)) if p != q]
            assert not bad, f"column {c}: {len(bad)} values differ, e.g. {[(xa[i], ya[i]) for i in bad[:3]]}"
