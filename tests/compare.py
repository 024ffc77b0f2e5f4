"""Compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "late_lines", "segment_lookup", "cadence_policy",
          "lineitem", "orders", "customer", "nation", "part"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(pdf: pd.DataFrame, float_cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        if c in float_cols:
            out[c] = pd.to_numeric(pdf[c], errors="coerce").astype(float)
        else:
            out[c] = pdf[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                                else str(pd.Timestamp(v)) if isinstance(v, (pd.Timestamp, np.datetime64, dt.date))
                                else str(v))
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6,
                        atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    float_cols = [c for c in expected.columns
                  if pd.api.types.is_float_dtype(expected[c]) or pd.api.types.is_float_dtype(actual[c])]
    a = _normalise(actual, float_cols)
    e = _normalise(expected, float_cols)
    keys = [c for c in a.columns if c not in float_cols]
    # Sort by the exact columns, then by rounded floats, so equal keys line up.
    for frame in (a, e):
        for c in float_cols:
            frame["_r_" + c] = frame[c].round(4)
    order = keys + ["_r_" + c for c in float_cols]
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        mism = (a[c].fillna("<null>") != e[c].fillna("<null>"))
        assert not mism.any(), f"column {c} differs:\n{a[mism].head()}\n{e[mism].head()}"
    for c in float_cols:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        ok = both_nan | np.isclose(x, y, rtol=rtol, atol=atol)
        assert ok.all(), f"column {c} differs:\n{a[~ok][[*keys[:3], c]].head()}\n{e[~ok][[*keys[:3], c]].head()}"
