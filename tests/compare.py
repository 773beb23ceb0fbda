"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
            out[c] = s.map(lambda v: None if pd.isna(v) else str(v))
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else round(float(v), 6))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else bool(v))
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else int(v))
        else:
            out[c] = s.map(_scalar)
    out = out.astype(object).where(pd.notna(out), None)
    return out.sort_values(list(out.columns), key=lambda col: col.map(repr)).reset_index(drop=True)


def _scalar(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return str(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return str(pd.Timestamp(v))
    if isinstance(v, (pd.Timestamp,)):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if pd.isna(v) if not isinstance(v, (dict, bytes, bytearray)) else False:
        return None
    return v


def assert_same_rows(spark_df, duck, sql: str):
    got = spark_df.toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normal(got), _normal(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    mismatch = [(a, b) for a, b in zip(g.itertuples(index=False), w.itertuples(index=False)) if tuple(a) != tuple(b)]
    assert not mismatch, f"{len(mismatch)} rows differ, first: {mismatch[:3]}"
