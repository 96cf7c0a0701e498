"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from cropcost.sources.tables import ALL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"%.{digits}g" % v)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], tuple):
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out, cols


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 8) -> int:
    spdf = spark_df.toPandas()
    assert list(spdf.columns) == list(duck_pdf.columns), (list(spdf.columns), list(duck_pdf.columns))
    a, _ = rows_of(spdf, digits)
    b, _ = rows_of(duck_pdf, digits)
    if a != b and _close(a, b):
        return sum(a.values())
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs duckdb {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}"
        )
    return sum(a.values())


def _coarse(row):
    return tuple(float(f"%.4g" % v) if isinstance(v, float) else v for v in row)


def _key(row):
    return tuple((x is None, str(x)) for x in _coarse(row))


def _values_close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_values_close(p, q) for p, q in zip(x, y))
    return x == y


def _close(a: Counter, b: Counter) -> bool:
    """Rows equal up to a relative tolerance on floats (order-dependent sums)."""
    ra = sorted(a.elements(), key=_key)
    rb = sorted(b.elements(), key=_key)
    return len(ra) == len(rb) and all(_values_close(x, y) for x, y in zip(ra, rb))
