"""Compare a Spark result with the DuckDB reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from partnerbook.sources import LANDING_TABLES


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if pd.api.types.is_scalar(v) and not isinstance(v, (str, bytes)) and pd.isna(v):
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        text = str(v).replace("T", " ")[:19]
        return text[:10] if text.endswith("00:00:00") or len(text) == 10 else text
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    cols = columns or list(spark_df.columns)
    assert list(want.columns) == list(spark_df.columns) or columns, (list(want.columns), spark_df.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} reference {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: spark {a} reference {b}"
