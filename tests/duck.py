"""Compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["trip_records", "trip_arrivals", "taxi_zones", "payment_types", "rate_codes"]


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def _sorted(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]

    def key(t):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else x if x is not None else 0) for x in t)

    return sorted(rows, key=key)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """The Spark DataFrame holds the same multiset of rows as the statement (floats within tolerance)."""
    got = spark_df.toPandas()
    want = duck_rows(sql, data_dir)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(_sorted(got), _sorted(want)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
