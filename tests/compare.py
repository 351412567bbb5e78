"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tenders", "pipe_lengths", "bribery_surveys", "cpv_codes", "indicator_values", "indicator_weights")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if (v is None or (not isinstance(v, str) and pd.isna(v))) else _norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets, doubles within ``rel``."""
    columns = spark_df.columns
    left = spark_df.toPandas()
    right = duckdb_frame(data_dir, sql)
    assert list(right.columns) == list(columns), (list(right.columns), columns)
    a, b = rows_of(left, columns), rows_of(right, columns)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b, strict=True):
        for name, x, y in zip(columns, ra, rb, strict=True):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (name, ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (name, ra, rb)
            else:
                assert x == y, (name, ra, rb)
