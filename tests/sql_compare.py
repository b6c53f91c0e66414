"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["businesses", "reviews", "friendships", "source_lines", "rated_reviews"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return ("null",)
    if isinstance(v, float):
        return ("null",) if math.isnan(v) else ("num", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    if hasattr(v, "isoformat"):
        return ("ts", pd.Timestamp(v).isoformat())
    if hasattr(v, "tolist"):
        return ("list", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row)
                   for row in pdf[columns].itertuples(index=False, name=None)), key=repr)


def same_rows(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    got = pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=spark_df.columns)
    want = duckdb_rows(folder, sql)
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns {cols} vs {list(want.columns)}"
    g, w = _rows(got, cols), _rows(want, cols)
    if g == w:
        return True, f"{len(g)} rows"
    return False, f"{len(g)} vs {len(w)} rows; e.g. {sorted(set(g) ^ set(w), key=repr)[:2]}"
