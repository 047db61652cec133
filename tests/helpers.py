"""Multiset comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("translog", "rewards", "model_import", "requests", "log_files")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        text = pd.Timestamp(v).isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False)]


def _key(r):
    return tuple("~" if v is None else (f"{v:.6e}" if isinstance(v, float) else str(v)) for v in r)


def difference(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both are the same multiset of rows, else a description of the first difference."""
    if len(got) != len(expected):
        return f"{len(got)} rows, expected {len(expected)}"
    for x, y in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        for u, v in zip(x, y):
            if isinstance(u, tuple) and isinstance(v, tuple):
                if difference([u], [v], rel) is not None:
                    return f"{x} != {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if (u is None) != (v is None) or (u is not None and not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12)):
                    return f"{x} != {y}"
            elif isinstance(u, (bool, np.bool_)) or isinstance(v, (bool, np.bool_)):
                if bool(u) != bool(v):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows(con.execute(sql).fetchdf())


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())
