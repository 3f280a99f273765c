"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if type(v).__name__ == "date" else v
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = (),
            tol: float = 1e-9) -> list[str]:
    """Row-multiset comparison of the columns both sides share; returns the differences."""
    got = spark_df.toPandas()
    cols = [c for c in expected.columns if c not in ignore]
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} != {len(expected)}"]

    def one(v):
        v = _norm(v)
        if v is None:
            return ""
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return f"{float(v):020.6f}"
        return str(v)[:10] if hasattr(v, "isoformat") else str(v)

    def key(row):
        return tuple(one(v) for v in row)
    g = sorted((tuple(r) for r in got[cols].itertuples(index=False)), key=key)
    e = sorted((tuple(r) for r in expected[cols].itertuples(index=False)), key=key)
    diffs = []
    for rg, re_ in zip(g, e):
        if not all(_same(x, y, tol) for x, y in zip(rg, re_)):
            diffs.append(f"{rg} != {re_}")
            if len(diffs) > 5:
                break
    return diffs
