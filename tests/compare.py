"""Helpers comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("wine_samples", "drive_models", "drives", "drive_scores", "files")


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def mismatches(spark_rows: pd.DataFrame, sql_rows: pd.DataFrame, key, rel=1e-9, limit=5):
    """Rows that differ between the two results, matched on ``key`` columns."""
    key = list(key)
    problems = []
    if sorted(spark_rows.columns) != sorted(sql_rows.columns):
        return [("columns", list(spark_rows.columns), list(sql_rows.columns))]
    if len(spark_rows) != len(sql_rows):
        problems.append(("row count", len(spark_rows), len(sql_rows)))

    def keyed(df):
        out = {}
        for row in df.to_dict("records"):
            out[tuple(_norm(row[k]) for k in key)] = row
        return out

    a, b = keyed(spark_rows), keyed(sql_rows)
    for k in sorted(set(a) | set(b), key=repr):
        if k not in a or k not in b:
            problems.append(("missing key", k, k in a, k in b))
        else:
            for c in spark_rows.columns:
                if not same_value(a[k][c], b[k][c], rel):
                    problems.append((k, c, a[k][c], b[k][c]))
        if len(problems) >= limit:
            break
    return problems
