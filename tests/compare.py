"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v))
                 for v in row)


def compare_rows(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-6
                 ) -> list[str]:
    """Differences between two row lists compared as multisets (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) > 5:
                break
    return problems


def compare_query(spark_df, tables_dir: str, sql: str, tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and ``sql`` run by DuckDB over ``tables_dir``."""
    con = duckdb_connection(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    sql_rows = rel.fetchall()
    problems = []
    if names != spark_df.columns:
        problems.append(f"columns {spark_df.columns} != {names}")
    spark_rows = [tuple(r) for r in spark_df.collect()]
    return problems + compare_rows(spark_rows, sql_rows, tol)
