"""Comparison of Spark results with DuckDB results, for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["facilities", "risk_levels", "model_weights", "scaler_params", "patients", "vitals",
          "score_requests", "app_predictions", "outcomes", "run_epochs", "orders", "labels"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (bool, str)) or isinstance(b, (bool, str)):
            return a == b
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9,
            round_keys: int | None = 9) -> list[str]:
    """Differences between a Spark DataFrame and SQL results (empty = equal).

    Rows are matched after sorting on values rounded to ``round_keys``
    digits, so float noise does not reorder them."""
    problems = []
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
        return problems

    def rounded(row):
        return tuple(round(x, round_keys) if isinstance(x, float) and not math.isinf(x) else
                     (tuple(round(y, round_keys) if isinstance(y, float) else y for y in x)
                      if isinstance(x, tuple) else x) for x in row)

    s_sorted = sorted(s_rows, key=lambda r: _key(rounded(r)))
    d_sorted = sorted(d_rows, key=lambda r: _key(rounded(r)))
    for a, b in zip(s_sorted, d_sorted):
        if not close(a, b, rel, abs_tol):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 3:
                break
    return problems
