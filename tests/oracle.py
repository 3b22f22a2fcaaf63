"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sortable(row, float_digits=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((x is None, "num", f"{round(x, float_digits):.{float_digits}f}"))
        elif isinstance(x, int) and not isinstance(x, bool):
            out.append((False, "num", f"{float(x):.{float_digits}f}"))
        else:
            out.append((x is None, type(x).__name__, str(x)))
    return tuple(out)


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-6, abs_tol: float = 1e-6):
    spark_cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    got_sorted = sorted(got, key=_sortable)
    want_sorted = sorted(want, key=_sortable)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        for a, b, c in zip(g, w, spark_cols):
            assert _close(a, b, rel, abs_tol), (c, g, w)
