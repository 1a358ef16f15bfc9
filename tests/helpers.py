"""Helpers comparing Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDING_TABLES = ("yellow_trips", "green_trips", "yellow_resend", "green_resend", "yellow_recent", "taxi_zones", "payment_types")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, scale: str = "sf0.01", folder: str | None = None):
    """Run expected-result SQL in DuckDB over the landing tables; return (columns, rows)."""
    folder = folder or data_dir(scale)
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if abs(v) > 1e-9 else "0"))
        else:
            out.append((1, str(v)))
    return out


def rows_match(left, right, rel=1e-9, abs_tol=1e-6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return False, f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
                elif not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
            elif u != w:
                return False, f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
    return True, ""


def assert_matches_sql(df, sql: str, scale: str = "sf0.01", folder: str | None = None):
    cols, expected = duck_rows(sql, scale, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, why = rows_match(got, expected)
    assert ok, why
