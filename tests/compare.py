"""Row-set comparison of a Spark result with a DuckDB result, order-insensitive, with a
tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["focus_charges", "cost_history", "vm_samples", "hourly_signals", "prediction_log", "actual_costs",
          "score_requests", "model_versions", "drift_profiles"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (str, dt.date)):
        return float(v)
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((2, round(v, 6)))
        else:
            out.append((3, str(v)))
    return out


def close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= abs_ + rel * max(abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, folder: str, sql: str, columns=None, rel=1e-7, abs_=1e-7):
    cols = list(columns or spark_df.columns)
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck(folder, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(norm(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert close(g, w, rel, abs_), f"row differs:\n spark  {g}\n oracle {w}"
