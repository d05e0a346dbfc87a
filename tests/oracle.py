"""Compare a Spark job with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["visit_log", "access_lines", "ip_rules", "note_lines", "teacher_lines", "score_lines", "user_rows", "documents"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered_by_pos: str | None = None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    gc, wc = Counter(got), Counter(want)
    if gc != wc:
        missing = list((wc - gc).elements())[:5]
        extra = list((gc - wc).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}")
    if ordered_by_pos:
        idx = df.columns.index(ordered_by_pos)
        positions = [r[idx] for r in got]
        assert positions == sorted(positions), "rows are not delivered in position order"
    return got
