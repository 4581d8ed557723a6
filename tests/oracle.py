"""Compare a job's result with its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shelfwise.sources.tables import SITE_TABLES, SOURCE_TABLES


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES + SITE_TABLES:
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
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    cols, rows = duckdb_result(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: sql={cols} job={df.columns}")
        common = [c for c in df.columns if c in cols]
    else:
        common = df.columns
    idx = [cols.index(c) for c in common]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    got = sorted(spark_rows(df, common), key=_key)
    if len(want) != len(got):
        problems.append(f"row count: sql={len(want)} job={len(got)}")
    if want != got:
        w, g = set(map(repr, want)), set(map(repr, got))
        only_sql = [x for x in want if repr(x) not in g][:3]
        only_job = [x for x in got if repr(x) not in w][:3]
        problems.append(f"rows differ; only in sql: {only_sql}; only in job: {only_job}")
    return problems
