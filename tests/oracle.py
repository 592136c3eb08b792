"""Run reference SQL in DuckDB over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
