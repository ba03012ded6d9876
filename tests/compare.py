"""Comparable rows of Spark results and of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row

from acctwarden.sources.schemas import TABLES


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable plain values: rows and dicts become tuples, instants naive UTC."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def rows_of(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return sorted((norm(tuple(r[i] for i in idx)) for r in rel.fetchall()), key=repr)
