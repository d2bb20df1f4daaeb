"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["form_pages", "form_defs", "response_pages", "watchlist", "stored_forms",
          "stored_form_items", "stored_responses", "stored_answers"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a == b:
        return
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    raise AssertionError(f"{label}: {len(a)} spark rows vs {len(b)} sql rows; "
                         f"spark only {only_a}; sql only {only_b}")
