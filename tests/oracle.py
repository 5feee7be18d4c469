"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "datasets", "principals", "group_grants", "film_credits", "pet_records", "record_updates",
    "upload_files", "query_requests", "field_searches", "listing_files", "customer", "orders", "part", "lineitem", "supplier", "nation", "region",
]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, sql: str, folder: str, check_columns: bool = True) -> None:
    cols, expected = duckdb_rows(sql, folder)
    actual = [tuple(r) for r in df.collect()]
    if check_columns:
        assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    a, e = normalise(actual), normalise(expected)
    if a != e:
        a_set, e_set = set(a), set(e)
        extra = [r for r in a if r not in e_set][:5]
        missing = [r for r in e if r not in a_set][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; extra {extra}; missing {missing}")
