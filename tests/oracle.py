"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("school_register", "employment_records", "activity_catalogue", "census_sheet",
              "department_outlines")

# Results of other jobs that statements build on, by input folder and name.
RESULTS: dict[str, dict[str, object]] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, table in RESULTS.get(folder, {}).items():
        con.register(name, table)
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns=None, digits=6):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(folder, sql, columns=None, digits=6):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def assert_same(df, folder, sql, columns=None, digits=6):
    """The Spark rows equal the SQL rows as multisets (doubles rounded)."""
    columns = columns or df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_sql(folder, sql, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
