"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("users_clean", "orders_clean", "events_clean", "query_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalized_rows(rel.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    cols, got = spark_rows(df)
    dcols, want = duck_rows(con, sql)
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in df.collect()]
        w = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
        assert g == w, "row order differs"
