"""Compare a Spark result with the rows of a SQL statement run by DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trips", "trip_lines", "registry", "retention_state")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value) if False else value
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols
    want, have = normalized(expected), normalized(got)
    if want != have:
        missing = list((want - have).items())[:5]
        extra = list((have - want).items())[:5]
        raise AssertionError(
            f"rows differ: expected {sum(want.values())}, got {sum(have.values())}\n"
            f"missing: {missing}\nextra: {extra}"
        )
