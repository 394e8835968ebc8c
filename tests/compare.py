"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ("schedule_feed", "box_score_feed", "league_transactions",
               "player_universe", "player_info", "game_types")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int):
        return v
    return str(v) if not isinstance(v, str) else v


def spark_rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, cols) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str, cols=None, exclude=()):
    """Assert the Spark frame and the SQL give the same multiset of rows over
    ``cols`` (default: all of the frame's columns but ``exclude``)."""
    cols = [c for c in (cols or df.columns) if c not in exclude]
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
