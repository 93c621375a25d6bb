"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("plays", "songs", "play_lines", "song_changes", "shown_songs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(df, sql: str, tables_dir: str) -> None:
    """Same column names and the same multiset of rows (floats to 9 decimals)."""
    rel = duck(tables_dir).sql(sql)
    assert list(df.columns) == list(rel.columns)
    got = rows_of(df.collect())
    exp = rows_of(rel.fetchall())
    assert len(got) == len(exp)
    assert got == exp
