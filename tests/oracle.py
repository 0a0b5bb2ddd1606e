"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("image_rows", "batch_files", "record_files", "export_lines", "runs", "score_lines", "class_map")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns, places: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()), key=repr)


def assert_same(df, data_dir: str, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(duck(data_dir), sql, df.columns, places)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g!r:.300} != {w!r:.300}"
