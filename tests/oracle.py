"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["towns", "streets", "addresses", "units", "unit_purposes", "unit_buildings", "buildings",
          "moorings", "regions", "parking_rows", "road_segments", "air_readings", "register_messages",
          "garage_states"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat() if not hasattr(v, "tzinfo") or v.tzinfo is None else \
            v.replace(tzinfo=None).isoformat()
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def assert_same(df, folder: str, sql: str, digits: int = 6):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df, digits)
    exp = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatch = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatch, mismatch[:5]
