"""Compare a Spark result with the same query written in SQL and run on DuckDB."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["country_stats", "prizes", "books", "book_users", "book_ratings"]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return f"{v:.6g}"
        if isinstance(v, list):
            return [coarse(x) for x in v]
        if isinstance(v, dict):
            return {k: coarse(x) for k, x in v.items()}
        return v

    return json.dumps([coarse(v) for v in row], sort_keys=True, default=str)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    return a == b


def spark_rows(df: DataFrame) -> list[list]:
    return [[norm(v) for v in r] for r in df.collect()]


def assert_matches(df: DataFrame, sql: str, base_dir: str, ordered: bool = False) -> None:
    names, expected = duck_rows(sql, base_dir)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    want = [[norm(v) for v in r] for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert close(g, w), (i, g, w)
