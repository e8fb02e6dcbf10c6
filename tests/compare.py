"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def normalize(value):
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    # One thread avoids an internal dictionary-cache assertion in this DuckDB build.
    con.execute("SET threads = 1")
    for path in sorted(Path(folder).glob("*.parquet")):
        name = path.stem
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same(df: DataFrame, folder: str, sql: str) -> int:
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    key = repr
    missing = sorted(set(expected) - set(got), key=key)[:5]
    extra = sorted(set(got) - set(expected), key=key)[:5]
    assert sorted(got, key=key) == sorted(expected, key=key), f"missing={missing} extra={extra}"
    return len(got)
