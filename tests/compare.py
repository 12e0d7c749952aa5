"""Helpers to compare Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

RAW_TABLES = ("orders_raw", "inventory_raw", "survey_responses", "cart_messages", "orders_arrivals")


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, table_dir: str):
    import duckdb

    con = duckdb.connect()
    # a zone with a half-hour offset: the reference SQL must not depend on the session zone
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in RAW_TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_bag(spark_df, expected_rows, columns=None):
    got = bag(spark_rows(spark_df))
    want = bag(expected_rows)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
