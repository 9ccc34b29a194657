"""Comparing job results with DuckDB statements or Python models as multisets of rows."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StructType, TimestampType

TABLES = ("statuses", "messages", "keywords", "subscriptions", "deliveries")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _norm(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StructType):
        items = list(value.values()) if isinstance(value, dict) else list(value)
        return tuple(_norm(v, f.dataType) for v, f in zip(items, dtype.fields))
    if isinstance(dtype, MapType):
        return tuple(sorted(value.items(), key=lambda kv: kv[0]))
    if isinstance(dtype, BinaryType):
        return bytes(value)
    if isinstance(dtype, TimestampType):
        if isinstance(value, int):
            return value
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return (value - _EPOCH) // datetime.timedelta(microseconds=1)
    return value


def spark_rows(df: DataFrame) -> Counter:
    """The rows of a DataFrame as a multiset of normalized tuples."""
    schema = df.schema
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ]
    rows = df.select(*cols).collect()
    return Counter(tuple(_norm(v, f.dataType) for v, f in zip(r, schema.fields)) for r in rows)


def duck_rows(con, sql: str, schema: StructType) -> Counter:
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v, f.dataType) for v, f in zip(r, schema.fields)) for r in rows)


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
