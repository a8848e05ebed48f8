"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return format(Decimal(v), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in records)


def duckdb_rows(sql: str, folder: str, tables=("order_lines", "order_csv_records", "landing_files")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_records, duck_records, label: str = ""):
    a, b = rows_of(spark_records), rows_of(duck_records)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows\n"
            f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"
        )
