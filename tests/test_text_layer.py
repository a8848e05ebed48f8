"""Landing the manifest as text matches Python's own rendering of each value."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from orderlens import jobs


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc)
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base + (f".{v.microsecond:06d}" if v.microsecond else "")
    return str(v)


def test_land_as_text_matches_python(spark, sf001):
    table = pq.read_table(f"{sf001}/landing_files.parquet").to_pylist()
    want = sorted(tuple(_text(r[c]) for c in r) for r in table)
    got = sorted(tuple(r) for r in jobs.land_as_text(spark, sf001).collect())
    assert [tuple("" if x is None else x for x in r) for r in got] == [
        tuple("" if x is None else x for x in r) for r in want]
    assert sum(x is None for r in got for x in r) == sum(x is None for r in want for x in r)
