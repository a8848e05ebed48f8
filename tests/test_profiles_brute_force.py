"""Profiles and CSV tokenising checked against plain-Python brute force over the sample tables."""

from __future__ import annotations

import csv
import io
import re

import numpy as np
import pyarrow.parquet as pq

from orderlens import jobs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _column(folder, table, name):
    return pq.read_table(f"{folder}/{table}.parquet", columns=[name]).column(0).to_pylist()


def test_profile_numeric_matches_numpy(spark, sf001):
    got = {r.column_name: r for r in jobs.profile_numeric(spark, sf001).collect()}
    for name in jobs.KEY_MEASURE_COLUMNS:
        values = np.array(
            [float(v.strip(" ")) for v in _column(sf001, "order_lines", name)
             if v is not None and NUMBER.fullmatch(v.strip(" "))]
        )
        row = got[name]
        assert row.n == len(values)
        q25, q50, q75 = np.quantile(values, [0.25, 0.5, 0.75])  # linear interpolation at q*(n-1)
        for want, have in [(values.mean(), row.mean), (values.std(ddof=1), row.std), (values.min(), row.min),
                           (q25, row.p25), (q50, row.p50), (q75, row.p75), (values.max(), row.max)]:
            assert abs(round(want, 2) - have) <= 0.0100001, (name, want, have)


def test_approx_quartiles_are_values_near_the_exact_rank(spark, sf001):
    got = {r.column_name: r for r in jobs.approx_profile_quartiles(spark, sf001).collect()}
    for name in jobs.KEY_MEASURE_COLUMNS:
        values = sorted(float(v.strip(" ")) for v in _column(sf001, "order_lines", name)
                        if v is not None and NUMBER.fullmatch(v.strip(" ")))
        n = len(values)
        assert got[name].n == n
        for q, have in [(0.25, got[name].p25), (0.5, got[name].p50), (0.75, got[name].p75)]:
            ranks = [i for i, v in enumerate(values, start=1) if v == have]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_csv_ingest_matches_python_csv(spark, sf001):
    records = pq.read_table(f"{sf001}/order_csv_records.parquet").to_pylist()
    got = {(r.source_file, r.record_no): list(r.fields) for r in jobs.csv_ingest(spark, sf001).collect()}
    expected = {}
    for rec in records:
        text = rec["record_text"]
        if text is None or not text.strip():
            continue
        fields = next(csv.reader(io.StringIO(text), strict=False))
        expected[(rec["source_file"], rec["record_no"])] = fields
    assert set(got) == set(expected)
    for key, fields in expected.items():
        # Python's csv gives '' for both empty forms; compare with nulls read as ''.
        assert [f if f is not None else "" for f in got[key]] == fields, key


def test_profile_duplicates_and_empties_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/order_lines.parquet")
    rows = table.drop(["source_file", "landed_at"]).to_pylist()
    distinct = {tuple(r.values()) for r in rows}
    assert jobs.profile_duplicate_rows(spark, sf001).first().duplicates == len(rows) - len(distinct)
    empties = sorted(c for c in table.column_names if all(v in (None, "") for v in table.column(c).to_pylist()))
    assert sorted(r.column_name for r in jobs.drop_empty_columns(spark, sf001).collect()) == empties
