"""Values at the edge of a rule: line breaks after numbers, differences of exactly the tolerance, large inputs."""

from __future__ import annotations

from orderlens.functions.typing import to_date_mdy, to_decimal, to_long
from orderlens.operators.quality import compare_values
from orderlens.sources import tables


def test_text_with_a_line_break_does_not_type(spark):
    df = spark.createDataFrame([("12\n", "1/2/2016 3:04\n"), ("12", "1/2/2016 3:04")], "n string, d string")
    rows = df.select(to_long("n"), to_decimal("n"), to_date_mdy("d")).collect()
    assert list(rows[0]) == [None, None, None]
    assert None not in list(rows[1])


def test_a_difference_of_exactly_the_tolerance_matches(spark):
    left = spark.createDataFrame([("a", 0.3125), ("b", 0.3125)], "k string, x double")
    right = spark.createDataFrame([("a", 0.313), ("b", 0.3131)], "k string, y double")
    found = {r.k: r.matches for r in compare_values(left, right, "k", "x", "y", 0.0005).collect()}
    assert found == {"a": True, "b": False}


def test_only_small_inputs_are_spread(spark, sf0001, monkeypatch):
    df = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    assert tables.spread_input(df) is not df
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 0)
    assert tables.spread_input(df) is df
