"""Measures that a caller defines, and the counts stored by the casting job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import measures
from orderlens.plans.store import warehouse_for


def test_aggregate_columns_and_derived_measures(spark):
    lines = spark.createDataFrame(
        [("a", 1, 10.0, 2.0), ("a", 2, 30.0, 4.0), ("b", 3, 5.0, 1.0)], "market string, order_id int, sales double, quantity double"
    )
    own = {
        "top": F.max("sales"),
        "unit price": measures.derived(lambda sales, units: sales / units, "total_sales", "total_units"),
        "orders": "total_orders",
    }
    found = {r[0]: (r[2], float(r[3]), r[4]) for r in measures.evaluate(lines, ["market"], own, totals=True).collect()}
    assert found["b"] == (5.0, 5.0, 1)
    assert found["a"][0] == 30.0 and abs(found["a"][1] - 40 / 6) < 1e-5
    assert found[None][0] == 30.0 and found[None][2] == 3


def test_measures_built_on_the_callers_measures(spark):
    lines = spark.createDataFrame(
        [("a", 10.0, 2.0, 1.0), ("a", 30.0, 3.0, 2.0), ("b", 5.0, 0.0, 0.0)], "market string, sales double, profit double, quantity double"
    )
    own = {
        "share of best": measures.derived(measures.ratio, "best", "total_sales"),
        "doubled": measures.derived(lambda share: share * 2, "share of best"),
        "total_profit": measures.derived(lambda profit: -profit, "total_profit"),  # inside its own definition the built-in one
        "per_unit": measures.derived(measures.ratio, "total_profit", "total_units"),
    }
    found = measures.evaluate(lines, ["market"], own, totals=True, define={"best": F.max("sales")})
    rows = {r["market"]: [None if x is None else float(x) for x in r[2:]] for r in found.collect()}
    assert rows == {"a": [0.75, 1.5, -5.0, -5 / 3], "b": [1.0, 2.0, 0.0, None], None: [30 / 45, 60 / 45, -5.0, -5 / 3]}


def test_measures_that_need_each_other_or_nothing_known(spark):
    lines = spark.createDataFrame([("a", 1.0)], "market string, sales double")

    def half(x):
        return x / 2

    for own, said in (
        ({"x": measures.derived(half, "y"), "y": measures.derived(half, "z"), "z": measures.derived(half, "y")}, "y -> z -> y"),
        ({"x": measures.derived(half, "x")}, "x -> x"),
        ({"x": measures.derived(half, "unknown")}, "'unknown'"),
    ):
        with pytest.raises(ValueError, match=said):
            measures.evaluate(lines, ["market"], own)


def test_casting_stores_unreadable_values_per_column(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs.cast_columns(spark, folder)
    stored = warehouse_for(spark, folder).read("ops", "cast_errors")
    assert sorted(stored.collect()) == sorted(jobs.typing_errors(spark, folder).collect())
