"""Physical plans keep line-level work distributed and inside the JVM."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ranking import number_rows
from orderlens.plans import analysis
from orderlens.plans.gold import fact_sales
from orderlens.plans.silver import silver_orders, winning_rows
from orderlens.plans.store import store_star
from orderlens.sources.tables import Warehouse, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The node line right below each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return read_table(spark, sf0001, "order_lines", spread=False)


@pytest.fixture(scope="module")
def stored(spark, lines):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plans-"), register=False)
    clean = wh.write(silver_orders(lines), "silver", "orders_clean")
    return clean, store_star(wh, clean)


def test_silver_has_no_python_and_limits_groups_before_the_shuffle(lines):
    plan = _plan(silver_orders(lines))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    # The top-1 filter runs as a group limit on both sides of the exchange on the line id.
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_winner_pick_shuffles_once(lines):
    assert _plan(winning_rows(lines)).count("Exchange hashpartitioning") == 1


def test_fact_lookups_broadcast_stored_dimensions_without_single_partition_steps(stored):
    clean, star = stored
    plan = _plan(fact_sales(clean, star.dim_customers, star.dim_products, star.dim_geography))
    assert plan.count("BroadcastHashJoin") >= 3, plan
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan


def test_dense_numbering_sends_only_partition_counts_to_one_partition(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("v"), F.col("id"))
    plan = _plan(number_rows(df, [F.col("v").asc(), F.col("id").asc()], out="rn"))
    inputs = _single_partition_inputs(plan)
    assert inputs, plan
    assert all("_part" in line and "v#" not in line for line in inputs), inputs


def test_region_query_reads_only_the_fact_columns_it_needs(stored):
    _, star = stored
    plan = _plan(analysis.region_on_time(star))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    fact_schema = [s for s in schemas if "is_late" in s]
    assert fact_schema == ["struct<geo_key:bigint,late_delivery_risk:int,is_late:boolean>"], schemas
    assert "BroadcastHashJoin" in plan
