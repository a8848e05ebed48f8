"""Rebuilding layers and overwriting tables is repeatable and counts rows back from storage."""

from __future__ import annotations

import tempfile

from orderlens.plans import layers
from orderlens.sources.tables import Warehouse, read_table


def test_layer_rebuild_twice_gives_same_tables(spark, sf0001):
    lines = read_table(spark, sf0001, "order_lines")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layers-"), register=False)
    first = sorted(tuple(r) for r in layers.layer_rebuild(wh, lines).collect())
    second = sorted(tuple(r) for r in layers.layer_rebuild(wh, lines).collect())
    assert first == second
    counts = {(layer, table): n for layer, table, n in first}
    assert counts[("bronze", "orders_raw")] == lines.count()
    assert counts[("gold", "fact_sales")] == counts[("silver", "orders_clean")]
    assert len(first) == 7


def test_table_overwrite_replaces_content(spark, sf0001):
    lines = read_table(spark, sf0001, "order_lines")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="overwrite-"), register=False)
    assert layers.table_overwrite(wh, lines.limit(10), "bronze", "orders_raw").first().n_rows == 10
    assert layers.table_overwrite(wh, lines, "bronze", "orders_raw").first().n_rows == lines.count()
