"""Tables released together: a fault or a stop on the way leaves the stored ones as they were."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.plans import layers
from orderlens.plans.gold import build_star
from orderlens.plans.silver import silver_orders
from orderlens.plans.store import read_star, store_star
from orderlens.sources.tables import Warehouse, read_table
from tests.compare import assert_same, spark_rows


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="release-"), register=False)


def state(wh):
    return {(layer, t): sorted(map(repr, spark_rows(wh.read(layer, t)))) for layer, tables in layers.LAYER_TABLES.items() for t in tables}


@pytest.mark.parametrize("fault", ["repeated", "null"])
def test_a_bad_primary_key_leaves_the_star_untouched(spark, sf0001, wh, fault):
    clean = silver_orders(read_table(spark, sf0001, "order_lines")).where("order_item_id is not null").cache()
    first = clean.agg(F.min("order_item_id")).first()[0]
    spoiled = {"repeated": clean.union(clean.limit(1)), "null": clean.withColumn("order_item_id", F.nullif("order_item_id", F.lit(first)))}
    store_star(wh, clean.where("order_item_id % 2 = 0"))
    before = {name: sorted(map(repr, spark_rows(df))) for name, df in read_star(wh).tables().items()}
    with pytest.raises(ValueError):
        store_star(wh, spoiled[fault])
    assert {name: sorted(map(repr, spark_rows(df))) for name, df in read_star(wh).tables().items()} == before
    store_star(wh, clean)
    assert_same(spark_rows(read_star(wh).fact_sales), spark_rows(build_star(clean).fact_sales), "star after a good build")


def test_a_stop_between_layers_changes_nothing(spark, sf0001, wh, monkeypatch):
    lines = read_table(spark, sf0001, "order_lines")
    layers.layer_rebuild(wh, lines.where("order_id like '%1'"))
    before = state(wh)

    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(layers, "store_star", stop)
        with pytest.raises(KeyboardInterrupt):
            layers.layer_rebuild(wh, lines)
    assert state(wh) == before
    layers.layer_rebuild(wh, lines)
    assert wh.read("bronze", "orders_raw").count() == lines.count()


def test_two_releases_at_once_do_not_overwrite_each_other(spark, wh):
    first, second = wh.release(), wh.release()
    first.write(spark.range(3), "gold", "a")
    second.write(spark.range(5), "gold", "b")
    first.publish()
    with pytest.raises(RuntimeError):
        second.publish()
    assert wh.read("gold", "a").count() == 3 and not wh.released()[1].get("gold.b")
    wh.write(spark.range(9), "gold", "a")
    assert wh.read("gold", "a").count() == 9
