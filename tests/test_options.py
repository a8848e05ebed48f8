"""Operator options: raising on bad values, parsed-date winners, other groupings and sinks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import clean
from orderlens.plans import analysis, layers
from orderlens.plans.gold import build_star
from orderlens.plans.silver import silver_orders
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.tables import Warehouse, read_table


def _raw(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in RAW_COLUMNS}
        base.update({"source_file": "f1", "landed_at": dt.datetime(2017, 1, 1)})
        base.update(r)
        full.append(tuple(base[c] for c in [*RAW_COLUMNS, "source_file", "landed_at"]))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string, landed_at timestamp"
    return spark.createDataFrame(full, schema)


def test_cast_columns_can_raise_on_bad_values(spark):
    df = _raw(spark, [{"customer_id": "12"}, {"customer_id": "12.0"}])
    assert [r.customer_id for r in clean.cast_columns(df, ["customer_id"]).collect()] == [12, None]
    with pytest.raises(Exception, match="customer_id"):
        clean.cast_columns(df, ["customer_id"], on_error="raise").collect()
    ok = _raw(spark, [{"customer_id": "12"}, {"customer_id": ""}])
    assert [r.customer_id for r in clean.cast_columns(ok, ["customer_id"], on_error="raise").collect()] == [12, None]


def test_parsed_order_picks_the_later_date(spark):
    df = _raw(spark, [
        {"order_item_id": "7", "order_id": "1", "shipping_date_dateorders": "9/30/2017 1:00"},
        {"order_item_id": "7", "order_id": "1", "shipping_date_dateorders": "10/2/2017 1:00"},
    ])
    text = clean.dedup_latest(df).first().shipping_date_dateorders
    parsed = clean.dedup_latest(df, order=clean.latest_first_order(order="parsed")).first().shipping_date_dateorders
    assert (text, parsed) == ("9/30/2017 1:00", "10/2/2017 1:00")


def test_concentration_and_spread_by_market(spark, sf0001):
    star = build_star(silver_orders(read_table(spark, sf0001, "order_lines")))
    conc = analysis.revenue_concentration(star, by="market").collect()
    assert conc[-1].cumulative_share == pytest.approx(1.0)
    assert sum(r.share for r in conc) == pytest.approx(1.0)
    spread = analysis.margin_spread(star, by="market").first()
    assert spread.spread == spread.highest - spread.lowest


def test_table_overwrite_in_another_format(spark, sf0001):
    lines = read_table(spark, sf0001, "order_lines")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orc-"), register=False)
    assert layers.table_overwrite(wh, lines, "bronze", "orders_raw", format="orc").first().n_rows == lines.count()
    assert layers.table_overwrite(wh, lines.where(F.col("order_id") == "1"), "bronze", "orders_raw",
                                  format="orc").first().n_rows == lines.where(F.col("order_id") == "1").count()


def test_silver_options(spark, sf0001):
    lines = read_table(spark, sf0001, "order_lines")
    parsed = silver_orders(lines, order="parsed")
    assert parsed.count() > 0
    # The sample holds unreadable values (12.0, nan), so a strict build fails naming a column.
    with pytest.raises(Exception, match="cannot type"):
        silver_orders(lines, on_error="raise").collect()
