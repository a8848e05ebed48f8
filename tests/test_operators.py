"""Cleaning, ranking, star and measure operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import clean, measures
from orderlens.operators.ranking import number_rows
from orderlens.operators.star import build_calendar, build_dimension
from orderlens.schema import RAW_COLUMNS


def _raw(spark, rows):
    """Landed rows from partial dicts; unspecified raw columns are null."""
    full = []
    for r in rows:
        base = {c: None for c in RAW_COLUMNS}
        base.update({"source_file": "f1", "landed_at": dt.datetime(2017, 1, 1)})
        base.update(r)
        full.append(tuple(base[c] for c in [*RAW_COLUMNS, "source_file", "landed_at"]))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string, landed_at timestamp"
    return spark.createDataFrame(full, schema)


def test_dedup_compares_shipping_text_bytewise_and_merges_padded_ids(spark):
    df = _raw(spark, [
        {"order_item_id": "7", "order_id": "1", "shipping_date_dateorders": "10/2/2017 1:00"},
        {"order_item_id": "07", "order_id": "1", "shipping_date_dateorders": "9/30/2017 1:00"},
        {"order_item_id": "8", "order_id": "2", "shipping_date_dateorders": None},
        {"order_item_id": "8", "order_id": "2", "shipping_date_dateorders": "1/1/2017 1:00"},
        {"order_item_id": "x", "order_id": "3", "shipping_date_dateorders": "1/1/2017 1:00"},
        {"order_item_id": None, "order_id": "4", "shipping_date_dateorders": "2/1/2017 1:00"},
    ])
    kept = {(r["order_item_id"], r["shipping_date_dateorders"]) for r in clean.dedup_latest(df).collect()}
    assert kept == {("07", "9/30/2017 1:00"), ("8", "1/1/2017 1:00"), (None, "2/1/2017 1:00")}


def test_later_landing_wins_a_tie_on_shipping_text(spark):
    df = _raw(spark, [
        {"order_item_id": "5", "order_id": "1", "shipping_date_dateorders": "1/1/2017 1:00", "sales": "1"},
        {"order_item_id": "5", "order_id": "1", "shipping_date_dateorders": "1/1/2017 1:00", "sales": "2",
         "landed_at": dt.datetime(2017, 2, 1)},
    ])
    assert [r["sales"] for r in clean.dedup_latest(df).collect()] == ["2"]


def test_keyless_rows_and_derived_columns(spark):
    df = _raw(spark, [{"order_id": ""}, {"order_id": None}, {"order_id": " "}])
    assert clean.drop_keyless_rows(df).count() == 1
    d = spark.createDataFrame(
        [(dt.date(2016, 1, 5), dt.date(2016, 1, 3), Decimal(3), Decimal(3), Decimal(1), Decimal(32)),
         (dt.date(2016, 1, 5), None, None, Decimal(2), Decimal(-1), Decimal(32)),
         (dt.date(2016, 1, 5), dt.date(2016, 1, 9), Decimal(4), Decimal(2), Decimal(5), Decimal(0)),
         (dt.date(2016, 1, 5), dt.date(2016, 1, 6), Decimal(4), Decimal(2), None, Decimal(10))],
        "order_date date, shipping_date date, days_ship_real decimal(18,8), days_ship_sched decimal(18,8), "
        "profit decimal(18,8), order_item_total decimal(18,8)",
    )
    out = d.transform(clean.delivery_days).transform(clean.late_flag).transform(clean.line_margin).collect()
    assert [r.delivery_days for r in out] == [0, 0, 4, 1]
    assert [r.is_late for r in out] == [False, False, True, True]
    assert [r.profit_margin for r in out] == [Decimal("0.0313"), Decimal("-0.0313"), Decimal("0"), None]


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    out = number_rows(df, [F.col("v").asc()], out="rn").collect()
    assert sorted((r.rn, r.v) for r in out) == [(i + 1, i) for i in range(5000)]


def test_number_rows_within_groups_with_null_group(spark):
    rows = [("a", 3), ("a", 1), (None, 5), (None, 2), ("b", 9)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = {(r.g, r.v, r.rn) for r in number_rows(df, [F.col("v").asc()], "rn", group_by=["g"]).collect()}
    assert got == {("a", 1, 1), ("a", 3, 2), (None, 2, 1), (None, 5, 2), ("b", 9, 1)}


def test_dimension_keys_follow_attribute_order_nulls_last(spark):
    df = spark.createDataFrame([(2, "B"), (1, "A"), (None, "A"), (1, None), (2, "B")], "id bigint, seg string")
    got = [tuple(r) for r in build_dimension(df, ["id", "seg"], "k").orderBy("k").collect()]
    assert got == [(1, 1, "A"), (2, 1, None), (3, 2, "B"), (4, None, "A")]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),)], "order_date date")
    cal = build_calendar(df).orderBy("full_date").collect()
    first = cal[0]
    assert (first.date_key, first.year, first.week, first.month_name, first.day_name, first.is_weekend) == (
        20160101, 2016, 53, "Jan", "Fri", False)
    assert [r.is_weekend for r in cal] == [False, True, True]
    empty = spark.createDataFrame([], "order_date date")
    assert build_calendar(empty).count() == 0


def _fixture_fact(spark):
    """Six made-up lines: a year boundary, an empty month, a multi-line order, an always-late region."""
    rows = [
        (1, 1, dt.date(2016, 11, 10), "North", 1, 100, 90, 9, False),
        (2, 1, dt.date(2016, 11, 10), "North", 2, 100, 100, 30, True),
        (3, 2, dt.date(2016, 11, 20), "North", 1, 200, 200, -20, False),
        (4, 3, dt.date(2016, 12, 5), "South", 3, 300, 250, 50, True),
        (5, 4, dt.date(2017, 2, 15), "South", 1, 500, 500, 100, True),
        (6, 5, dt.date(2017, 2, 28), "East", 1, 100, 0, 0, False),
    ]
    df = spark.createDataFrame(rows, "order_item_id bigint, order_id bigint, order_date date, order_region string, "
                                     "quantity int, sales int, order_item_total int, profit int, is_late boolean")
    return df.select(
        "order_item_id", "order_id", "order_date", "order_region", "is_late",
        *[F.col(c).cast("decimal(18,8)").alias(c) for c in ("quantity", "sales", "order_item_total", "profit")],
        (F.year("order_date") * 10000 + F.month("order_date") * 100 + F.dayofmonth("order_date")).cast("int")
        .alias("date_key"),
        F.lit(0).alias("delivery_days"), F.lit(0).alias("late_delivery_risk"),
    )


def test_measures_on_fixture(spark):
    fact = _fixture_fact(spark)
    overall = measures.evaluate(
        fact, [], ["total_sales", "total_profit", "total_orders", "total_units", "profit_margin_ratio",
                   "avg_order_value", "on_time_rate"]).first()
    assert overall.total_sales == Decimal(1300) and overall.total_profit == Decimal(169)
    assert overall.total_orders == 5 and overall.total_units == Decimal(9)
    assert abs(overall.profit_margin_ratio - 0.13) < 1e-12 and abs(overall.avg_order_value - 260) < 1e-9
    assert overall.on_time_rate == 0.5
    by = {r.order_region: r for r in measures.evaluate(fact, ["order_region"], ["on_time_rate", "late_rate",
                                                                                "total_orders"]).collect()}
    assert by["South"].on_time_rate == 0.0 and by["South"].late_rate == 1.0
    assert by["North"].total_orders == 2
    flagged = {r.order_region: r.flag for r in measures.flag_lowest(
        measures.evaluate(fact, ["order_region"], {"orders": "total_orders", "rate": "on_time_rate"}),
        "rate", "orders", min_orders=1).collect()}
    assert flagged == {"North": 0, "South": 1, "East": 0}


def test_on_time_status_bands(spark):
    df = spark.createDataFrame([(0.5,), (0.9,), (0.9499,), (0.95,), (1.0,)], "r double")
    got = [r[0] for r in df.select(measures.on_time_status(F.col("r"))).collect()]
    assert got == ["#D64550", "#E9C46A", "#E9C46A", "#2A9D8F", "#2A9D8F"]


def test_empty_as_null_blanks_counts_of_nothing(spark):
    fact = _fixture_fact(spark)
    rows = {r.order_region: r for r in measures.evaluate(
        fact, ["order_region"], {"orders": "total_orders", "rate": "on_time_rate", "late_rate": "late_rate",
                                 "on_time": "on_time_orders"}, empty_as_null=True).collect()}
    assert rows["South"].rate is None and rows["South"].on_time is None and rows["South"].late_rate == 1.0
    flagged = {r.order_region: r.flag for r in measures.flag_lowest(
        measures.evaluate(fact, ["order_region"], {"orders": "total_orders", "rate": "on_time_rate"},
                          empty_as_null=True), "rate", "orders", min_orders=1).collect()}
    assert flagged == {"North": 1, "South": 0, "East": 0}
