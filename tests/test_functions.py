"""Column functions on small hand-built rows, odd ones included."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import  title_case, to_date_mdy, to_decimal, to_long
from orderlens.functions.text import normalize_name, normalize_name_py
from orderlens.functions.timefmt import utc_text


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_typing(spark):
    got = _one(spark, ["12", "+12", "-7", " 12 ", "12.0", "nan", "", None, "07", "9223372036854775808", "1e3", "\t5"],
               to_long)
    assert got == [12, 12, -7, 12, None, None, None, None, 7, None, None, None]


def test_decimal_typing_rounds_half_away_from_zero(spark):
    got = _one(spark, ["59.9900016784668", "0.000000005", "-0.000000005", "1.5E-2", ".5", "5.", "nan", "abc", " 3 "],
               to_decimal)
    assert got == [Decimal("59.99000168"), Decimal("0.00000001"), Decimal("-0.00000001"), Decimal("0.015"),
                   Decimal("0.5"), Decimal("5"), None, None, Decimal("3")]


def test_month_first_dates(spark):
    got = _one(spark, ["1/5/2016 3:07", "01/05/2016 03:07", "2016-01-05", "1/5/2016", "1/5/2016 3:07:00",
                       "2/30/2016 3:07", " 12/31/2017 23:59 ", ""], to_date_mdy)
    d = dt.date
    assert got == [d(2016, 1, 5), d(2016, 1, 5), None, None, None, None, d(2017, 12, 31), None]


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    got = _one(spark, ["guinea-bisáu", "men's", "  CONSUMER ", "home office", "", None, "são tomé", "x2y"],
               lambda c: title_case(F.trim(c)))
    assert got == ["Guinea-Bisáu", "Men'S", "Consumer", "Home Office", "", None, "São Tomé", "X2y"]


def test_header_names_normalise(spark):
    raw = ["Order Item Id", "order date (DateOrders)", "Days for shipping (real)", "Late_delivery_risk",
           "﻿Type", "ORDER_ID"]
    want = ["order_item_id", "order_date_dateorders", "days_for_shipping_real", "late_delivery_risk", "type", "order_id"]
    assert _one(spark, raw, normalize_name) == want
    assert [normalize_name_py(r) for r in raw] == want


def _python_fields(record: str):
    """Brute-force reading of one record with Python's csv module, mapping unquoted empties to None."""
    fields = next(csv.reader(io.StringIO(record), quotechar='"', doublequote=True, strict=False))
    # csv cannot tell a quoted empty field from an unquoted one; recover it from the text.
    out, pos = [], 0
    for f in fields:
        quoted = record[pos:pos + 1] == '"'
        out.append("" if quoted and f == "" else (None if f == "" else f))
        pos += (len(f.replace('"', '""')) + 2 if quoted else len(f)) + 1
    return out


def test_utc_text_ignores_session_time_zone(spark):
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(
            [(dt.datetime(2015, 1, 8, 0, 0, tzinfo=dt.timezone.utc),),
             (dt.datetime(2015, 1, 8, 13, 5, 9, 250, tzinfo=dt.timezone.utc),), (None,)],
            "t timestamp",
        )
        got = [r[0] for r in df.select(utc_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
    assert got == ["2015-01-08 00:00:00", "2015-01-08 13:05:09.000250", None]
