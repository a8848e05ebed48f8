"""Demand forecasts: within their error bound, and blind to what comes after the cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.forecast import demand_forecast
from orderlens.plans.store import stored_silver


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_error_is_near_or_below_the_plain_forecasts(spark, data_dir, name):
    lines = stored_silver(spark, str(data_dir / name))
    found, errors = demand_forecast(lines, jobs.FORECAST_FROM)
    sold = lines.where("order_date >= '2017-08-01'").groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("quantity").cast("double").alias("sold"))
    joined = found.join(sold, ["product_id", "year", "month"], "left").na.fill(0.0, ["sold"])
    n, rmse, least = joined.agg(F.count("*"), F.sqrt(F.avg((F.col("sold") - F.col("forecast_units")) ** 2)), F.min("forecast_units")).first()
    products = lines.where("order_date < '2017-08-01' and product_id is not null").select("product_id").distinct().count()
    said = errors.first()
    assert n == 6 * products and least >= 0 and said.rmse == pytest.approx(rmse)
    assert said.rmse <= 1.05 * said.plain_rmse


def test_later_lines_have_no_influence(spark):
    rows = [(p, dt.date(2016 + m // 12, m % 12 + 1, 3), float(p * m)) for p in (1, 2) for m in range(20)]
    later = [(1, dt.date(2017, 9, 5), 999.0), (3, dt.date(2017, 9, 5), 5.0), (None, dt.date(2017, 1, 5), 5.0)]
    cut = dt.date(2017, 9, 1)
    schema = "product_id long, order_date date, quantity double"
    a, b = (demand_forecast(spark.createDataFrame(x, schema), cut, 2)[0].collect() for x in (rows, rows + later))
    assert sorted(a) == sorted(b) and {(r.product_id, r.year, r.month) for r in a} == {(p, 2017, m) for p in (1, 2) for m in (9, 10)}


def test_no_history(spark):
    empty = spark.createDataFrame([], "product_id long, order_date date, quantity double")
    found, errors = demand_forecast(empty, dt.date(2017, 9, 1))
    assert found.count() == 0 and errors.first().rmse == 0
