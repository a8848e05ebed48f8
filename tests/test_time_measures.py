"""Time measures by group: empty months, slicers, and groups that add up to the whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import star


def lines_of(spark, rows):
    days = [(dt.date.fromisoformat(d), g, s, late) for d, g, s, late in rows]
    df = spark.createDataFrame(days, "day date, region string, sales double, late boolean")
    lines = df.withColumn("date_key", star.date_key("day")).withColumn("sales", F.col("sales").cast("decimal(18,8)"))
    return star.build_calendar(df, "day"), lines


def test_regions_add_up_to_the_ungrouped_measures(spark, sf001):
    found = jobs.time_measures_by_region(spark, sf001).groupBy("year", "month").agg(F.sum("sales_ytd"), F.sum("sales_last_month"))
    by_month = {(y, m): (ytd or Decimal(0), last or Decimal(0)) for y, m, ytd, last in found.collect()}
    for k, job in enumerate((jobs.sales_ytd, jobs.sales_last_month)):
        whole = {(r.year, r.month): r.value or Decimal(0) for r in job(spark, sf001).collect()}
        assert whole == {month: values[k] for month, values in by_month.items()}
