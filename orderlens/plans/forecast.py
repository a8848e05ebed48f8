"""Monthly demand per product, forecast by a weighted mean of past months.

The weight of a month falls with its age by a constant factor.  Which factor to use is
decided by forecasting earlier half-years from what was known then.  A plain mean of the last
twelve months is among the candidates and is what errors are compared with.

A forecast is a weighted sum and its squared error needs only sums of what followed, so one
aggregation per product serves all candidates, and no product's months are gathered in a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_MONTHS = 12
DECAYS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9)
# Earlier periods that decide between the candidates.
TRIALS = 3


def month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _forecasts(months: DataFrame, item: str, first: int, cutoff: int) -> list[Column]:
    """Aggregates over an item's months before ``cutoff``: the plain forecast, then one per decay."""
    age = F.lit(cutoff - 1) - F.col("_month")
    plain = F.sum(F.when((age >= 0) & (age < PLAIN_MONTHS), F.col("_units"))) / PLAIN_MONTHS
    faded = [
        F.sum(F.when(age >= 0, F.col("_units") * F.pow(F.lit(d), age))) / sum(d**k for k in range(max(cutoff - first, 1)))
        for d in DECAYS
    ]
    return [F.greatest(F.coalesce(f, F.lit(0.0)), F.lit(0.0)).alias(f"_f{k}") for k, f in enumerate([plain, *faded])]


def _squared_errors(months: DataFrame, item: str, first: int, cutoff: int, horizon: int) -> tuple[int, list[float]]:
    """Items with sales before ``cutoff``, and each candidate's squared error over their next ``horizon`` months."""
    after = F.when((F.col("_month") >= cutoff) & (F.col("_month") < cutoff + horizon), F.col("_units"))
    sums = months.groupBy(item).agg(
        *_forecasts(months, item, first, cutoff),
        F.coalesce(F.sum(after), F.lit(0.0)).alias("_sum"),
        F.coalesce(F.sum(after * after), F.lit(0.0)).alias("_squares"),
        F.min("_month").alias("_first"),
    ).where(F.col("_first") < cutoff)
    errors = [F.sum(F.col("_squares") - 2 * F.col(f"_f{k}") * F.col("_sum") + horizon * F.col(f"_f{k}") ** 2) for k in range(len(DECAYS) + 1)]
    n, *found = sums.agg(F.count(F.lit(1)), *errors).first()
    return n, [max(x or 0.0, 0.0) for x in found]


def demand_forecast(lines: DataFrame, cutoff: dt.date, horizon: int = 6, item: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """``(forecast, errors)`` from the lines ordered before the first day of ``cutoff``'s month.

    The forecast has one row per item sold before the cutoff and month of the
    horizon.  ``errors`` holds, in one row, the root mean squared error of this and
    of the plain forecast against what the lines from the cutoff on say; these
    lines have no part in the forecast.  Lines without item do not count.
    """
    start = cutoff.year * 12 + cutoff.month - 1
    months = lines.where(F.col(item).isNotNull()).groupBy(item, month_number("order_date").alias("_month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("_units")
    )
    known = months.where(F.col("_month") < start)
    first = known.agg(F.min("_month")).first()[0]
    first = start if first is None else first
    trials = [start - horizon * k for k in range(1, TRIALS + 1) if start - horizon * k - first >= PLAIN_MONTHS]
    totals = [_squared_errors(known, item, first, cut, horizon)[1] for cut in trials]
    best = min(range(len(DECAYS) + 1), key=lambda k: sum(t[k] for t in totals))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + horizon - 1))).alias("_month")
    forecast = known.groupBy(item).agg(*_forecasts(known, item, first, start)).select(item, ahead, F.col(f"_f{best}").alias("forecast_units"))
    forecast = forecast.select(
        item, F.floor(F.col("_month") / 12).cast("int").alias("year"), (F.col("_month") % 12 + 1).cast("int").alias("month"), "forecast_units"
    )
    n, squares = _squared_errors(months, item, first, start, horizon)
    rmse = [(x / max(n * horizon, 1)) ** 0.5 for x in (squares[best], squares[0])]
    errors = lines.sparkSession.createDataFrame([(*rmse, None if best == 0 else DECAYS[best - 1])], "rmse double, plain_rmse double, decay double")
    return forecast, errors
