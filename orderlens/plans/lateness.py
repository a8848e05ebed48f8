"""Why deliveries are late: what counts as late, what changed, and which lanes are worse than their shipping modes.

All three questions first count clean lines in small groups; shares and comparisons
then run over those counts alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Late lines beyond the expected number by no more than this are rounding noise.
NOISE = 1e-6


def lateness_definitions(lines: DataFrame) -> DataFrame:
    """Lines and orders per shipping mode and combination of the four signals that call a line late.

    ``late_by_dates`` compares the days between the dates with the promised days and is null
    where either is missing.  Null is a value of its own in every column.  ``mode_share`` is
    the combination's share of its shipping mode's lines.
    """
    known = F.col("shipping_date").isNotNull() & F.col("days_ship_sched").isNotNull()
    signals = ["shipping_mode", "is_late", "late_delivery_risk", "delivery_status", "late_by_dates"]
    marked = lines.withColumn("late_by_dates", F.when(known, F.col("delivery_days") > F.col("days_ship_sched")))
    found = marked.groupBy(*signals).agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
    return found.withColumn("mode_share", F.col("lines") / F.sum("lines").over(Window.partitionBy("shipping_mode")))


def late_share_drivers(lines: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """What each shipping mode and region adds to the change of the late share between two periods.

    Both periods include their first and last day.  ``performance_effect`` is due to lines of
    the group being late more or less often, ``mix_effect`` to the group having another share
    of all lines.  Over all rows the effects add up to the change.  A group that one period
    lacks counts there with its late share of the other, so all of its effect is mix.  Without
    any line in a period both effects are null.
    """
    periods = {"before": F.col("order_date").between(*before), "after": F.col("order_date").between(*after)}
    counts = [F.count_if(at).alias(f"lines_{p}") for p, at in periods.items()]
    counts += [F.count_if(at & F.col("is_late")).alias(f"_late_{p}") for p, at in periods.items()]
    groups = lines.where(periods["before"] | periods["after"]).groupBy("shipping_mode", "order_region").agg(*counts)
    everything = Window.partitionBy(F.lit(1))  # one row per mode and region
    share, weight, overall = {}, {}, {}
    for p in periods:
        n, late = F.col(f"lines_{p}"), F.col(f"_late_{p}")
        share[p] = F.try_divide(late, n)
        weight[p] = F.try_divide(n, F.sum(n).over(everything))
        overall[p] = F.try_divide(F.sum(late).over(everything), F.sum(n).over(everything))
    was, now = F.coalesce(share["before"], share["after"]), F.coalesce(share["after"], share["before"])
    mean = (overall["before"] + overall["after"]) / 2
    return groups.select(
        "shipping_mode", "order_region", "lines_before", "lines_after",
        share["before"].alias("late_share_before"), share["after"].alias("late_share_after"),
        ((now - was) * (weight["before"] + weight["after"]) / 2).alias("performance_effect"),
        ((weight["after"] - weight["before"]) * ((was + now) / 2 - mean)).alias("mix_effect"),
    )


def structural_lateness(lines: DataFrame) -> DataFrame:
    """Late lines per region and country beside those that their shipping modes explain, overall and by quarter.

    A line is expected to be late as often as all lines of its shipping mode are.  Rows with
    ``is_total`` hold whole regions.  ``worse_quarters`` counts the quarters with more late
    lines than expected: a weak lane is worse nearly always, bad luck is not.
    """
    quarter = F.date_trunc("quarter", "order_date").alias("_quarter")
    cells = lines.groupBy("order_region", "order_country", "shipping_mode", quarter).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_late").alias("late_lines")
    )
    mode = Window.partitionBy("shipping_mode")  # one row per country and quarter
    expected = F.col("lines") * F.sum("late_lines").over(mode) / F.sum("lines").over(mode)
    place = ["order_region", "order_country", "is_total"]

    def with_totals(df: DataFrame) -> DataFrame:
        both = df.withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
        return both.withColumn("order_country", F.when(~F.col("is_total"), F.col("order_country")))

    sums = [F.sum(c).alias(c) for c in ("lines", "late_lines", "expected_late_lines")]
    by_quarter = with_totals(cells.withColumn("expected_late_lines", expected)).groupBy(*place, "_quarter").agg(*sums)
    found = by_quarter.groupBy(*place).agg(
        *sums,
        F.count(F.lit(1)).alias("quarters"),
        F.count_if(F.col("late_lines") - F.col("expected_late_lines") > NOISE).alias("worse_quarters"),
    )
    ordered = lines.select("order_region", "order_country", "order_id").distinct()
    orders = with_totals(ordered).groupBy(*place).agg(F.count_distinct("order_id").alias("orders"))
    same = [found[c].eqNullSafe(orders[c]) for c in place]
    return found.join(orders, same[0] & same[1] & same[2]).select(
        *[found[c] for c in place], "orders", "lines", "late_lines", "expected_late_lines",
        F.try_divide("late_lines", "expected_late_lines").alias("late_ratio"), "quarters", "worse_quarters",
    )
