"""Sales and delivery questions answered over the star schema.

Queries join the fact only to the dimensions they group by (inner joins, so
lines whose key found no dimension row drop out), aggregate with partial
aggregation before the shuffle, and sort the few result groups.  Rounding is
half away from zero on exact decimals; ratios that are rounded go through
:func:`orderlens.functions.rounding.rounded_ratio`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.rounding import rounded_ratio
from orderlens.operators.joins import join_small
from orderlens.operators.star import star_slice
from orderlens.plans.gold import SPEC, Star

WHOLE = DecimalType(21, 0)
PCT = DecimalType(10, 1)


def _with_dim(star: Star, dim: str, key: str, cols: list[str], how: str = "inner") -> DataFrame:
    side = star.tables()[dim].select(key, *cols)
    return join_small(star.fact_sales, side, on=[key], how=how)


def region_revenue(star: Star, by: str = "order_region") -> DataFrame:
    """Sales, profit (0 places) and mean line margin in percent (1 place) per region, highest sales first.

    ``by`` names another geography attribute (``market``, ``order_country``) to group by instead.
    """
    lines = _with_dim(star, "dim_geography", "geo_key", [by])
    agg = lines.groupBy(by).agg(
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.sum("profit_margin").alias("_margin_sum"),
        F.count("profit_margin").alias("_margin_n"),
    )
    return agg.select(
        by,
        F.round("_sales", 0).cast(WHOLE).alias("total_sales"),
        F.round("_profit", 0).cast(WHOLE).alias("total_profit"),
        rounded_ratio(F.col("_margin_sum"), F.col("_margin_n"), 1, num_scale=4, factor=100).alias("avg_margin_pct"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col(by).asc_nulls_last())


def region_on_time(star: Star) -> DataFrame:
    """Line count, on-time percent and late-risk percent (1 place) per region, worst on-time first."""
    lines = _with_dim(star, "dim_geography", "geo_key", ["order_region"])
    agg = lines.groupBy("order_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("is_late")).alias("_on_time"),
        F.sum("late_delivery_risk").alias("_risk_sum"),
        F.count("late_delivery_risk").alias("_risk_n"),
    )
    return agg.select(
        "order_region",
        F.col("orders").cast("bigint").alias("orders"),
        rounded_ratio(F.col("_on_time"), F.col("orders"), 1, factor=100).alias("on_time_pct"),
        rounded_ratio(F.col("_risk_sum"), F.col("_risk_n"), 1, factor=100).alias("late_risk_pct"),
    ).orderBy(F.col("on_time_pct").asc_nulls_last(), F.col("order_region").asc_nulls_last())


def product_profit(star: Star) -> DataFrame:
    """Profit and units per (product name, category) pair; ids sharing both merge."""
    lines = _with_dim(star, "dim_products", "product_key", ["product_name", "category_name"])
    return lines.groupBy("product_name", "category_name").agg(
        F.sum("profit").alias("profit_sum"), F.sum("quantity").alias("units")
    )


def _top_order():
    return [
        F.col("total_profit").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    ]


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` most profitable (product name, category) pairs by rounded profit, with units."""
    pairs = product_profit(star).select(
        "product_name",
        "category_name",
        F.round("profit_sum", 0).cast(WHOLE).alias("total_profit"),
        F.col("units").cast(DecimalType(28, 8)).alias("units"),
    )
    return pairs.orderBy(*_top_order()).limit(k)


def segment_value(star: Star) -> DataFrame:
    """Distinct orders, sales (0 places) and sales per order (2 places) per segment, highest sales first."""
    lines = _with_dim(star, "dim_customers", "customer_key", ["customer_segment"])
    agg = lines.groupBy("customer_segment").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("_sales")
    )
    return agg.select(
        "customer_segment",
        F.col("orders").cast("bigint").alias("orders"),
        F.round("_sales", 0).cast(WHOLE).alias("total_sales"),
        rounded_ratio(F.col("_sales"), F.col("orders"), 2, num_scale=8, precision=20).alias("avg_order_value"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


def monthly_totals(star: Star) -> DataFrame:
    """Unrounded sales per (year, month) that has lines."""
    lines = _with_dim(star, "dim_date", "date_key", ["year", "month", "month_name"])
    return lines.groupBy("year", "month", "month_name").agg(F.sum("sales").alias("sales_sum"))


def monthly_sales(star: Star) -> DataFrame:
    """Sales (0 places) per calendar month in time order; months without lines are absent."""
    return monthly_totals(star).select(
        "year", "month", "month_name", F.round("sales_sum", 0).cast(WHOLE).alias("monthly_sales")
    ).orderBy("year", "month")


def shipping_mode_lateness(star: Star) -> DataFrame:
    """Line count, mean delivery days and late percent (1 place) per shipping mode, most often late first."""
    agg = star.fact_sales.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
        F.count_if(F.col("is_late")).alias("_late"),
    )
    return agg.select(
        "shipping_mode",
        F.col("orders").cast("bigint").alias("orders"),
        rounded_ratio(F.col("_days"), F.col("_days_n"), 1).alias("avg_delivery_days"),
        rounded_ratio(F.col("_late"), F.col("orders"), 1, factor=100).alias("late_pct"),
    ).orderBy(F.col("late_pct").desc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def monthly_moving_avg(star: Star, months: int = 3) -> DataFrame:
    """Monthly sales with the mean of this and the previous ``months - 1`` months that have lines.

    The window runs over month rows (a few dozen per year), not over lines.
    """
    totals = monthly_totals(star)
    w = Window.orderBy("year", "month").rowsBetween(-(months - 1), 0)
    windowed = totals.select(
        "year", "month", "sales_sum",
        F.sum("sales_sum").over(w).alias("_win_sum"),
        F.count("sales_sum").over(w).alias("_win_n"),
    )
    return windowed.select(
        "year",
        "month",
        F.round("sales_sum", 0).cast(WHOLE).alias("sales"),
        rounded_ratio(F.col("_win_sum"), F.col("_win_n"), 0, num_scale=8, precision=21).alias("sales_3mo_avg"),
    ).orderBy("year", "month")


def category_profit(star: Star) -> DataFrame:
    """Categories with unrounded total profit, ranked (ties share a rank)."""
    lines = _with_dim(star, "dim_products", "product_key", ["category_name"])
    agg = lines.groupBy("category_name").agg(F.sum("profit").cast(DecimalType(28, 8)).alias("total_profit"))
    w = Window.orderBy(F.col("total_profit").desc_nulls_last())
    return agg.select("category_name", "total_profit", F.rank().over(w).cast("int").alias("profit_rank")).orderBy(
        "profit_rank", F.col("category_name").asc_nulls_last()
    )


def revenue_concentration(star: Star, by: str = "order_region") -> DataFrame:
    """Each group's share of sales and the running share from the largest group down.

    ``by`` is any attribute of the star (default the order region); the
    windows run over one row per group.
    """
    from orderlens.operators.star import star_slice
    from orderlens.plans.gold import SPEC

    lines = star_slice(star.fact_sales, star.dims, SPEC, [by], how="inner")
    agg = lines.groupBy(by).agg(F.sum("sales").cast(DecimalType(28, 8)).alias("sales"))
    order = [F.col("sales").desc_nulls_last(), F.col(by).asc_nulls_last()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    total = F.sum("sales").over(whole)
    run = F.sum("sales").over(running)
    share = F.when(total != 0, F.col("sales").cast("double") / total.cast("double"))
    cumulative = F.when(total != 0, run.cast("double") / total.cast("double"))
    return agg.select(by, "sales", share.alias("share"), cumulative.alias("cumulative_share")).orderBy(*order)


def margin_spread(star: Star, by: str = "order_region") -> DataFrame:
    """Lowest, highest and spread of the per-group mean line margins (as rounded by region_revenue)."""
    regions = region_revenue(star, by)
    return regions.agg(
        F.min("avg_margin_pct").cast(PCT).alias("lowest"),
        F.max("avg_margin_pct").cast(PCT).alias("highest"),
    ).select("lowest", "highest", (F.col("highest") - F.col("lowest")).cast(PCT).alias("spread"))


def top_product_lead(star: Star) -> DataFrame:
    """How far the most profitable product pair leads the second, and the next two together."""
    pairs = product_profit(star).select(
        "product_name", "category_name",
        F.round("profit_sum", 0).alias("total_profit"),
        F.col("profit_sum").cast(DecimalType(28, 8)).alias("profit"),
    )
    top3 = pairs.orderBy(*_top_order()).limit(3)
    ranked = top3.withColumn("_r", F.row_number().over(Window.orderBy(*_top_order())))
    agg = ranked.agg(
        F.max(F.when(F.col("_r") == 1, F.col("product_name"))).alias("product_name"),
        F.max(F.when(F.col("_r") == 1, F.col("category_name"))).alias("category_name"),
        F.max(F.when(F.col("_r") == 1, F.col("profit"))).alias("top_profit"),
        F.max(F.when(F.col("_r") == 2, F.col("profit"))).alias("second_profit"),
        F.max(F.when(F.col("_r") == 3, F.col("profit"))).alias("third_profit"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    top, second, third = F.col("top_profit"), F.col("second_profit"), F.col("third_profit")
    next_two = second + third
    return agg.select(
        "product_name", "category_name", "top_profit", "second_profit", "third_profit",
        F.when(second != 0, top.cast("double") / second.cast("double")).alias("lead_vs_second"),
        F.when(next_two != 0, top.cast("double") / next_two.cast("double")).alias("lead_vs_next_two"),
    )


def region_month_on_time(star: Star) -> DataFrame:
    """On-time share per order region and calendar month, with the region's rank from the worst.

    Shows whether the region that is worst overall is worst every month.  The
    rank (1 = lowest on-time share, ties share a rank) runs over the regions of
    one month, i.e. over aggregated rows only.
    """
    lines = _with_dim(star, "dim_geography", "geo_key", ["order_region"])
    side = star.dim_date.select("date_key", "year", "month")
    lines = join_small(lines, side, on=["date_key"], how="inner")
    agg = lines.groupBy("order_region", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_late")).alias("_on_time")
    )
    rate = F.col("_on_time").cast("double") / F.col("lines").cast("double")
    w = Window.partitionBy("year", "month").orderBy(F.col("on_time_rate").asc())
    return (
        agg.select("order_region", "year", "month", F.col("lines").cast("bigint").alias("lines"), rate.alias("on_time_rate"))
        .withColumn("worst_rank", F.rank().over(w).cast("int"))
        .orderBy("year", "month", "worst_rank", F.col("order_region").asc_nulls_last())
    )


def customer_repeat_rate(star: Star) -> DataFrame:
    """Per customer segment: customers, customers with more than one distinct order, and their share.

    Orders are first counted per (segment, customer); the distinct count is
    planned on (segment, customer, order), so a customer holding a large share
    of all lines is still spread across tasks.
    """
    lines = _with_dim(star, "dim_customers", "customer_key", ["customer_id", "customer_segment"])
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_segment", "customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    agg = per_customer.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") > 1).alias("repeat_customers")
    )
    return agg.select(
        "customer_segment",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
        (F.col("repeat_customers").cast("double") / F.col("customers").cast("double")).alias("repeat_rate"),
    ).orderBy(F.col("customer_segment").asc_nulls_last())


def late_rate_by_weekday(star: Star) -> DataFrame:
    """Late share of lines by order weekday (Mon to Sun) and shipping mode."""
    side = star.dim_date.select("date_key", "day_name", F.weekday("full_date").alias("_dow"))
    lines = join_small(star.fact_sales, side, on=["date_key"], how="inner")
    agg = lines.groupBy("day_name", "_dow", "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_late")).alias("_late")
    )
    return agg.select(
        "day_name", "shipping_mode", F.col("lines").cast("bigint").alias("lines"),
        (F.col("_late").cast("double") / F.col("lines").cast("double")).alias("late_rate"), "_dow",
    ).orderBy("_dow", F.col("shipping_mode").asc_nulls_last()).drop("_dow")


def segment_month_value(star: Star) -> DataFrame:
    """Distinct orders, sales and average order value per customer segment and calendar month.

    Follows the segment pricing question over time; orders are distinct
    non-null order ids, and the average is unrounded sales per order.
    """
    lines = _with_dim(star, "dim_customers", "customer_key", ["customer_segment"])
    lines = join_small(lines, star.dim_date.select("date_key", "year", "month"), on=["date_key"], how="inner")
    agg = lines.groupBy("customer_segment", "year", "month").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("sales").cast(DecimalType(28, 8)).alias("sales"),
    )
    aov = F.when(F.col("orders") > 0, F.col("sales").cast("double") / F.col("orders").cast("double"))
    return agg.withColumn("avg_order_value", aov).orderBy(
        F.col("customer_segment").asc_nulls_last(), "year", "month"
    )


# Upper edges of the discount-rate bands (discount over gross sales of a line).
DISCOUNT_BAND_EDGES = (0.05, 0.10, 0.15, 0.20)


def discount_margin_bands(star: Star, edges=DISCOUNT_BAND_EDGES) -> DataFrame:
    """Lines, sales and mean line margin per discount-rate band, to see where discounts erase profit.

    A line's rate is its discount over its gross sales; band ``i`` holds rates
    below ``edges[i]`` and at least the previous edge, the last band holds
    the rest, and lines without a rate (no or zero sales) form a null band.
    """
    fact = star.fact_sales
    rate = F.when(F.col("sales") > 0, F.col("discount").cast("double") / F.col("sales").cast("double"))
    band = F.lit(len(edges)).cast("int")
    for i in reversed(range(len(edges))):
        band = F.when(rate < F.lit(edges[i]), F.lit(i)).otherwise(band)
    band = F.when(rate.isNotNull(), band)
    labels = ["< {:.2f}".format(edges[0])] + [
        "{:.2f} - {:.2f}".format(lo, hi) for lo, hi in zip(edges, edges[1:])
    ] + [">= {:.2f}".format(edges[-1])]
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("band") + 1)
    agg = fact.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("sales").cast(DecimalType(28, 8)).alias("sales"),
        F.avg(F.col("profit_margin").cast("double")).alias("mean_margin"),
    )
    return agg.select(F.when(F.col("band").isNotNull(), label).alias("discount_band"), "band", "lines", "sales",
                      "mean_margin").orderBy(F.col("band").asc_nulls_last())


def category_return_risk(star: Star) -> DataFrame:
    """Late share and mean margin per category and market, beside the category's late share in all other markets."""
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["category_name", "market"], how="inner")
    groups = lines.groupBy("category_name", "market").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_late").alias("_late"), F.try_divide(F.sum("profit_margin").cast("double"), F.count("profit_margin")).alias("avg_margin")
    )
    whole = Window.partitionBy("category_name")  # one row per market
    others, late = F.sum("lines").over(whole) - F.col("lines"), F.sum("_late").over(whole) - F.col("_late")
    return groups.select(
        "category_name", "market", "lines", (F.col("_late") / F.col("lines")).alias("late_share"),
        F.when(others > 0, late / others).alias("late_share_elsewhere"), "avg_margin",
    )


def order_basket_size(star: Star) -> DataFrame:
    """Orders, lines and units per customer segment and month, and lines and units per order."""
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["customer_segment"], how="inner").where("order_id is not null")
    year, month = F.floor(F.col("date_key") / 10000).cast("int"), (F.floor(F.col("date_key") / 100) % 100).cast("int")
    groups = lines.groupBy("customer_segment", year.alias("year"), month.alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("decimal(28,8)").alias("units")
    )
    return groups.withColumns({"lines_per_order": F.col("lines") / F.col("orders"), "units_per_order": F.col("units").cast("double") / F.col("orders")})
