"""The three dashboard pages: executive, delivery, customer and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import measures as M
from orderlens.operators.star import star_slice
from orderlens.plans import analysis
from orderlens.plans.gold import SPEC, Star


def executive_headline(star: Star) -> DataFrame:
    """One row: sales, profit, margin ratio, distinct orders, units and average order value."""
    return M.evaluate(
        star.fact_sales,
        [],
        ["total_sales", "total_profit", "profit_margin_ratio", "total_orders", "total_units", "avg_order_value"],
    )


def executive_page(star: Star) -> dict[str, DataFrame]:
    """Headline figures plus the monthly, regional and category views shown beside them."""
    return {
        "headline": executive_headline(star),
        "monthly_sales": analysis.monthly_sales(star),
        "region_revenue": analysis.region_revenue(star),
        "category_profit": analysis.category_profit(star),
    }


def delivery_by_region(star: Star, min_orders: int = 100) -> DataFrame:
    """Per region reached by the fact: lines, orders, on-time and late rates, status and worst flag."""
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["order_region"], how="inner")
    per_region = M.evaluate(
        lines,
        ["order_region"],
        {
            "lines": "lines",
            "orders": "total_orders",
            "on_time_rate": "on_time_rate",
            "late_rate": "late_rate",
            "avg_delivery_days": "avg_delivery_days",
        },
    )
    per_region = per_region.withColumn("on_time_status", M.on_time_status(F.col("on_time_rate")))
    flagged = M.flag_lowest(per_region, "on_time_rate", "orders", min_orders, out="worst_region_flag")
    return flagged.select(
        "order_region", "lines", "orders", "on_time_rate", "late_rate", "avg_delivery_days",
        "on_time_status", "worst_region_flag",
    )


def delivery_page(star: Star) -> dict[str, DataFrame]:
    return {
        "by_region": delivery_by_region(star),
        "shipping_mode_lateness": analysis.shipping_mode_lateness(star),
    }


def segment_category_value(star: Star) -> DataFrame:
    """Per (customer segment, product category): orders, sales, profit, units and average order value."""
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["customer_segment", "category_name"], how="inner")
    return M.evaluate(
        lines,
        ["customer_segment", "category_name"],
        {
            "orders": "total_orders",
            "total_sales": "total_sales",
            "total_profit": "total_profit",
            "units": "total_units",
            "avg_order_value": "avg_order_value",
        },
    )


def customer_product_page(star: Star) -> dict[str, DataFrame]:
    return {
        "by_segment_category": segment_category_value(star),
        "top_products": analysis.top_products(star),
        "segment_value": analysis.segment_value(star),
    }
