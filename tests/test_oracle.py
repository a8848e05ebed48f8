"""Each query with reference SQL matches that SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans.oracle import ORACLE_SQL
from tests.compare import assert_same, duckdb_rows, spark_rows

JOB_OF = {
    "dedup_latest": jobs.dedup_latest,
    "silver_orders": jobs.silver_orders,
    "dim_customers": jobs.dim_customers,
    "dim_products": jobs.dim_products,
    "dim_geography": jobs.dim_geography,
    "dim_date": jobs.dim_date,
    "fact_sales": jobs.fact_sales,
    "region_on_time": jobs.region_on_time,
    "region_revenue": jobs.region_revenue,
    "segment_value": jobs.segment_value,
    "monthly_sales": jobs.monthly_sales,
    "shipping_mode_lateness": jobs.shipping_mode_lateness,
    "top_products": jobs.top_products,
    "on_time_rate": jobs.on_time_rate,
    "total_orders": jobs.total_orders,
    "total_profit": jobs.total_profit,
    "sales_last_month": jobs.sales_last_month,
    "typing_errors": jobs.typing_errors,
    "profile_duplicate_keys": jobs.profile_duplicate_keys,
    "manifest_reconciliation": jobs.manifest_reconciliation,
    "drop_keyless_rows": jobs.drop_keyless_rows,
    "require_fields": jobs.require_fields,
    "cast_columns": jobs.cast_columns,
    "parse_dates": jobs.parse_dates,
    "delivery_days": jobs.delivery_days,
    "late_flag": jobs.late_flag,
    "line_margin": jobs.line_margin,
    "harmonize_text": jobs.harmonize_text,
    "profile_shape": jobs.profile_shape,
    "profile_nulls": jobs.profile_nulls,
    "profile_types": jobs.profile_types,
    "normalize_headers": jobs.normalize_headers,
    "silver_summary": jobs.silver_summary,
    "row_reconciliation": jobs.row_reconciliation,
    "status_distribution": jobs.status_distribution,
    "primary_key_check": jobs.primary_key_check,
    "orphan_key_check": jobs.orphan_key_check,
    "calendar_coverage": jobs.calendar_coverage,
    "star_slice": jobs.star_slice_europe,
    "category_profit": jobs.category_profit,
    "revenue_concentration": jobs.revenue_concentration,
    "margin_spread": jobs.margin_spread,
    "monthly_moving_avg": jobs.monthly_moving_avg,
    "top_product_lead": jobs.top_product_lead,
    "total_sales": jobs.total_sales,
    "profit_margin_ratio": jobs.profit_margin_ratio,
    "on_time_orders": jobs.on_time_orders,
    "late_orders": jobs.late_orders,
    "late_rate": jobs.late_rate,
    "late_risk_rate": jobs.late_risk_rate,
    "avg_delivery_days": jobs.avg_delivery_days,
    "on_time_status": jobs.on_time_status,
    "worst_region_flag": jobs.worst_region_flag,
    "total_units": jobs.total_units,
    "avg_order_value": jobs.avg_order_value,
    "measures_by": jobs.measures_by_market,
    "sales_ytd": jobs.sales_ytd,
    "sales_mom": jobs.sales_mom,
    "sales_rolling_daily_avg": jobs.sales_rolling_daily_avg,
    "executive_page": jobs.executive_page,
    "delivery_page": jobs.delivery_page,
    "customer_product_page": jobs.customer_product_page,
    "region_month_on_time": jobs.region_month_on_time,
    "customer_repeat_rate": jobs.customer_repeat_rate,
    "late_rate_by_weekday": jobs.late_rate_by_weekday,
    "segment_month_value": jobs.segment_month_value,
    "discount_margin_bands": jobs.discount_margin_bands,
    "time_measures_by": jobs.time_measures_by_region,
    "user_defined_measures": jobs.user_defined_measures,
    "bought_together": jobs.bought_together,
    "sla_calibration": jobs.promise_calibration,
    "customer_value_scores": jobs.customer_value_scores,
    "category_return_risk": jobs.category_return_risk,
    "order_basket_size": jobs.order_basket_size,
    "lateness_definitions": jobs.lateness_definitions,
    "late_share_drivers": jobs.late_share_drivers,
    "structural_lateness": jobs.structural_lateness,
    "segment_price_response": jobs.segment_price_response,
    "attribute_conflicts": jobs.attribute_conflicts,
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = spark_rows(JOB_OF[name](spark, sf001))
    want = duckdb_rows(ORACLE_SQL[name], sf001)
    assert_same(got, want, name)


ODD_SAMPLE = [
    "silver_orders", "fact_sales", "region_on_time", "dedup_latest", "dim_products", "typing_errors",
    "cast_columns", "harmonize_text", "profile_types", "profile_nulls", "normalize_headers",
    "manifest_reconciliation", "measures_by", "worst_region_flag", "sales_rolling_daily_avg", "sales_mom",
    "top_products", "segment_value", "primary_key_check", "orphan_key_check", "delivery_page",
    "time_measures_by", "user_defined_measures", "bought_together",
    "sla_calibration", "customer_value_scores",
    "category_return_risk", "order_basket_size",
    "lateness_definitions", "late_share_drivers", "structural_lateness", "segment_price_response", "attribute_conflicts",
]


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = str(data_dir / "odd")
    got = spark_rows(JOB_OF[name](spark, folder))
    want = duckdb_rows(ORACLE_SQL[name], folder)
    assert_same(got, want, name)
