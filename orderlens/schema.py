"""Column names and typing rules of the order-line data model."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# The 53 fields of an order-line export, in export order, with normalised names.
RAW_COLUMNS: tuple[str, ...] = (
    "type", "days_for_shipping_real", "days_for_shipment_scheduled", "benefit_per_order",
    "sales_per_customer", "delivery_status", "late_delivery_risk", "category_id",
    "category_name", "customer_city", "customer_country", "customer_email", "customer_fname",
    "customer_id", "customer_lname", "customer_password", "customer_segment", "customer_state",
    "customer_street", "customer_zipcode", "department_id", "department_name", "latitude",
    "longitude", "market", "order_city", "order_country", "order_customer_id",
    "order_date_dateorders", "order_id", "order_item_cardprod_id", "order_item_discount",
    "order_item_discount_rate", "order_item_id", "order_item_product_price",
    "order_item_profit_ratio", "order_item_quantity", "sales", "order_item_total",
    "order_profit_per_order", "order_region", "order_state", "order_status", "order_zipcode",
    "product_card_id", "product_category_id", "product_description", "product_image",
    "product_name", "product_price", "product_status", "shipping_date_dateorders",
    "shipping_mode",
)

# Lineage columns that accompany every landed row.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "landed_at")

MONEY = DecimalType(18, 8)
MARGIN = DecimalType(18, 4)

# Clean name -> raw source column, for the integer-typed columns.
INTEGER_SOURCES: dict[str, str] = {
    "order_id": "order_id",
    "order_item_id": "order_item_id",
    "customer_id": "customer_id",
    "product_id": "product_card_id",
    "category_id": "category_id",
}
# The 0/1 risk flag is typed as a 32-bit integer.
FLAG_SOURCES: dict[str, str] = {"late_delivery_risk": "late_delivery_risk"}
# Clean name -> raw source column, for the decimal-typed columns.
DECIMAL_SOURCES: dict[str, str] = {
    "days_ship_real": "days_for_shipping_real",
    "days_ship_sched": "days_for_shipment_scheduled",
    "sales": "sales",
    "order_item_total": "order_item_total",
    "quantity": "order_item_quantity",
    "discount": "order_item_discount",
    "profit": "order_profit_per_order",
    "unit_price": "order_item_product_price",
}
# Clean name -> raw source column, for the month-first timestamp texts.
DATE_SOURCES: dict[str, str] = {
    "order_date": "order_date_dateorders",
    "shipping_date": "shipping_date_dateorders",
}

# How each label column is harmonised: trimmed, then kept, upper-cased or title-cased.
LABEL_RULES: dict[str, str] = {
    "delivery_status": "trim",
    "shipping_mode": "trim",
    "customer_segment": "title",
    "category_name": "title",
    "product_name": "trim",
    "department_name": "title",
    "market": "upper",
    "order_region": "title",
    "order_country": "title",
    "order_city": "title",
    "order_status": "trim",
}

# Columns of the clean (Silver) order-line table, in order.
SILVER_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "customer_id", "product_id", "category_id",
    "order_date", "shipping_date", "days_ship_real", "days_ship_sched", "late_delivery_risk",
    "delivery_status", "shipping_mode", "sales", "order_item_total", "quantity", "discount",
    "profit", "unit_price", "customer_segment", "category_name", "product_name",
    "department_name", "market", "order_region", "order_country", "order_city", "order_status",
    "delivery_days", "is_late", "profit_margin",
)

# Columns of the line-level sales fact, in order.
FACT_COLUMNS: tuple[str, ...] = (
    "order_item_id", "order_id", "customer_key", "product_key", "geo_key", "date_key",
    "quantity", "sales", "order_item_total", "discount", "profit", "profit_margin",
    "delivery_days", "days_ship_real", "days_ship_sched", "late_delivery_risk", "is_late",
    "delivery_status", "shipping_mode",
)

# Colour bands of the on-time rate: red below the first threshold, amber below the second.
ON_TIME_RED, ON_TIME_AMBER, ON_TIME_GREEN = "#D64550", "#E9C46A", "#2A9D8F"
ON_TIME_THRESHOLDS = (0.90, 0.95)
