"""Gold: the star schema over clean order lines.

Four dimensions (customers, products, geography, calendar) and the line-level
sales fact.  Dimension keys are dense and follow the attribute order; the fact
looks up three keys by natural key and computes the date key, so the calendar
needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlens.operators.joins import fits_broadcast
from orderlens.operators.star import StarSpec, attach_key, build_calendar, build_dimension, date_key
from orderlens.schema import FACT_COLUMNS

CUSTOMER_ATTRIBUTES = ("customer_id", "customer_segment")
PRODUCT_ATTRIBUTES = ("product_id", "product_name", "category_name", "department_name")
PRODUCT_LOOKUP = ("product_id", "product_name")
GEOGRAPHY_ATTRIBUTES = ("market", "order_region", "order_country")
CALENDAR_ATTRIBUTES = ("full_date", "year", "quarter", "month", "month_name", "week", "day_name", "is_weekend")

SPEC = StarSpec(
    dimensions={
        "dim_customers": ("customer_key", CUSTOMER_ATTRIBUTES),
        "dim_products": ("product_key", PRODUCT_ATTRIBUTES),
        "dim_geography": ("geo_key", GEOGRAPHY_ATTRIBUTES),
        "dim_date": ("date_key", CALENDAR_ATTRIBUTES),
    }
)

# Primary key of every Gold table.
PRIMARY_KEYS = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_geography": "geo_key",
    "dim_date": "date_key",
    "fact_sales": "order_item_id",
}


@dataclass
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_geography": self.dim_geography,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }

    @property
    def dims(self) -> dict[str, DataFrame]:
        t = self.tables()
        t.pop("fact_sales")
        return t


def dim_customers(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, CUSTOMER_ATTRIBUTES, "customer_key")


def dim_products(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, PRODUCT_ATTRIBUTES, "product_key")


def dim_geography(clean: DataFrame) -> DataFrame:
    return build_dimension(clean, GEOGRAPHY_ATTRIBUTES, "geo_key")


def dim_date(clean: DataFrame) -> DataFrame:
    return build_calendar(clean, "order_date")


def fact_sales(clean: DataFrame, customers: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """Line-level fact: surrogate keys by plain-equality lookup plus the line's measures.

    Each dimension is broadcast only when its row count passes the size check;
    the three checks run as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=3) as pool:
        ok_c, ok_p, ok_g = pool.map(fits_broadcast, [customers, products, geography])
    out = attach_key(clean, customers, CUSTOMER_ATTRIBUTES, "customer_key", small_ok=ok_c)
    out = attach_key(out, products, PRODUCT_LOOKUP, "product_key", small_ok=ok_p)
    out = attach_key(out, geography, GEOGRAPHY_ATTRIBUTES, "geo_key", small_ok=ok_g)
    out = out.withColumn("date_key", date_key("order_date"))
    return out.select(*FACT_COLUMNS)


def build_star(clean: DataFrame, materialize: bool = True) -> Star:
    """All five Gold tables from clean lines.

    With ``materialize`` the clean lines are checkpointed once, since every
    dimension and the fact read them.
    """
    if materialize:
        from orderlens.sources.storage import freeze

        clean = freeze(clean)
    customers = dim_customers(clean)
    products = dim_products(clean)
    geography = dim_geography(clean)
    calendar = dim_date(clean)
    fact = fact_sales(clean, customers, products, geography)
    return Star(customers, products, geography, calendar, fact)
