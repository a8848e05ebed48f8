"""Runnable jobs: each takes a session and the folder of landed tables.

A job reads the landed tables it needs (``order_lines``, ``order_csv_records``,
``landing_files`` as ``<folder>/<name>.parquet``), runs the library's operators
and returns a DataFrame.  Jobs over the star schema use the star stored for that
folder (built on first use, see :mod:`orderlens.plans.store`); jobs that store
layers write them under the session's shared warehouse folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.typing import to_date_mdy, to_decimal
from orderlens.operators import baskets, clean, conflicts, measures, periods, profile, promises, quality
from orderlens.operators.ranking import rank_scores
from orderlens.operators.star import star_slice
from orderlens.plans import analysis, forecast, history, lateness, layers, pages, pricing
from orderlens.plans import silver as silver_plan
from orderlens.plans.gold import PRIMARY_KEYS, SPEC, Star, dim_customers as build_dim_customers
from orderlens.plans.gold import dim_date as build_dim_date
from orderlens.plans.gold import dim_geography as build_dim_geography
from orderlens.plans.gold import dim_products as build_dim_products
from orderlens.plans.store import build_lock, run_together, state_for, store_star, stored_silver, stored_star, warehouse_for
from orderlens.schema import RAW_COLUMNS
from orderlens.sources import csv_records, headers, manifest, text_layer
from orderlens.sources.tables import read_table

# The five measures of the landed lines that the numeric profiles cover.
KEY_MEASURE_COLUMNS = ("sales", "order_item_total", "order_profit_per_order", "order_item_quantity",
                       "days_for_shipping_real")
# First month that demand is forecast for; the order lines end half a year later.
FORECAST_FROM = dt.date(2017, 8, 1)


# What each id should determine in the clean lines.
FIXED_ATTRIBUTES = {
    "order_id": [
        "customer_id", "order_date", "shipping_mode", "order_status", "market", "order_region", "order_country", "order_city"
    ],
    "customer_id": ["customer_segment"],
    "product_id": ["product_name", "category_name", "department_name"],
    "category_id": ["category_name"],
    "order_region": ["market"],
}


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed order lines of ``source_dir``."""
    return read_table(spark, source_dir, "order_lines")


def _star(spark: SparkSession, source_dir: str) -> Star:
    return stored_star(spark, source_dir)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver(spark, source_dir)


def _by(star: Star, attribute: str, names: dict[str, str] | list[str], how: str = "left") -> DataFrame:
    lines = star_slice(star.fact_sales, star.dims, SPEC, [attribute], how=how)
    return measures.evaluate(lines, [attribute], names)


# --- sources and sinks ---------------------------------------------------------------------------

def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise export records into fields, headers included, field counts unchecked."""
    return csv_records.tokenize_records(read_table(spark, source_dir, "order_csv_records"))


def csv_ingest_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict positional load into the 53 raw columns; fails on any wrong field count."""
    return csv_records.fixed_load(read_table(spark, source_dir, "order_csv_records"))


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header spelling with its normalised column name, usage count and collisions."""
    return headers.normalize_headers(
        read_table(spark, source_dir, "landing_files"), read_table(spark, source_dir, "order_csv_records")
    )


def land_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing manifest with every column as text, nulls kept null."""
    return text_layer.land_as_text(read_table(spark, source_dir, "landing_files"))


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw order-line table with the landed lines; the row count read back."""
    wh = warehouse_for(spark, source_dir, register=True)
    return layers.table_overwrite(wh, order_lines(spark, source_dir), "bronze", "orders_raw")


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five landed lines by landing time, file and line id, a few columns."""
    cols = ["order_id", "order_date_dateorders", "category_name", "customer_segment", "order_region", "sales",
            "late_delivery_risk"]
    order = [F.col("landed_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
             F.col("order_item_id").asc_nulls_last()]
    return profile.preview_rows(order_lines(spark, source_dir), cols, 5, order)


def bronze_load_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load waiting export files into Bronze, quarantining malformed records; resumable."""
    wh = state_for(spark, source_dir, "bronze")
    return layers.load_export_files(
        spark, wh, read_table(spark, source_dir, "order_csv_records"), read_table(spark, source_dir, "landing_files")
    )


def layer_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from the landed lines; stored row counts."""
    wh = warehouse_for(spark, source_dir, register=True)
    with build_lock():
        return layers.layer_rebuild(wh, order_lines(spark, source_dir))


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against arrived records per file, with a status; alerts are stored."""
    out = manifest.manifest_reconciliation(
        read_table(spark, source_dir, "landing_files"),
        order_lines(spark, source_dir),
        read_table(spark, source_dir, "order_csv_records"),
    )
    wh = warehouse_for(spark, source_dir)
    wh.write(manifest.manifest_alerts(out), "ops", "manifest_alerts")
    return out


# --- profiling -----------------------------------------------------------------------------------

def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the landed lines."""
    return profile.profile_shape(order_lines(spark, source_dir))


def profile_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The value type a typed CSV reader would infer for each raw column."""
    return profile.profile_types(order_lines(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen columns with most missing (null or empty) values, with their share."""
    return profile.profile_nulls(order_lines(spark, source_dir), top=15)


def profile_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows repeating an earlier row in all 53 export fields."""
    return profile.profile_duplicate_rows(order_lines(spark, source_dir), RAW_COLUMNS)


def profile_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows per candidate key (order line id, order id)."""
    return profile.profile_duplicate_keys(order_lines(spark, source_dir), ["order_item_id", "order_id"])


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the five key measures."""
    return profile.profile_numeric(order_lines(spark, source_dir), KEY_MEASURE_COLUMNS)


def drop_empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the landed lines with no value at all."""
    return profile.empty_columns(order_lines(spark, source_dir))


def approx_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column (HyperLogLog++)."""
    return profile.approx_distinct_values(order_lines(spark, source_dir))


def approx_profile_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact counts and approximate quartiles of the five key measures."""
    return profile.approx_quartiles(order_lines(spark, source_dir), KEY_MEASURE_COLUMNS)


def typing_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed raw column: present values that cannot be read as their clean type."""
    return silver_plan.typing_error_counts(order_lines(spark, source_dir))


# --- cleaning steps over every landed line -------------------------------------------------------

def _item_text(df: DataFrame) -> DataFrame:
    return df.withColumn("item_text", F.col("order_item_id"))


def drop_keyless_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines without the ones whose order id is null or empty."""
    return clean.drop_keyless_rows(order_lines(spark, source_dir))


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed id, count and money columns of every landed line, under their clean names.

    How many present values of each column could not be read is stored as ``ops/cast_errors``.
    """
    raw = order_lines(spark, source_dir)
    warehouse_for(spark, source_dir).write(silver_plan.typing_error_counts(raw), "ops", "cast_errors")
    typed = clean.cast_columns(_item_text(raw))
    return typed.select(
        "item_text", "order_id", "order_item_id", "customer_id", "product_id", "category_id", "late_delivery_risk",
        "days_ship_real", "days_ship_sched", "sales", "order_item_total", "quantity", "discount", "profit",
        "unit_price",
    )


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and shipping dates parsed from the month-first timestamp texts."""
    return clean.parse_dates(_item_text(order_lines(spark, source_dir))).select(
        "item_text", "order_date", "shipping_date"
    )


def harmonize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven label columns trimmed and cased."""
    out = clean.harmonize_text(_item_text(order_lines(spark, source_dir)))
    return out.select("item_text", *clean.LABEL_RULES)


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One landed row per order line: the winner of its re-sends, verbatim."""
    return silver_plan.winning_rows(order_lines(spark, source_dir))


def require_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines whose order date and sales amount both type."""
    raw = order_lines(spark, source_dir)
    kept = raw.withColumns({"_date": to_date_mdy("order_date_dateorders"), "_sales": to_decimal("sales")})
    return clean.require_fields(kept, ["_date", "_sales"]).drop("_date", "_sales")


def delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days from order to shipment, floored at zero."""
    out = clean.delivery_days(clean.parse_dates(_item_text(order_lines(spark, source_dir))))
    return out.select("item_text", "order_date", "shipping_date", "delivery_days")


def late_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether actual shipping days exceed scheduled days."""
    typed = clean.cast_columns(_item_text(order_lines(spark, source_dir)), ["days_ship_real", "days_ship_sched"])
    return clean.late_flag(typed).select("item_text", "days_ship_real", "days_ship_sched", "is_late")


def line_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit over item total to four places; zero unless the total is positive."""
    typed = clean.cast_columns(_item_text(order_lines(spark, source_dir)), ["profit", "order_item_total"])
    return clean.line_margin(typed).select("item_text", "profit", "order_item_total", "profit_margin")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store Silver and the list of cells that failed typing; Silver read back."""
    raw = order_lines(spark, source_dir)
    wh = warehouse_for(spark, source_dir, register=True)
    with build_lock():
        stored = run_together({
            "typing_rejects": lambda: wh.write(silver_plan.silver_typing_rejects(raw), "silver", "typing_rejects"),
            "orders_clean": lambda: wh.write(silver_plan.silver_orders(raw), "silver", "orders_clean"),
        })
        return stored["orders_clean"]


# --- Gold ----------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense keys."""
    return build_dim_customers(_clean(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with dense keys."""
    return build_dim_products(_clean(spark, source_dir))


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography dimension with dense keys."""
    return build_dim_geography(_clean(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar over the order dates."""
    return build_dim_date(_clean(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-level sales fact with surrogate keys."""
    return _star(spark, source_dir).fact_sales


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check keys, then store the five Gold tables; the stored fact rows.

    Fact rows whose dimension keys found nothing are stored as a report beside
    the tables.
    """
    wh = warehouse_for(spark, source_dir, register=True)
    clean_lines = stored_silver(spark, source_dir, wh)
    with build_lock():
        star = store_star(wh, clean_lines, layer="gold", check_keys=True)
    keys = ["customer_key", "product_key", "geo_key"]
    missing = star.fact_sales.where(F.greatest(*[F.col(k).isNull() for k in keys]))
    wh.write(missing, "gold", "fact_missing_keys")
    return star.fact_sales


def star_slice_europe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines of the EUROPE market with market, region and category attached."""
    star = _star(spark, source_dir)
    return star_slice(
        star.fact_sales, star.dims, SPEC, ["market", "order_region", "category_name"],
        where=F.col("market") == "EUROPE", how="inner",
        keep=["order_item_id", "market", "order_region", "category_name", "sales", "profit"],
    )


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated primary keys per Gold table."""
    return quality.primary_key_check(_star(spark, source_dir).tables(), PRIMARY_KEYS)


def orphan_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose dimension key finds no dimension row."""
    star = _star(spark, source_dir)
    return quality.orphan_key_check(
        star.fact_sales,
        {
            "dim_customers": (star.dim_customers, "customer_key"),
            "dim_products": (star.dim_products, "product_key"),
            "dim_geography": (star.dim_geography, "geo_key"),
            "dim_date": (star.dim_date, "date_key"),
        },
    )


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days held by the calendar against the days its range needs."""
    return quality.calendar_coverage(_star(spark, source_dir).dim_date)


def silver_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row quality summary of the clean lines."""
    return quality.silver_summary(_clean(spark, source_dir))


def row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per layer and rows lost between layers."""
    return quality.row_reconciliation(order_lines(spark, source_dir), _clean(spark, source_dir),
                                      _star(spark, source_dir).fact_sales)


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each delivery status among clean lines."""
    return quality.value_distribution(_clean(spark, source_dir), "delivery_status")


# --- analysis queries ----------------------------------------------------------------------------

def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and mean line margin per region, highest sales first."""
    return analysis.region_revenue(_star(spark, source_dir))


def region_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count, on-time and late-risk percentages per order region, worst first."""
    return analysis.region_on_time(_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most profitable product and category pairs, with units."""
    return analysis.top_products(_star(spark, source_dir), 10)


def segment_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, sales and average order value per customer segment."""
    return analysis.segment_value(_star(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per calendar month that has lines."""
    return analysis.monthly_sales(_star(spark, source_dir))


def shipping_mode_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, mean delivery days and late percentage per shipping mode."""
    return analysis.shipping_mode_lateness(_star(spark, source_dir))


def monthly_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with the mean of this and the two previous months with lines."""
    return analysis.monthly_moving_avg(_star(spark, source_dir), 3)


def category_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories ranked by total profit."""
    return analysis.category_profit(_star(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of sales and the running share from the largest down."""
    return analysis.revenue_concentration(_star(spark, source_dir))


def margin_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest, highest and spread of regional mean margins."""
    return analysis.margin_spread(_star(spark, source_dir))


def top_product_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the best product pair leads the second, and the next two together."""
    return analysis.top_product_lead(_star(spark, source_dir))


# --- measures under a grouping -------------------------------------------------------------------

def measures_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, orders, margin ratio and on-time rate per market, plus a recomputed total row."""
    star = _star(spark, source_dir)
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["market"], how="left")
    return measures.evaluate(
        lines, ["market"], ["total_sales", "total_orders", "profit_margin_ratio", "on_time_rate"], totals=True
    )


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "total_sales"})


def total_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per product category."""
    return _by(_star(spark, source_dir), "category_name", {"value": "total_profit"})


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per market."""
    return _by(_star(spark, source_dir), "market", {"value": "total_orders"})


def total_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per shipping mode."""
    return _by(_star(spark, source_dir), "shipping_mode", {"value": "total_units"})


def profit_margin_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit over total sales per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "profit_margin_ratio"})


def avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per distinct order per customer segment."""
    return _by(_star(spark, source_dir), "customer_segment", {"value": "avg_order_value"})


def on_time_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines delivered on time per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "on_time_orders"})


def on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines delivered on time per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "on_time_rate"})


def late_risk_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the source's late-risk flag per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "late_risk_rate"})


def avg_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "avg_delivery_days"})


def late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "late_orders"})


def late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late lines per order region."""
    return _by(_star(spark, source_dir), "order_region", {"value": "late_rate"})


def on_time_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate per order region with its colour band."""
    rates = _by(_star(spark, source_dir), "order_region", {"on_time_rate": "on_time_rate"})
    return rates.withColumn("status", measures.on_time_status(F.col("on_time_rate")))


def worst_region_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags the regions at the lowest on-time rate among those with over 100 orders."""
    rates = _by(_star(spark, source_dir), "order_region", {"orders": "total_orders", "on_time_rate": "on_time_rate"})
    return measures.flag_lowest(rates, "on_time_rate", "orders", 100, out="flag").select(
        "order_region", "orders", "on_time_rate", "flag"
    )


def user_defined_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late sales and their share, discount rate and profit per unit by department: measures built on measures."""
    star = _star(spark, source_dir)
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["department_name"], how="left")
    late = F.coalesce(F.sum(F.when(F.col("is_late"), F.col("sales"))), F.lit(0)).cast(measures.SUM_TYPE)
    own = {
        "late_sales": late,
        "late_sales_share": measures.derived(measures.ratio, "late_sales", "total_sales"),
        "discount_rate": measures.derived(measures.ratio, "total_discount", "total_sales"),
        "profit_per_unit": measures.derived(measures.ratio, "total_profit", "total_units"),
    }
    return measures.evaluate(lines, ["department_name"], own, totals=True, define={"total_discount": F.sum("discount")})


def approx_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per market (HyperLogLog++, 2% relative error)."""
    star = _star(spark, source_dir)
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["market"], how="left")
    return lines.groupBy("market").agg(F.approx_count_distinct("order_id", 0.02).cast("double").alias("value"))


def measure_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The on-time-rate measure against the region query's rounded percentage."""
    star = _star(spark, source_dir)
    measure = _by(star, "order_region", {"value": "on_time_rate"})
    query = analysis.region_on_time(star).select("order_region", (F.col("on_time_pct") / 100).alias("value"))
    return quality.compare_values(measure, query, "order_region", "value", "value", 0.0005)


# --- time intelligence ---------------------------------------------------------------------------

def sales_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date sales per calendar month."""
    star = _star(spark, source_dir)
    return periods.sales_ytd(star.dim_date, star.fact_sales)


def sales_last_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The previous calendar month's sales per month."""
    star = _star(spark, source_dir)
    return periods.sales_last_month(star.dim_date, star.fact_sales)


def sales_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month sales change per month."""
    star = _star(spark, source_dir)
    return periods.sales_mom(star.dim_date, star.fact_sales)


def sales_rolling_daily_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily sales over the three months ending at each month's anchor."""
    star = _star(spark, source_dir)
    return periods.sales_rolling_daily_avg(star.dim_date, star.fact_sales, 3)


def time_measures_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each month, year to date, last month, their change and the rolling daily mean, per order region."""
    star = _star(spark, source_dir)
    lines = star_slice(star.fact_sales, star.dims, SPEC, ["order_region"], how="left")
    return periods.time_measures(star.dim_date, lines, ["order_region"])


# --- dashboard pages -----------------------------------------------------------------------------

def _deliver(spark: SparkSession, source_dir: str, page: str, parts: dict[str, DataFrame], main: str) -> DataFrame:
    """Store every part of a page under ``reports/<page>_<part>`` and return the main part read back."""
    wh = warehouse_for(spark, source_dir)
    stored = {name: wh.write(df, "reports", f"{page}_{name}") for name, df in parts.items()}
    return stored[main]


def executive_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive page headline; its monthly, regional and category views are stored beside it."""
    return _deliver(spark, source_dir, "executive", pages.executive_page(_star(spark, source_dir)), "headline")


def delivery_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery page by region; the shipping-mode view is stored beside it."""
    return _deliver(spark, source_dir, "delivery", pages.delivery_page(_star(spark, source_dir)), "by_region")


def customer_product_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value per segment and category; top products and segment value are stored beside it."""
    return _deliver(spark, source_dir, "customer_product", pages.customer_product_page(_star(spark, source_dir)),
                    "by_segment_category")



def late_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the late-delivery model on older clean lines, store it and its holdout AUC; score recent lines."""
    from orderlens.plans.model import fit_and_score

    wh = warehouse_for(spark, source_dir)
    model, scored, auc = fit_and_score(_clean(spark, source_dir))
    model.write().overwrite().save(wh.path("models", "late_risk"))
    spark.createDataFrame([(float(auc),)], "holdout_auc double").write.mode("overwrite").parquet(
        wh.path("models", "late_risk_metrics")
    )
    return wh.write(scored, "models", "late_risk_scores")


def incremental_silver_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed files into stored Silver in landing-order batches; the merged table."""
    from orderlens.plans import incremental

    wh = state_for(spark, source_dir, "silver")
    return incremental.merge_files(spark, wh, order_lines(spark, source_dir))


def incremental_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge files batch by batch and refresh the star after each batch; the final fact rows."""
    from orderlens.plans import incremental

    wh = state_for(spark, source_dir, "gold")
    incremental.merge_files(
        spark, wh, order_lines(spark, source_dir),
        after_batch=lambda batch_id, touched: incremental.refresh_gold_incremental(wh, touched, f"batch-{batch_id}"),
    )
    return incremental.gold_table(wh, "fact_sales")


def region_month_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share per region and month, with each region's rank from the worst that month."""
    return analysis.region_month_on_time(_star(spark, source_dir))


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with more than one distinct order, per segment."""
    return analysis.customer_repeat_rate(_star(spark, source_dir))


def late_rate_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share by order weekday and shipping mode."""
    return analysis.late_rate_by_weekday(_star(spark, source_dir))


def segment_month_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, sales and average order value per customer segment and month."""
    return analysis.segment_month_value(_star(spark, source_dir))


def discount_margin_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and mean line margin per discount-rate band."""
    return analysis.discount_margin_bands(_star(spark, source_dir))


def order_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every state of every clean order line with the landing times between which it held."""
    found = history.order_line_history(order_lines(spark, source_dir))
    return warehouse_for(spark, source_dir).write(found, "silver", "order_line_history")


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, and how much more often than by chance."""
    found = baskets.bought_together(_clean(spark, source_dir))
    names = {"item_a": "product_id_a", "item_b": "product_id_b", "baskets_a": "orders_a", "baskets_b": "orders_b", "together": "orders_together"}
    return found.withColumnsRenamed(names)


def promise_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days by which each shipping mode's promise is off, overall and per region."""
    return promises.promise_calibration(_clean(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units per product for the half year from August 2017; its error is stored beside the plain forecast's."""
    wh = warehouse_for(spark, source_dir)
    found, errors = forecast.demand_forecast(_clean(spark, source_dir), FORECAST_FROM, horizon=6)
    wh.write(errors, "reports", "demand_forecast_errors")
    return wh.write(found, "reports", "demand_forecast")


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's orders, sales, profit and last order, each scored from 1 to 5 against all customers."""
    known = _clean(spark, source_dir).where("customer_id is not null")
    customers = known.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales").cast(measures.SUM_TYPE).alias("total_sales"),
        F.sum("profit").cast(measures.SUM_TYPE).alias("total_profit"),
        F.max("order_date").alias("last_order_date"),
    )
    return rank_scores(customers, {"recency_score": "last_order_date", "frequency_score": "orders", "value_score": "total_sales"})


def export_files_to_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load waiting export files beside the landed lines and bring the star up to date; its fact rows."""
    return layers.export_files_to_star(
        state_for(spark, source_dir, "exports"),
        order_lines(spark, source_dir),
        read_table(spark, source_dir, "order_csv_records"),
        read_table(spark, source_dir, "landing_files"),
    )


def category_return_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share and mean margin per product category and market."""
    return analysis.category_return_risk(_star(spark, source_dir))


def order_basket_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per order by customer segment and month."""
    return analysis.order_basket_size(_star(spark, source_dir))


def lateness_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the four signals of a late line agree, per shipping mode."""
    return lateness.lateness_definitions(_clean(spark, source_dir))


def late_share_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the late share changed from 2016 to 2017, per shipping mode and region."""
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2016, 2017)]
    return lateness.late_share_drivers(_clean(spark, source_dir), *years)


def structural_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions and countries that are late more often than their shipping modes explain."""
    return lateness.structural_lateness(_clean(spark, source_dir))


def segment_price_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many more units each customer segment buys of a discounted product."""
    return pricing.segment_price_response(_clean(spark, source_dir))


def attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, products, categories and regions whose attributes disagree between clean lines."""
    return conflicts.attribute_conflicts(_clean(spark, source_dir), FIXED_ATTRIBUTES)


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's sales looked in every later monthly report, and why they changed."""
    return history.sales_restatements(order_lines(spark, source_dir))
