"""How customer segments respond to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_price_response(lines: DataFrame) -> DataFrame:
    """Additional units per line if a product's discount rose from 0 to 100 percent, per customer segment.

    Lines are compared with others of the same product and segment only, so dear and cheap
    products don't blur the slope and a product with a single line changes nothing.  Lines
    without product, quantity, discount or positive sales are left out.  The slope is null
    where no product's discount varies, its standard error also where too few lines remain.
    Sums of squares around each product's means are combined by Spark, product by product.
    """
    rate = F.col("discount").cast("double") / F.col("sales").cast("double")
    usable = lines.where("sales > 0 and product_id is not null and quantity is not null and discount is not null")
    points = usable.select("customer_segment", "product_id", rate.alias("x"), F.col("quantity").cast("double").alias("y"))
    varies = F.min("x") < F.max("x")  # equal rates must give no spread at all, not a rounding error
    products = points.groupBy("customer_segment", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.regr_sxx("y", "x")).otherwise(0.0).alias("xx"),
        F.when(varies, F.regr_sxy("y", "x")).otherwise(0.0).alias("xy"),
        F.regr_syy("y", "x").alias("yy"),
    )
    sums = products.groupBy("customer_segment").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")]
    )
    free = F.col("lines") - F.col("products") - 1
    left = F.greatest(F.col("yy") - F.col("response") * F.col("xy"), F.lit(0.0))
    error = F.when(free >= 1, F.sqrt(left / free / F.col("xx")))
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    return sums.withColumn("response", slope).select(
        "customer_segment", "lines", "products", "response", F.when(F.col("xx") > 0, error).alias("std_error")
    )
