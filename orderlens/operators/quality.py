"""Data-quality checks between layers; each returns a small DataFrame of findings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import rounded_ratio


class PrimaryKeyViolation(ValueError):
    """A table's primary key is null or repeated."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: null keys and distinct non-null key values held by more than one row.

    Grouping by the key uses partial aggregation, so a hot key costs one row
    per map task in the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
    )


def primary_key_check(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """One row per table: table_name, key_column, null_keys, duplicate_keys."""
    parts = [
        key_violations(tables[name], key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "duplicate_keys"
        )
        for name, key in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> None:
    """Raise :class:`PrimaryKeyViolation` naming the first table whose key is null or repeated."""
    for row in primary_key_check(tables, keys).collect():  # one row per table
        if row["null_keys"] or row["duplicate_keys"]:
            raise PrimaryKeyViolation(
                f"{row['table_name']}: {row['null_keys']} null and {row['duplicate_keys']} repeated "
                f"values of {row['key_column']}"
            )


def orphan_key_check(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per dimension: fact rows whose key is null or matches no dimension row."""
    parts = []
    for name, (dim, key) in dims.items():
        keys = dim.select(F.col(key).alias("_dk")).distinct()
        orphans = fact.select(key).join(keys, fact[key] == keys["_dk"], "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphans")).select(
            F.lit(name).alias("dimension"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calendar_coverage(calendar: DataFrame, date_col: str = "full_date") -> DataFrame:
    """One row: rows, distinct days and the days the range should hold (0 when empty)."""
    return calendar.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_distinct(date_col).cast("bigint").alias("distinct_days"),
        F.coalesce(F.datediff(F.max(date_col), F.min(date_col)) + 1, F.lit(0)).cast("bigint").alias("expected_days"),
    )


def silver_summary(clean: DataFrame) -> DataFrame:
    """One-row profile of clean lines: size, date range, lateness, margin, nulls, distinct entities."""
    base = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("is_late")).alias("_late"),
        F.sum("profit_margin").alias("_m_sum"),
        F.count("profit_margin").alias("_m_n"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customers"),
        F.count_if(F.col("sales").isNull()).cast("bigint").alias("null_sales"),
    )
    distinct = distinct_counts(clean, ["order_id", "customer_id", "product_id"])
    both = base.withColumn("_one", F.lit(1)).join(distinct.withColumn("_one", F.lit(1)), "_one")
    return both.select(
        "n_rows", "first_order_date", "last_order_date",
        rounded_ratio(F.col("_late"), F.col("n_rows"), 1, factor=100).alias("late_pct"),
        rounded_ratio(F.col("_m_sum"), F.col("_m_n"), 1, num_scale=4, factor=100).alias("avg_margin_pct"),
        "null_customers", "null_sales",
        F.col("order_id").alias("distinct_orders"),
        F.col("customer_id").alias("distinct_customers"),
        F.col("product_id").alias("distinct_products"),
    )


def one_row(values: Mapping[str, DataFrame]) -> DataFrame:
    """Combine single-value aggregates into one row, one column per name.

    Each frame holds one row with one column; they are stacked and folded with
    a conditional aggregate, so no join is needed.
    """
    stacked = None
    for name, frame in values.items():
        part = frame.select(F.lit(name).alias("_name"), F.col(frame.columns[0]).cast("bigint").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_v"))).alias(n) for n in values])


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of distinct non-null values of each column.

    Each column is de-duplicated on its own (one shuffle of distinct values
    each) instead of one aggregate with several distinct counts, which would
    copy every row once per column.
    """
    return one_row(
        {
            c: df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("n"))
            for c in columns
        }
    )


def row_reconciliation(raw: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows per layer and rows lost between layers (bronze -> silver -> fact)."""
    counts = one_row(
        {
            "bronze": raw.agg(F.count(F.lit(1))),
            "silver": clean.agg(F.count(F.lit(1))),
            "fact": fact.agg(F.count(F.lit(1))),
        }
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("bronze").alias("layer"), F.col("bronze").cast("bigint").alias("n_rows"),
                         F.lit(None).cast("bigint").alias("removed")),
                F.struct(F.lit("silver").alias("layer"), F.col("silver").cast("bigint").alias("n_rows"),
                         (F.col("bronze") - F.col("silver")).cast("bigint").alias("removed")),
                F.struct(F.lit("fact").alias("layer"), F.col("fact").cast("bigint").alias("n_rows"),
                         (F.col("silver") - F.col("fact")).cast("bigint").alias("removed")),
            )
        )
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value (null is one value), commonest first."""
    return (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    )


def compare_values(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str, tolerance: float
) -> DataFrame:
    """Null-safe full outer join on ``key``; ``matches`` when both sides are present and close.

    A difference of exactly ``tolerance`` matches, whatever the binary rounding of both sides.
    """
    l = left.select(F.col(key).alias("_lk"), F.col(left_value).cast("double").alias("measure_value"))
    r = right.select(F.col(key).alias("_rk"), F.col(right_value).cast("double").alias("query_value"))
    joined = l.join(r, l["_lk"].eqNullSafe(r["_rk"]), "full_outer")
    return joined.select(
        F.coalesce("_lk", "_rk").alias(key),
        "measure_value",
        "query_value",
        F.coalesce(
            F.col("measure_value").isNotNull() & F.col("query_value").isNotNull()
            & (F.abs(F.col("measure_value") - F.col("query_value")) <= F.lit(tolerance + 1e-9)),
            F.lit(False),
        ).alias("matches"),
    )
