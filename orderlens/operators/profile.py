"""Profiling of landed text tables.

Every profile is one or two aggregate passes over the table; per-column results
are computed side by side in one ``agg`` and then unpivoted, so a 55-column
profile reads the data once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import rounded_ratio
from orderlens.functions.typing import DECIMAL_TEXT, INTEGER_TEXT
from orderlens.operators.ranking import running_total
from orderlens.operators.repeats import split_repeats
from orderlens.sources.storage import freeze

# Texts a typed CSV reader takes for a missing value.
MISSING_TOKENS = ("nan", "NaN", "NULL", "null", "NA", "N/A")


def long_form(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, column): column_name and the value as text.

    Profiles aggregate this per column name.  Compared with one aggregate
    holding every column side by side, the generated code stays small and the
    partial aggregation still leaves one buffer per column per task.
    """
    columns = list(columns) if columns is not None else df.columns
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])
    return df.select(F.inline(cells))


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: row count and column count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def profile_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The value type a typed CSV reader would infer for each text column: long, double or string.

    Missing values are nulls, empty text and the usual missing tokens.  A column
    is ``long`` when nothing is missing and every value is an integer within 64
    bits; ``double`` when every present value is a number (wholly missing
    columns included); otherwise ``string``.  Outer spaces make a value
    non-numeric.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in ("source_file", "landed_at")]
    v = F.col("v")
    # One class per cell, testing the cheap cases first: 0 missing, 1 integer, 2 other number, 3 text.
    kind = (
        F.when(v.isNull() | (v == "") | v.isin(*MISSING_TOKENS), 0)
        .when(v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(), 1)
        .when(v.rlike(DECIMAL_TEXT), 2)
        .otherwise(3)
    )
    per_col = long_form(df, columns).select("column_name", kind.alias("kind")).groupBy("column_name").agg(
        F.count_if(F.col("kind") == 0).alias("missing"),
        F.count_if(F.col("kind") != 1).alias("notint"),
        F.count_if(F.col("kind") == 3).alias("notnum"),
    )
    inferred = (
        F.when((F.col("missing") == 0) & (F.col("notint") == 0), "long")
        .when(F.col("notnum") == 0, "double")
        .otherwise("string")
    )
    return per_col.select("column_name", inferred.alias("inferred_type"))


def _missing_text() -> Column:
    v = F.col("v")
    return v.isNull() | (v == "")


def profile_nulls(df: DataFrame, top: int = 15) -> DataFrame:
    """Columns with missing values (null or empty), most first, with their share in percent (2 places)."""
    rows = df.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_one", F.lit(1))
    per_col = long_form(df).groupBy("column_name").agg(F.count_if(_missing_text()).cast("bigint").alias("nulls"))
    both = per_col.withColumn("_one", F.lit(1)).join(F.broadcast(rows), "_one")
    pct = rounded_ratio(F.col("nulls"), F.col("_rows"), 2, factor=100, precision=10).cast("double")
    return (
        both.where(F.col("nulls") > 0)
        .select("column_name", "nulls", pct.alias("null_pct"))
        .orderBy(F.col("nulls").desc(), F.col("column_name").asc())
        .limit(top)
    )


def profile_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows that repeat an earlier row over ``columns`` (nulls equal nulls)."""
    _, alike = split_repeats(df.select(*columns), *columns)
    groups = alike.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def profile_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key column: rows minus distinct values, null counting as one value."""
    out = None
    for k in keys:
        part = (
            df.groupBy(F.col(k)).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
            .select(F.lit(k).alias("key_column"), "duplicates")
        )
        out = part if out is None else out.unionByName(part)
    return out


def numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, v) of the texts that read as numbers after trimming outer spaces."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("t")) for c in columns])
    long = df.select(F.inline(pairs))
    return long.where(F.col("t").rlike(DECIMAL_TEXT)).select(
        "column_name", F.col("t").cast("double").alias("v")
    )


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def number_summary(values: DataFrame, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact quantiles of ``v`` per column_name.

    Quantiles are interpolated linearly at position q*(n-1).  Values are counted
    per distinct value in one pass, and only these counts are put in order and
    summed up, so repeated values cost nothing and no task holds a column.
    """
    counts = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(counts, [F.col("v").asc()], "_n", "_upto", group_by=["column_name"])
    ranked = freeze(ranked)
    whole = ranked.groupBy("column_name").agg(
        F.sum("_n").alias("n"), (F.sum(F.col("v") * F.col("_n")) / F.sum("_n")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    both = ranked.join(F.broadcast(whole), "column_name")  # one row per profiled column

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("v")))

    found, last = [], F.col("n") - 1
    for name, q in quantiles.items():
        at = F.lit(float(q)) * last
        found += [value_at(F.floor(at)).alias(f"_lo_{name}"), value_at(F.ceil(at)).alias(f"_hi_{name}")]
    spread = F.sum((F.col("v") - F.col("mean")) ** 2 * F.col("_n")).alias("_spread")
    out = both.groupBy("column_name", "n", "mean", "min", "max").agg(spread, *found)
    between = [
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (F.lit(float(q)) * last - F.floor(F.lit(float(q)) * last))).alias(name)
        for name, q in quantiles.items()
    ]
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("_spread") / last)).alias("std")
    return out.select("column_name", "n", "mean", std, "min", "max", *between)


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, all but n to 2 places."""
    summary = number_summary(numeric_values(df, columns))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _o int")
    out = names.join(summary, "column_name", "left").orderBy("_o")
    rounded = [F.round(c, 2).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *rounded)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (actual values, rank error about n/accuracy) per column."""
    values = numeric_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _o int")
    return names.join(stats, "column_name", "left").orderBy("_o").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_distinct_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every column (HyperLogLog++)."""
    return long_form(df).groupBy("column_name").agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("value")
    )


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns in which every value is null or empty text (and there is at least one row)."""
    return (
        long_form(df)
        .groupBy("column_name")
        .agg(F.count_if(~_missing_text()).alias("filled"))
        .where(F.col("filled") == 0)
        .select("column_name")
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without its wholly empty columns (the list is small and read on the driver)."""
    names = [r[0] for r in empty_columns(df).collect()]
    return df.drop(*names)


def preview_rows(df: DataFrame, columns: Sequence[str], n: int = 5, order_by: Sequence[Column] = ()) -> DataFrame:
    """The first ``n`` rows of the chosen columns that exist, in the given order."""
    present = [c for c in columns if c in df.columns]
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.select(*present).limit(n)
