"""Ids whose attributes disagree between lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_conflicts(lines: DataFrame, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per id and attribute with two or more values; ``attributes`` names those that each id column fixes.

    Null counts as a value, and lines without the id are skipped.  Ids and values are given
    as text.  ``common_value`` is that of most lines; of equally frequent ones the smallest,
    null last.  Lines are counted per combination of attributes first, so an id on many
    lines reaches the shuffle as a few rows per task.
    """

    def values_of(id_column: str, names: Sequence[str]) -> DataFrame:
        combined = lines.where(F.col(id_column).isNotNull()).groupBy(id_column, *names).agg(F.count(F.lit(1)).alias("n"))
        pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in names])
        return combined.select(
            F.lit(id_column).alias("id_column"), F.col(id_column).cast("string").alias("id_value"), "n", F.inline(pairs)
        )

    values = reduce(DataFrame.unionByName, [values_of(c, names) for c, names in attributes.items()])
    key = ["id_column", "id_value", "attribute"]
    counted = values.groupBy(*key, "value").agg(F.sum("n").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("n"), F.col("value").isNull().alias("missing"), "value"))
    found = counted.groupBy(*key).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_values"), most.alias("most"))
    return found.where("distinct_values > 1").select(
        *key, "lines", "distinct_values", F.col("most.value").alias("common_value"), (F.col("lines") + F.col("most.n")).alias("other_lines")
    )
