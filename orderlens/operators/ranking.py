"""Dense numbering, running totals and rank scores without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  :func:`number_rows` instead range-partitions and sorts the rows,
freezes that layout with a reliable checkpoint, counts rows per partition (a
table with one row per partition and group), turns the counts into offsets and
adds each row's position inside its partition.  The offsets table is bounded by
the partition count, so broadcasting it is always safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import join_small
from orderlens.sources.storage import freeze

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    group_by: Sequence[str] = (),
    spread: Column | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` within each ``group_by`` group (whole frame if none).

    ``order`` must be total for the numbers to be repeatable.  ``spread`` is an
    optional extra sort key that splits runs of equal values across range
    partitions when the numbering of equal rows does not matter (quantiles).
    """
    groups = [F.col(g).asc_nulls_last() for g in group_by]
    keys = [*groups, *order] + ([spread] if spread is not None else [])
    frozen = freeze(df.repartitionByRange(*keys).sortWithinPartitions(*keys))

    mid = F.monotonically_increasing_id()
    placed = (
        frozen.withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    gcols = list(group_by)
    per_part = placed.groupBy("_part", *gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*[F.col(g) for g in gcols]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # Null group values must meet their own offsets row, hence the null-safe match.
    renamed = offsets.withColumnsRenamed({"_part": "_o_part", **{g: f"_o_{g}" for g in gcols}})
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in gcols]
    joined = placed.join(F.broadcast(renamed), on=cond, how="inner").drop(
        "_o_part", *[f"_o_{g}" for g in gcols]
    )
    numbered = joined.withColumn(out, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return numbered.drop("_mid", "_part", "_pos", "_first", "_offset")


def running_total(df: DataFrame, order: Sequence[Column], amount: str, out: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``amount`` up to and including each row in ``order``, within each ``group_by`` group.

    ``order`` must not repeat within a group.  Rows are range-partitioned and frozen; the
    totals of earlier partitions (one row per partition and group) are added to
    each partition's own running sum.
    """
    gcols = list(group_by)
    keys = [*[F.col(g).asc_nulls_last() for g in gcols], *order]
    placed = freeze(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    sums = placed.groupBy("_part", *gcols).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*[F.col(g) for g in gcols]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in gcols], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in gcols]
    own = Window.partitionBy("_part", *gcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn(out, F.sum(amount).over(own)).join(F.broadcast(offsets), cond)
    return summed.withColumn(out, F.col(out) + F.col("_offset")).drop("_part", "_o_part", "_offset", *[f"_o_{g}" for g in gcols])


def rank_scores(df: DataFrame, scores: Mapping[str, str], levels: int = 5) -> DataFrame:
    """Add a score from 1 to ``levels`` per entry of ``scores`` (output name -> column, higher is better).

    The score is 1 + floor(levels * worse / rows), where ``worse`` counts the rows with a
    strictly lower value, so equal rows share a score.  Rows are counted per
    distinct value first, and only those counts are put in order.  Rows with a
    null value are worse than all others.
    """
    df = freeze(df)
    n = df.count()
    for out, column in scores.items():
        counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        upto = running_total(counts, [F.col("_value").asc_nulls_first()], "_n", "_upto")
        score = (F.lit(1) + F.floor(F.lit(levels) * (F.col("_upto") - F.col("_n")) / F.lit(n))).cast("int")
        df = join_small(df, upto.select("_value", score.alias(out)), F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
    return df
