"""Silver: typed, harmonised, de-duplicated order lines, one row per order line.

Order of steps: drop keyless rows; type; pick each order line's winning raw
row; drop winners that lack an order date or sales; derive delivery days,
lateness and margin.  Whole rows are shuffled only for order lines that landed more
than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import clean
from orderlens.schema import SILVER_COLUMNS


def winning_rows(raw: DataFrame, order: str = "text") -> DataFrame:
    """Each order line's winning raw row among rows that carry an order id, verbatim.

    ``order="text"`` compares raw shipping-date text (the default);
    ``"parsed"`` prefers the latest parsed shipping date.
    """
    keyed = clean.drop_keyless_rows(raw)
    return clean.dedup_latest(keyed, order=clean.latest_first_order(order=order))


def shape_silver(winners: DataFrame, on_error: str = "null", keep: Sequence[str] = ()) -> DataFrame:
    """Type, harmonise, filter and derive the Silver columns from winning raw rows; ``keep`` names others to keep.

    With ``on_error="raise"`` a non-empty value that does not type fails the
    job, naming the column; by default it becomes null.
    """
    if on_error == "null":
        typed = winners.withColumns(clean.typing_expressions())
    else:
        typed = clean.parse_dates(clean.cast_columns(winners, on_error=on_error), on_error=on_error)
    labelled = typed.transform(clean.harmonize_text)
    kept = labelled.transform(clean.require_fields)
    derived = kept.transform(clean.delivery_days).transform(clean.late_flag).transform(clean.line_margin)
    return derived.select(*SILVER_COLUMNS, *keep)


def silver_orders(raw: DataFrame, order: str = "text", on_error: str = "null", missing: Sequence[str] = ()) -> DataFrame:
    """Clean order lines from landed raw rows (lazy); fields that are one of the texts ``missing`` count as null."""
    return shape_silver(winning_rows(clean.missing_as_null(raw, missing), order), on_error)


def silver_typing_rejects(raw: DataFrame) -> DataFrame:
    """Cells of keyed landed rows whose non-empty text fails typing, with lineage."""
    return clean.typing_rejects(clean.drop_keyless_rows(raw))


def typing_error_counts(raw: DataFrame) -> DataFrame:
    """Per typed source column: unreadable non-empty values and distinct such texts.

    Only the (rare) rejected cells travel through the shuffle; columns without
    any reject are filled with zeros from the fixed list of typed columns.
    """
    rejects = silver_typing_rejects(raw)
    counts = rejects.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("bad_values"), F.count_distinct("raw_value").alias("distinct_bad")
    )
    names = raw.sparkSession.createDataFrame(
        [(src,) for _, src, _ in clean.typing_checks()], "column_name string"
    )
    return (
        names.join(F.broadcast(counts), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
            F.coalesce("distinct_bad", F.lit(0)).cast("bigint").alias("distinct_bad"),
        )
    )
