"""Cleaning operators for landed order lines.

Each is a ``DataFrame -> DataFrame`` function that adds or filters columns and
keeps every other column as it is, so they chain with ``DataFrame.transform``.
All typing goes through :mod:`orderlens.functions.typing`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import title_case
from orderlens.functions.typing import to_date_mdy, to_decimal, to_int, to_long
from orderlens.operators.repeats import split_repeats
from orderlens.schema import (
    DATE_SOURCES,
    DECIMAL_SOURCES,
    FLAG_SOURCES,
    INTEGER_SOURCES,
    LABEL_RULES,
    MARGIN,
    RAW_COLUMNS,
)


def drop_keyless_rows(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop rows whose key is null or exactly the empty string (spaces-only keys stay)."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def missing_as_null(df: DataFrame, texts: Iterable[str], columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Null in place of every field that is exactly one of ``texts``, which a loader wrote for missing values."""
    texts = list(texts)
    return df.withColumns({c: F.when(~F.col(c).isin(texts), F.col(c)) for c in columns}) if texts else df


def typing_expressions() -> dict[str, Column]:
    """Clean column name -> typed expression over the raw columns."""
    out: dict[str, Column] = {}
    for name, src in INTEGER_SOURCES.items():
        out[name] = to_long(src)
    for name, src in FLAG_SOURCES.items():
        out[name] = to_int(src)
    for name, src in DECIMAL_SOURCES.items():
        out[name] = to_decimal(src)
    for name, src in DATE_SOURCES.items():
        out[name] = to_date_mdy(src)
    return out


def typed_sources() -> dict[str, str]:
    """Clean column name -> raw source column for every typed column."""
    return {**INTEGER_SOURCES, **FLAG_SOURCES, **DECIMAL_SOURCES, **DATE_SOURCES}


def _guarded(typed: Column, src: str, name: str, on_error: str) -> Column:
    """``typed``, or with ``on_error="raise"`` an error naming the column for non-empty text that fails."""
    if on_error == "null":
        return typed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    bad = (F.trim(F.col(src)) != "") & typed.isNull()
    message = F.concat(F.lit(f"cannot type {src} as {name}: "), F.col(src))
    return F.when(bad, F.raise_error(message)).otherwise(typed)


def cast_columns(df: DataFrame, columns: Iterable[str] | None = None, on_error: str = "null") -> DataFrame:
    """Add the typed id, count and money columns under their clean names.

    ``columns`` selects clean names (default: all integer, flag and decimal
    columns).  Unreadable non-empty text becomes null, or with
    ``on_error="raise"`` fails the job naming the column and value; see
    :func:`typing_rejects` to list such cells instead.
    """
    exprs = typing_expressions()
    sources = typed_sources()
    wanted = list(columns) if columns else [*INTEGER_SOURCES, *FLAG_SOURCES, *DECIMAL_SOURCES]
    return df.withColumns({name: _guarded(exprs[name], sources[name], name, on_error) for name in wanted})


def parse_dates(df: DataFrame, columns: Mapping[str, str] | None = None, on_error: str = "null") -> DataFrame:
    """Add dates parsed from the month-first timestamp texts (default: order and shipping date)."""
    columns = columns or DATE_SOURCES
    return df.withColumns({out: _guarded(to_date_mdy(src), src, out, on_error) for out, src in columns.items()})


def harmonize_text(df: DataFrame, rules: Mapping[str, str] | None = None, suffix: str = "") -> DataFrame:
    """Trim label columns (spaces only), then upper-case or title-case them by rule.

    ``rules`` maps a column to ``"trim"``, ``"upper"`` or ``"title"``.  With a
    ``suffix`` the results are added as new columns instead of replacing.
    """
    rules = rules or LABEL_RULES
    out = {}
    for name, rule in rules.items():
        trimmed = F.trim(F.col(name))
        if rule == "upper":
            expr = F.upper(trimmed)
        elif rule == "title":
            expr = title_case(trimmed)
        elif rule == "trim":
            expr = trimmed
        else:
            raise ValueError(f"unknown rule {rule!r} for {name}")
        out[name + suffix] = expr
    return df.withColumns(out)


def latest_first_order(
    shipping_text: str = "shipping_date_dateorders",
    tie_break: Iterable[str] | None = None,
    order: str = "text",
) -> list[Column]:
    """The winner order of a re-sent order line, best first.

    Greatest raw shipping-date text compared bytewise (so ``9/30/2017`` beats
    ``10/2/2017``), nulls last; then the latest landing; then the greatest
    source file; then the smallest row over the raw columns in export order,
    nulls last.  The last step makes the order total, so the pick is repeatable.
    With ``order="parsed"`` the latest parsed shipping date comes first
    (unreadable dates last), and the text order only breaks ties.
    """
    tie = list(tie_break) if tie_break is not None else list(RAW_COLUMNS)
    parsed = [to_date_mdy(shipping_text).desc_nulls_last()] if order == "parsed" else []
    if order not in ("text", "parsed"):
        raise ValueError(f"order must be 'text' or 'parsed', not {order!r}")
    return [
        *parsed,
        F.col(shipping_text).desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie],
    ]


def dedup_latest(
    df: DataFrame,
    key: Column | str | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """Keep one row per typed order line: the first under :func:`latest_first_order`.

    The key defaults to ``order_item_id`` typed as an integer, so ``07`` and
    ``7`` meet and all unreadable ids form one group.  Only lines that landed
    more than once are shuffled and sorted.  For them Spark plans the
    ``row_number() == 1`` filter as a group limit that also runs before the
    shuffle, so a hot key sends one row per map task instead of all its rows.
    """
    key_col = to_long("order_item_id") if key is None else (F.col(key) if isinstance(key, str) else key)
    order = order or latest_first_order()
    alone, resent = split_repeats(df, key_col)
    w = Window.partitionBy(key_col).orderBy(*order)
    best = resent.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return alone.unionByName(best)


def require_fields(df: DataFrame, columns: Iterable[str] = ("order_date", "sales")) -> DataFrame:
    """Drop rows where any of the (typed) columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def delivery_days(df: DataFrame, start: str = "order_date", end: str = "shipping_date",
                  out: str = "delivery_days") -> DataFrame:
    """Whole days from start to end, floored at 0; 0 when either date is null."""
    diff = F.datediff(F.col(end), F.col(start))
    return df.withColumn(out, F.coalesce(F.greatest(diff, F.lit(0)), F.lit(0)).cast("int"))


def late_flag(df: DataFrame, actual: str = "days_ship_real", scheduled: str = "days_ship_sched",
              out: str = "is_late") -> DataFrame:
    """True only when both day counts are present and actual is strictly above scheduled."""
    return df.withColumn(out, F.coalesce(F.col(actual) > F.col(scheduled), F.lit(False)))


def line_margin(df: DataFrame, profit: str = "profit", total: str = "order_item_total",
                out: str = "profit_margin") -> DataFrame:
    """Profit over total rounded half away from zero to 4 places; 0 unless the total is positive.

    The quotient is taken exactly: both operands carry 8 places, so Spark keeps
    enough digits for the rounding to 4 places to be the exact one.
    """
    ratio = F.round(F.try_divide(F.col(profit), F.col(total)), 4).cast(MARGIN)
    margin = F.when(F.col(total) > 0, ratio).otherwise(F.lit(0).cast(MARGIN))
    return df.withColumn(out, margin)


def typing_checks() -> list[tuple[str, str, Column]]:
    """(clean name, raw column, typed expression) for the 16 typed source columns."""
    exprs = typing_expressions()
    return [(name, src, exprs[name]) for name, src in typed_sources().items()]


def typing_rejects(df: DataFrame, lineage: Iterable[str] = ("source_file", "landed_at", "order_item_id")) -> DataFrame:
    """One row per cell whose non-empty text does not type: column, raw value and row lineage.

    Each typed value is computed in one projection; only failing cells are
    kept in the per-row array, so the generator emits just the rejects.
    """
    lineage = list(lineage)
    cells = F.array_compact(
        F.array(
            *[
                F.when(
                    (F.trim(F.col(src)) != "") & typed.isNull(),
                    F.struct(F.lit(src).alias("column_name"), F.col(src).alias("raw_value")),
                )
                for _, src, typed in typing_checks()
            ]
        )
    )
    return df.select(
        *[F.col(c).alias("item_text" if c == "order_item_id" else c) for c in lineage], F.inline(cells)
    )
