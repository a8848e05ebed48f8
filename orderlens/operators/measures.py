"""Named measures evaluated under any grouping and filter.

A measure is a set of partial aggregates plus a final expression over them, so
several measures share one ``groupBy().agg()`` pass and Spark combines the
partial aggregates before the shuffle.  Ratios are unrounded fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.schema import ON_TIME_AMBER, ON_TIME_GREEN, ON_TIME_RED, ON_TIME_THRESHOLDS

SUM_TYPE = DecimalType(28, 8)


@dataclass(frozen=True)
class Measure:
    parts: Mapping[str, Callable[[], Column]]
    value: Callable[[], Column]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def _on_time_rate() -> Column:
    return F.coalesce(ratio(F.col("_on_time"), F.col("_lines")), F.lit(0.0))


MEASURES: dict[str, Measure] = {
    "total_sales": Measure({"_sales": lambda: F.sum("sales")}, lambda: F.col("_sales").cast(SUM_TYPE)),
    "total_profit": Measure({"_profit": lambda: F.sum("profit")}, lambda: F.col("_profit").cast(SUM_TYPE)),
    "total_orders": Measure(
        {"_orders": lambda: F.count_distinct("order_id")}, lambda: F.col("_orders").cast("bigint")
    ),
    "total_units": Measure({"_units": lambda: F.sum("quantity")}, lambda: F.col("_units").cast(SUM_TYPE)),
    "profit_margin_ratio": Measure(
        {"_profit": lambda: F.sum("profit"), "_sales": lambda: F.sum("sales")},
        lambda: ratio(F.col("_profit"), F.col("_sales")),
    ),
    "avg_order_value": Measure(
        {"_sales": lambda: F.sum("sales"), "_orders": lambda: F.count_distinct("order_id")},
        lambda: ratio(F.col("_sales"), F.col("_orders")),
    ),
    "on_time_orders": Measure(
        {"_on_time": lambda: F.count_if(~F.col("is_late"))}, lambda: F.col("_on_time").cast("bigint")
    ),
    "on_time_rate": Measure(
        {"_on_time": lambda: F.count_if(~F.col("is_late")), "_lines": lambda: F.count(F.lit(1))},
        _on_time_rate,
    ),
    "late_risk_rate": Measure(
        {"_risk": lambda: F.avg(F.col("late_delivery_risk").cast("double"))}, lambda: F.col("_risk")
    ),
    "avg_delivery_days": Measure(
        {"_days": lambda: F.avg(F.col("delivery_days").cast("double"))}, lambda: F.col("_days")
    ),
    "late_orders": Measure({"_late": lambda: F.count_if(F.col("is_late"))}, lambda: F.col("_late").cast("bigint")),
    "late_rate": Measure(
        {"_on_time": lambda: F.count_if(~F.col("is_late")), "_lines": lambda: F.count(F.lit(1))},
        lambda: F.lit(1.0) - _on_time_rate(),
    ),
    "lines": Measure({"_lines": lambda: F.count(F.lit(1))}, lambda: F.col("_lines").cast("bigint")),
}


@dataclass(frozen=True)
class Derived:
    """A measure computed from others, which are looked up by name when it is evaluated."""

    value: Callable[..., Column]
    names: tuple[str, ...]


Definition = str | Column | Measure | Derived


def derived(value: Callable[..., Column], *names: str) -> Derived:
    """A measure computed from named ones: ``derived(lambda a, b: a / b, "total_profit", "total_units")``.

    The names may be built-in measures or the caller's own, which may be derived themselves.
    """
    return Derived(value, names)


def resolve(name: str, own: Mapping[str, Definition], within: tuple[str, ...] = ()) -> Measure:
    """The partial aggregates and final expression of the measure ``name``, with all it is built on.

    The caller's measures in ``own`` come before built-in ones of the same name, but inside
    its own definition a name means the built-in one.  Measures that need each other raise a
    ``ValueError`` that names them.
    """
    if name in own and (name not in within[-1:] or name not in MEASURES):
        if name in within:
            raise ValueError("measures need each other: " + " -> ".join([*within[within.index(name):], name]))
        given = own[name]
    elif name in MEASURES:
        return MEASURES[name]
    else:
        raise ValueError(f"no measure {name!r}" + (f", which {within[-1]!r} needs" if within else ""))
    if isinstance(given, Column):
        return Measure({f"_own_{name}": lambda: given}, lambda: F.col(f"`_own_{name}`"))
    if isinstance(given, Measure):
        return given
    if isinstance(given, str):
        return resolve(given, own, (*within, name))
    needed = [resolve(n, own, (*within, name)) for n in given.names]
    parts = {part: expr for m in needed for part, expr in m.parts.items()}
    return Measure(parts, lambda: given.value(*(m.value() for m in needed)))


# Measures that count qualifying lines; with ``empty_as_null`` a count of none is blank.
_COUNTING = {"on_time_orders": "_on_time", "late_orders": "_late", "on_time_rate": "_on_time"}


def evaluate(
    lines: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] | Mapping[str, Definition],
    where: Column | None = None,
    totals: bool = False,
    empty_as_null: bool = False,
    define: Mapping[str, Definition] | None = None,
) -> DataFrame:
    """Evaluate measures per group of ``by`` over ``lines`` (fact rows with attributes attached).

    ``measures`` lists measure names, or maps output names to measure names,
    aggregate columns (``F.max("sales")``) or measures made with :func:`derived`.
    Those in ``define`` can be built on or listed, but are not returned by themselves.
    Whatever several measures need is aggregated once.
    With ``totals`` a further row with ``is_total`` true and null groups holds
    the measures recomputed over all lines (distinct counts are not summed).
    With ``empty_as_null`` a measure counting qualifying lines is null rather
    than 0 when none qualify, as a dashboard shows a blank; the late rate still
    treats that blank as 0 and gives 1.
    """
    named = dict(measures) if isinstance(measures, Mapping) else {m: m for m in measures}
    own = {**(define or {}), **{out: m for out, m in named.items() if not isinstance(m, str) or m != out}}
    if where is not None:
        lines = lines.where(where)
    parts: dict[str, Column] = {}
    found = {out: resolve(out, own) for out in named}
    for m in found.values():
        for pname, pexpr in m.parts.items():
            parts.setdefault(pname, pexpr())
    aggs = [expr.alias(name) for name, expr in parts.items()]

    def final(out: str) -> Column:
        value, name = found[out].value(), named[out]
        if empty_as_null and isinstance(name, str) and name in _COUNTING:
            return F.when(F.col(_COUNTING[name]) != 0, value)
        return value

    finals = [final(out).alias(out) for out in named]
    grouped = lines.groupBy(*by).agg(*aggs).select(*by, *finals)
    if not totals:
        return grouped
    overall = lines.agg(*aggs).select(*[F.lit(None).cast(lines.schema[b].dataType).alias(b) for b in by], *finals)
    return grouped.withColumn("is_total", F.lit(False)).unionByName(overall.withColumn("is_total", F.lit(True))).select(
        *by, "is_total", *named
    )


def on_time_status(rate: Column, thresholds=ON_TIME_THRESHOLDS,
                   labels=(ON_TIME_RED, ON_TIME_AMBER, ON_TIME_GREEN)) -> Column:
    """Colour band: red below the first threshold, amber below the second, else green."""
    low, high = thresholds
    return F.when(rate < low, labels[0]).when(rate < high, labels[1]).otherwise(labels[2])


def flag_lowest(df: DataFrame, rate: str, orders: str, min_orders: int = 100, out: str = "flag") -> DataFrame:
    """1 where ``rate`` equals the lowest rate among groups with more than ``min_orders`` orders.

    Every group at that minimum is flagged, even a small one; with no eligible
    group all flags are 0.  ``df`` holds one row per group, and the minimum is a
    one-row aggregate joined back on a constant key with a broadcast.
    """
    lowest = df.where(F.col(orders) > min_orders).agg(F.min(rate).alias("_lowest")).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(lowest), "_one", "left").drop("_one")
    flag = F.when(F.col("_lowest").isNotNull() & (F.col(rate) == F.col("_lowest")), 1).otherwise(0).cast("int")
    return joined.withColumn(out, flag).drop("_lowest")
