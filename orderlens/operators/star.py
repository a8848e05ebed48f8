"""Star-schema operators: dimensions with dense surrogate keys, the calendar, key lookups, slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import fits_broadcast, join_small
from orderlens.operators.ranking import number_rows


def build_dimension(df: DataFrame, attributes: Sequence[str], key_name: str) -> DataFrame:
    """Distinct attribute tuples numbered 1..n in attribute order (text bytewise, nulls last).

    Null attributes are values like any other, so a tuple with a null gets a
    row.  Keys are dense and follow the attribute order, so they are
    reassigned when new tuples arrive.
    """
    distinct = df.select(*attributes).distinct()
    numbered = number_rows(distinct, [F.col(a).asc_nulls_last() for a in attributes], out=key_name)
    return numbered.select(key_name, *attributes)


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def build_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every day from the smallest to the largest ``date_col`` with calendar attributes.

    ``week`` is the ISO 8601 week while ``year`` is the calendar year, so
    2016-01-01 is week 53 of 2016.  Empty input gives an empty calendar.
    Names are English and no time zone applies.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.date_format(d, "EEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def attach_key(
    fact: DataFrame, dim: DataFrame, on: Sequence[str], key: str, small_ok: bool | None = None
) -> DataFrame:
    """Look up ``key`` by plain equality on ``on``; no match or a null part gives a null key.

    A fact row that matches two dimension rows appears twice, which the primary
    key check then reports.
    """
    lookup = dim.select(key, *[F.col(c).alias(f"_k_{c}") for c in on])
    cond = [fact[c] == lookup[f"_k_{c}"] for c in on]
    joined = join_small(fact, lookup, on=cond if len(cond) > 1 else cond[0], how="left", small_ok=small_ok)
    return joined.drop(*[f"_k_{c}" for c in on])


@dataclass
class StarSpec:
    """Which dimension holds which attribute, and the fact key that reaches it."""

    dimensions: Mapping[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)

    def home_of(self, attribute: str) -> str | None:
        for name, (_, attrs) in self.dimensions.items():
            if attribute in attrs:
                return name
        return None

    def key_of(self, dimension: str) -> str:
        return self.dimensions[dimension][0]


def star_slice(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    spec: StarSpec,
    attributes: Sequence[str],
    where: Column | None = None,
    how: str = "inner",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fact rows with the named dimension attributes attached, then filtered.

    Only dimensions that hold a named attribute are joined.  ``how="inner"``
    drops rows whose key finds no dimension row; ``"left"`` keeps them with
    null attributes.
    """
    needed: dict[str, list[str]] = {}
    for a in attributes:
        home = spec.home_of(a)
        if home is None:
            continue  # a fact column
        needed.setdefault(home, []).append(a)
    out = fact
    for dim_name, attrs in needed.items():
        key = spec.key_of(dim_name)
        side = dims[dim_name].select(key, *attrs)
        out = join_small(out, side, on=[key], how=how)
    if where is not None:
        out = out.where(where)
    if keep:
        out = out.select(*keep)
    return out


__all__ = [
    "build_dimension", "build_calendar", "attach_key", "date_key", "star_slice", "StarSpec",
    "fits_broadcast",
]
