"""Typing of raw export text.

Every parser trims outer spaces (U+0020 only) and then accepts one exact text
shape; anything else, including the empty string, becomes null.  The shape is
checked with a regular expression first, so Spark's more lenient casts (which
accept ``12.0`` as a decimal but also trim tabs) never decide on their own, and
the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from orderlens.schema import MONEY

# Optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Month/day/year hour:minute, each field padded or not, four-digit year.
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"
DATE_PATTERN = "M/d/yyyy H:m"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _typed(c: Column | str, shape: str, to: DataType | str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(shape), text.try_cast(to))


def to_long(c: Column | str) -> Column:
    """Integer text within 64 bits to bigint, else null."""
    return _typed(c, INTEGER_TEXT, "bigint")


def to_int(c: Column | str) -> Column:
    """Integer text within 32 bits to int, else null."""
    return _typed(c, INTEGER_TEXT, "int")


def to_decimal(c: Column | str, to: DecimalType = MONEY) -> Column:
    """Decimal text (exponent allowed) rounded half away from zero to the type's scale."""
    return _typed(c, DECIMAL_TEXT, to)


def is_number_text(c: Column | str, trim: bool = True) -> Column:
    """True where the text reads as a number (decimal or exponent form)."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def to_date_mdy(c: Column | str) -> Column:
    """Month-first ``M/d/yyyy H:mm`` text to the date of that day, else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_TEXT), F.call_function("try_to_date", text, F.lit(DATE_PATTERN)))
