"""Text harmonisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and digits (any script) alternating with runs of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter-digit run and lower-case the rest.

    Unlike Spark's ``initcap``, which starts a word only after a space, a word
    starts after any character that is not a letter or digit:
    ``guinea-bisáu`` becomes ``Guinea-Bisáu`` and ``men's`` becomes ``Men'S``.
    Other characters are unchanged, nulls stay null and empty stays empty.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def normalize_name(c: Column | str) -> Column:
    """Header spelling to column name.

    Each run of characters other than ASCII letters and digits becomes one
    underscore, outer underscores are stripped, then the name is lower-cased:
    ``order date (DateOrders)`` becomes ``order_date_dateorders`` and a leading
    byte-order mark vanishes.
    """
    c = F.col(c) if isinstance(c, str) else c
    joined = F.regexp_replace(c, r"[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(joined, r"^_+|_+$", ""))


def normalize_name_py(name: str) -> str:
    """The same rule in plain Python, for names known on the driver (schemas, parameters)."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", name)).lower()
