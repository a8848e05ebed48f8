"""Rendering instants as text without depending on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_text(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with ``.ffffff`` only when micros are non-zero.

    Built from the epoch microseconds, so the result is the same whatever
    ``spark.sql.session.timeZone`` says.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(c)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    of_day = micros - day.cast("bigint") * F.lit(_MICROS_PER_DAY)
    secs = F.floor(of_day / F.lit(1_000_000)).cast("bigint")
    frac = of_day - secs * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(secs / 3600)), two(F.floor((secs % 3600) / 60)), two(secs % 60)
    )
    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit(" "),
        clock,
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    return F.when(c.isNotNull(), text)
