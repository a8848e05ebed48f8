"""Landing typed tables as text for the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from orderlens.functions.timefmt import utc_text


def land_as_text(df: DataFrame) -> DataFrame:
    """Every column as text; nulls stay null (never ``nan`` or ``None``).

    Text is unchanged, numbers are rendered by Spark's cast (plain digits for
    integers) and instants as UTC ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            expr = c
        elif isinstance(field.dataType, TimestampType):
            expr = utc_text(c)
        elif isinstance(field.dataType, TimestampNTZType):
            frac = F.date_format(c, "SSSSSS")
            expr = F.concat(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
            )
        else:
            expr = c.cast("string")
        out.append(expr.alias(field.name))
    return df.select(*out)
