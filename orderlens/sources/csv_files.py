"""Reading order-line CSV export files from storage.

Exports are Latin-1 text with a header record, double-quoted fields, doubled
quotes for a quote and line breaks inside quoted fields.  Two readers:

* :func:`read_export_csv` names columns from the header (normalised to
  ``order_item_id`` style) and keeps every value as text;
* :func:`read_export_csv_fixed` loads by position into the 53 raw columns and
  fails on any record with another field count.

Both keep a quoted empty field as the empty string and an unquoted empty field
as null, by giving Spark a null token that cannot occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.text import normalize_name_py
from orderlens.schema import RAW_COLUMNS

# Spark's CSV reader names the character set this way; "LATIN1" is not accepted.
LATIN_1 = "ISO-8859-1"
_NULL_TOKEN = "\u0000orderlens-null\u0000"


def _reader(spark: SparkSession, encoding: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
    )


def normalized_names(columns: list[str]) -> list[str]:
    """Header spellings to column names; raises when two spellings collide."""
    names = [normalize_name_py(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def read_export_csv(spark: SparkSession, path: str, encoding: str = LATIN_1, multiline: bool = True) -> DataFrame:
    """Export files at ``path`` (file, folder or glob) with normalised header names, all text.

    ``multiline`` allows line breaks inside quoted fields; files are then read
    whole per task, so pass ``False`` for large files known to hold none.
    A missing path raises, as Spark does.
    """
    df = _reader(spark, encoding, multiline).option("inferSchema", False).csv(path)
    return df.toDF(*normalized_names(df.columns))


def read_export_csv_fixed(
    spark: SparkSession, path: str, encoding: str = LATIN_1, multiline: bool = True, columns=RAW_COLUMNS
) -> DataFrame:
    """Positional load into the 53 raw text columns, header skipped by position.

    Spark's fail-fast mode raises on a record with the wrong field count when
    the rows are materialised (a bare count can skip parsing), so the load is
    checked by one pass over every column before it is returned.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = _reader(spark, encoding, multiline).option("enforceSchema", True).schema(schema).csv(path)
    df.select(F.count(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))).collect()
    return df
