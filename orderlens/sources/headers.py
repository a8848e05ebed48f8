"""Header spellings seen in export files and the column names they normalise to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_name


def header_records(landing_files: DataFrame, records: DataFrame) -> DataFrame:
    """Every header record as text: each manifest header plus record 0 of each export file."""
    announced = landing_files.where(F.col("header_text").isNotNull()).select(F.col("header_text").alias("header"))
    landed = records.where(F.col("record_no") == 0).select(F.col("record_text").alias("header"))
    return announced.unionByName(landed)


def normalize_headers(landing_files: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (position, raw_name): its column name, how many headers hold it, and collisions.

    Identical header texts are counted first, so the per-position work runs
    over the few distinct spellings rather than over every file.
    ``collides`` is true when another position of the same header normalises to
    the same column name.
    """
    texts = header_records(landing_files, records).groupBy("header").agg(F.count(F.lit(1)).alias("copies"))
    cells = texts.select(
        "header", "copies", F.posexplode(F.split(F.col("header"), ",", -1)).alias("pos0", "raw_name")
    ).withColumn("column_name", normalize_name("raw_name"))
    same_name = Window.partitionBy("header", "column_name")
    cells = cells.withColumn("_clash", F.count(F.lit(1)).over(same_name) > 1)
    return cells.groupBy((F.col("pos0") + 1).cast("int").alias("position"), "raw_name").agg(
        F.first("column_name").alias("column_name"),
        F.sum("copies").cast("bigint").alias("n_headers"),
        F.bool_or("_clash").alias("collides"),
    ).orderBy("position", "raw_name")
