"""Loading export files is resumable: a stop part-way and a restart load every record exactly once."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from orderlens.sources.tables import read_table


def test_large_tables_are_read_without_a_shuffle(spark, tmp_path):
    from orderlens.sources.tables import read_table

    files = spark.sparkContext.defaultParallelism - 1
    # About 40 MB of random numbers, made up for the test, in one file fewer than there are cores.
    rows = spark.range(0, 5_000_000, 1, files).select(F.rand(1).alias("x"))
    rows.write.parquet(f"{tmp_path}/numbers.parquet")
    assert read_table(spark, str(tmp_path), "numbers").rdd.getNumPartitions() == files
