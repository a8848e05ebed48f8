"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderlens.sources.storage import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, which cuts its lineage.

    The files are read once or twice and then go, so they are compressed for size.
    Every executor reaches the table, so a lost executor costs no recomputation.
    Each call writes a folder of its own; Spark removes it when the session's JVM ends.
    """
    spark = df.sparkSession
    target = f"{shared_root(spark)}/corpus-{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.option("compression", "zstd").parquet(target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(schema).parquet(target)
