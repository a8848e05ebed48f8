"""Where the job keeps its tables and checkpoints.

Stored layers live under one shared folder that every executor can reach: the
folder the session names in ``spark.checkpoint.dir``.  A local session that
names none (a laptop or a test) gets its own temporary folder; a cluster session
must name one, because a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_FOLDER = "orderlens_warehouse"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only where none is set."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark appends an application-specific folder to the configured one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Default home of the stored layers: a folder inside the shared root."""
    return f"{shared_root(spark)}/{WAREHOUSE_FOLDER}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_root(spark)


def freeze(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder, computing it once.

    A reliable checkpoint runs its input twice (once to count, once to write the
    checkpoint files) unless the input is persisted, so it is persisted for the
    duration of the checkpoint and released afterwards.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frozen = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return frozen
