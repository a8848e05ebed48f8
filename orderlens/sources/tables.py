"""Reading landed tables and storing layer tables.

Landed inputs are Parquet tables in one folder, one ``<name>.parquet`` each.
Stored layers are Parquet folders ``<root>/<layer>/<table>``, registered in the
session catalog as ``<layer>.<table>`` so SQL users can query them by name.

Tables that belong together are replaced as one :class:`Release`: they are written
beside the current ones, and a single small file makes all of them visible at once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.joins import estimated_bytes
from orderlens.sources.storage import warehouse_root

# Larger inputs are never shuffled just to use more cores: their own splits keep a cluster busy, and
# dealing out whole rows evenly sorts each partition in memory first.
MAX_SPREAD_BYTES = 32 << 20
# Numbered files that say where released tables are; the highest number holds.
RELEASES = "_releases"
# Writer options for whole landed rows that are read again only a few times.  Looking up every field
# in a dictionary takes most of the time of writing them, and zstd makes them as small without it.
WHOLE_ROWS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """A landed table ``<folder>/<name>.parquet``.

    With ``spread``, a small input that arrives in fewer partitions than the
    cluster has cores is redistributed first, so per-row parsing and typing use
    every core.  Inputs above ``MAX_SPREAD_BYTES`` are left alone.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin a small ``df`` over the default parallelism when it has fewer partitions than that."""
    if estimated_bytes(df) > MAX_SPREAD_BYTES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df._jdf.queryExecution().executedPlan().execute().getNumPartitions()
    if partitions < cores:
        return df.repartition(cores)
    return df


class Warehouse:
    """Stored layer tables under one root folder.

    Writes replace a table as a whole and touch no other table; each write is
    followed by reading the table back from storage, so callers never see a
    table that was not actually stored.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.register = register

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _files(self, path: str):
        """The Hadoop path and its file system."""
        sc = self.spark.sparkContext
        found = sc._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(sc._jsc.hadoopConfiguration())

    def released(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the last release, 0 if none, and the folders of each released table."""
        folder, fs = self._files(f"{self.root}/{RELEASES}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        last = max((int(n) for n in names if n.isdigit()), default=0)
        if not last:
            return 0, {}
        path, fs = self._files(f"{self.root}/{RELEASES}/{last}")
        stream = fs.open(path)
        try:
            return last, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def folders(self, layer: str, table: str) -> list[str]:
        """Where the current rows of ``layer.table`` are."""
        return self.released()[1].get(f"{layer}.{table}") or [self.path(layer, table)]

    def point_to(self, tables: dict[str, list[str]], after: int | None = None) -> None:
        """Make ``tables`` current, all at once; other tables stay as they are.

        Fails if another job has released tables since release ``after``.
        """
        last, current = self.released()
        if after is not None and last != after:
            raise RuntimeError(f"release {last} was published while this one was written after release {after}")
        draft, fs = self._files(f"{self.root}/{RELEASES}/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(current | tables, indent=1, sort_keys=True).encode()))
        stream.close()
        # Renaming never replaces a file, so of two jobs at once only one succeeds.
        target, _ = self._files(f"{self.root}/{RELEASES}/{last + 1}")
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"release {last + 1} was published by another job")
        if self.register:
            for name, folders in tables.items():
                if len(folders) == 1:
                    self._register(*name.split(".", 1), folders[0])

    def release(self) -> Release:
        return Release(self)

    def ensure_namespace(self, layer: str) -> None:
        if self.register:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")

    def _register(self, layer: str, table: str, location: str) -> None:
        if not self.register:
            return
        self.ensure_namespace(layer)
        name = f"`{layer}`.`{table}`"
        if self.spark.catalog.tableExists(f"{layer}.{table}"):
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name").isin("Location", "Type"))
            current = {r["col_name"]: r["data_type"] for r in described.collect()}
            if current.get("Location", "").rstrip("/").endswith(location.split(":", 1)[-1]):
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            if current.get("Type") != "EXTERNAL":
                raise ValueError(f"{layer}.{table} is a table of its own in the catalog; dropping it would delete its data")
            # An external table of another root: drop only the catalog entry, never data.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def write(
        self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return the stored table read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        location = self.path(layer, table)
        writer.parquet(location)
        if self.folders(layer, table) != [location]:
            self.point_to({f"{layer}.{table}": [location]})
        self._register(layer, table, location)
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        name, *inside = table.split("/", 1)
        path, fs = self._files("/".join([self.folders(layer, name)[-1], *inside]))
        return fs.exists(path)

    def complete(self, layer: str, table: str) -> bool:
        """Whether the last write of the folder ended; a stopped write leaves no success marker."""
        return self.exists(layer, f"{table}/_SUCCESS")

    def count_back(self, layer: str, table: str) -> DataFrame:
        """One row: the stored row count of ``layer.table``."""
        return self.read(layer, table).agg(F.count(F.lit(1)).alias("n_rows"))


class Release:
    """Tables that are written one by one and become visible together.

    Until :meth:`publish`, readers see the tables of the release before, and a job
    that stops or finds a fault in what it has written leaves them untouched.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.after, self.current = wh.released()
        self.tables: dict[str, list[str]] = {}

    def write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write a new version of ``layer.table`` and read it back.

        Two folders take turns, so a table never needs more room than two versions.
        """
        place = self.wh.path(layer, table)
        used = self.current.get(f"{layer}.{table}") or ([place] if self.wh.exists(layer, table) else [])
        return self._store(df, layer, table, [], f"{place}-next" if place in used else place)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to ``layer.table`` in a folder of their own, and read the whole table."""
        before = self.tables.get(f"{layer}.{table}") or self.current.get(f"{layer}.{table}") or []
        return self._store(df, layer, table, before, f"{self.wh.path(layer, table)}/part-{self.after + 1:06d}")

    def _store(self, df: DataFrame, layer: str, table: str, before: list[str], folder: str) -> DataFrame:
        df.write.mode("overwrite").parquet(folder)
        self.tables[f"{layer}.{table}"] = [*before, folder]
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as it will be after this release."""
        written = self.tables.get(f"{layer}.{table}")
        return self.wh.spark.read.parquet(*written) if written else self.wh.read(layer, table)

    def publish(self) -> None:
        self.wh.point_to(self.tables, after=self.after)
