"""Storing and rebuilding the Bronze, Silver and Gold layers.

Rebuilds replace only the job's own tables.  Loading export files is
incremental and resumable: each run loads the files not yet committed, writes
their rows under a new batch folder, and commits the batch by writing its
entry to a load log last.  Readers see only committed batches, so a run that
stops half-way leaves nothing visible and the next run loads those files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.silver import silver_orders
from orderlens.plans.store import run_together, store_star
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.storage import freeze
from orderlens.sources import csv_records
from orderlens.sources.tables import Warehouse

LAYER_TABLES = {
    "bronze": ("orders_raw",),
    "silver": ("orders_clean",),
    "gold": ("dim_customers", "dim_products", "dim_geography", "dim_date", "fact_sales"),
}


def table_overwrite(
    wh: Warehouse, df: DataFrame, layer: str, table: str, format: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Replace ``layer.table`` with ``df``; one row with the row count read back from storage.

    ``format`` and ``options`` choose another sink that Spark can write and
    read back, for example ``"orc"``, or ``"jdbc"`` with ``url`` and
    ``dbtable`` options for a database table.
    """
    wh.ensure_namespace(layer)
    if format == "parquet" and not options:
        wh.write(df, layer, table)
        return wh.count_back(layer, table)
    options = dict(options or {})
    writer = df.write.format(format).mode("overwrite").options(**options)
    reader = wh.spark.read.format(format).options(**options)
    if format == "jdbc":
        writer.save()
        stored = reader.load()
    else:
        writer.save(wh.path(layer, table))
        stored = reader.load(wh.path(layer, table))
    return stored.agg(F.count(F.lit(1)).alias("n_rows"))


def layer_rebuild(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Bronze, then Silver, then Gold, each built from the stored layer before it.

    Returns one row per stored table with its row count read back.  Running it
    again replaces the same seven tables and gives the same rows.  The seven
    become visible together, so a stop on the way changes nothing.
    """
    for layer in LAYER_TABLES:
        wh.ensure_namespace(layer)
    release = wh.release()
    bronze = release.write(raw, "bronze", "orders_raw")
    clean = release.write(silver_orders(bronze), "silver", "orders_clean")
    store_star(wh, clean, layer="gold", check_keys=True, release=release)
    release.publish()
    counts = None
    for layer, tables in LAYER_TABLES.items():
        for t in tables:
            part = wh.count_back(layer, t).select(
                F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.col("n_rows").cast("bigint")
            )
            counts = part if counts is None else counts.unionByName(part)
    return counts


# --- resumable loading of export files ------------------------------------------------------------

BRONZE_LAYER = "bronze"
LOADED_TABLE = "orders_loaded"
LOG_TABLE = "load_log"
QUARANTINE_TABLE = "load_quarantine"
HEADERS_TABLE = "load_headers"


def _committed(wh: Warehouse) -> DataFrame | None:
    """The log entries whose write ended; a batch stopped while logging does not count."""
    root = wh.path(BRONZE_LAYER, LOG_TABLE)
    path = wh.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    entries = [f.getPath().getParent().toString() for f in found or []]
    return wh.spark.read.option("basePath", root).parquet(*entries) if entries else None


def loaded_rows(wh: Warehouse) -> DataFrame | None:
    """Bronze rows of committed batches only."""
    log = _committed(wh)
    if log is None or not wh.exists(BRONZE_LAYER, LOADED_TABLE):
        return None
    batches = log.select("batch_id").distinct()
    rows = wh.read(BRONZE_LAYER, LOADED_TABLE)
    return rows.join(F.broadcast(batches), "batch_id", "left_semi").drop("batch_id")


def load_export_files(
    spark: SparkSession, wh: Warehouse, records: DataFrame, landing_files: DataFrame | None = None
) -> DataFrame:
    """Load every export file not yet committed, then return all committed Bronze rows.

    Per batch it writes the parsed rows, the quarantined records (field count
    other than 53), the header check of each file and, last, the load log: one
    row per file with the records loaded and quarantined and the count the
    manifest declared.  The log entry is the commit.
    """
    log = _committed(wh)
    pending = records.select("source_file").distinct()
    next_batch = 0
    if log is not None:
        pending = pending.join(log.select("source_file"), "source_file", "left_anti")
        last = log.agg(F.max("batch_id")).first()[0]
        next_batch = 0 if last is None else int(last) + 1
    if pending.limit(1).count() > 0:
        todo = records.join(pending, "source_file", "left_semi")
        # Tokenised once; rows, quarantine and per-file counts all read the frozen tokens.
        tokens = freeze(csv_records.data_records(todo))
        rows = csv_records.as_raw_rows(tokens)
        bad = csv_records.quarantined(tokens)
        headers = csv_records.header_check(todo)
        # Rows and side tables of one batch go to that batch's own partition folder.
        run_together({
            LOADED_TABLE: lambda: _write_partition(wh, rows, LOADED_TABLE, next_batch),
            QUARANTINE_TABLE: lambda: _write_partition(wh, bad, QUARANTINE_TABLE, next_batch),
            HEADERS_TABLE: lambda: _write_partition(wh, headers, HEADERS_TABLE, next_batch),
        })
        per_file = tokens.groupBy("source_file").agg(
            F.count_if(F.col("n_fields") == 53).cast("bigint").alias("loaded_records"),
            F.count_if(F.col("n_fields") != 53).cast("bigint").alias("quarantined_records"),
        )
        files = pending.join(per_file, "source_file", "left").na.fill(0, ["loaded_records", "quarantined_records"])
        if landing_files is not None:
            from orderlens.sources.manifest import declared_counts

            files = files.join(declared_counts(landing_files), "source_file", "left")
        else:
            files = files.withColumn("declared_rows", F.lit(None).cast("bigint"))
        files = files.withColumn("matches_declared", F.coalesce(F.col("loaded_records") == F.col("declared_rows"), F.lit(False)))
        # The log entry is written last: it is the commit of this batch.
        _write_partition(wh, files, LOG_TABLE, next_batch)
    out = loaded_rows(wh)
    if out is None:
        return csv_records.as_raw_rows(csv_records.data_records(records.limit(0)))
    return out


def _write_partition(wh: Warehouse, df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows to ``table/batch_id=<n>``, replacing leftovers of a failed attempt."""
    df.write.mode("overwrite").parquet(f"{wh.path(BRONZE_LAYER, table)}/batch_id={batch_id}")


def load_report(wh: Warehouse) -> DataFrame | None:
    """Per loaded file: records loaded and quarantined, the count the manifest declared, and whether they match."""
    return _committed(wh)


# --- from waiting export files to the star ---------------------------------------------------------

LOADED_FILES = "loaded_files"


def _landing_times(landing_files: DataFrame) -> DataFrame:
    return landing_files.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def export_files_to_star(wh: Warehouse, lines: DataFrame, records: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Load new files into Bronze, clean all lines together and bring the star up to date; the fact rows.

    ``lines`` are landed order lines and ``records`` the CSV records of waiting
    export files; lines of both compete for the same order line.  Rows of an export
    file take the time of its last notification in ``landing_files``, and count
    as landed first without one.  Records with a wrong field count are kept in
    ``bronze.load_quarantine``.

    New Bronze rows, the list of loaded files, Silver and Gold become visible in
    one step.  So a stop anywhere, or a null or repeated key in Gold, leaves the
    stored tables as they were, and without new files nothing is written.
    """
    arrived = lines.select("source_file").union(records.select("source_file")).distinct()
    known = wh.released()[0] > 0
    if known:
        arrived = arrived.join(wh.read("bronze", LOADED_FILES), "source_file", "left_anti")
    arrived = freeze(arrived)
    if known and not arrived.limit(1).count():
        return wh.read("gold", "fact_sales")
    release = wh.release()
    tokens = freeze(csv_records.data_records(records.join(arrived, "source_file", "left_semi")))
    exported = csv_records.as_raw_rows(tokens).join(_landing_times(landing_files), "source_file", "left")
    columns = [*RAW_COLUMNS, "source_file", "landed_at"]
    landed = lines.join(arrived, "source_file", "left_semi").select(columns)
    bronze = release.append(landed.unionByName(exported.select(columns)), "bronze", "orders_raw")
    release.append(csv_records.quarantined(tokens), "bronze", QUARANTINE_TABLE)
    release.append(arrived, "bronze", LOADED_FILES)
    clean = release.write(silver_orders(bronze), "silver", "orders_clean")
    star = store_star(wh, clean, layer="gold", check_keys=True, release=release)
    release.publish()
    return star.fact_sales
