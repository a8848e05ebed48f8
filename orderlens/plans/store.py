"""Stored layers of one landing folder.

For query jobs, each landing folder gets its own warehouse under the shared root, named by a
fingerprint of the folder's files (path, size, modification time).  A star
schema built from unchanged inputs is therefore found again instead of being
rebuilt, and different inputs never share tables.  Jobs that load new files only
keep their state under the folder's path instead (:func:`state_for`).
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.quality import assert_primary_keys
from orderlens.plans.gold import PRIMARY_KEYS, Star, build_star, dim_customers, dim_date, dim_geography, dim_products, fact_sales
from orderlens.plans.silver import silver_orders
from orderlens.sources.storage import warehouse_root
from orderlens.sources.tables import Release, Warehouse, read_table

T = TypeVar("T")
# Layer of the clean lines and star that query jobs read; separate from the layers jobs publish.
CACHE_LAYER = "cache"
_BUILT_MARKER = "_star_built"
# Jobs run from several threads of one session must not build the same stored tables twice.
_BUILD_LOCK = threading.RLock()


def source_fingerprint(spark: SparkSession, folder: str) -> str:
    """Short hash of every file under ``folder``: path, size and modification time."""
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    h = hashlib.sha1(fs.makeQualified(path).toString().encode())
    it = fs.listFiles(path, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        h.update(e.encode())
    return h.hexdigest()[:16]


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Short hash of the library's own source, so tables built by other code are never reused."""
    h = hashlib.sha1()
    root = Path(__file__).resolve().parents[1]
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:8]


def warehouse_for(spark: SparkSession, source_dir: str, register: bool = False) -> Warehouse:
    """The warehouse that holds the stored layers built from ``source_dir`` by this code."""
    tag = f"src-{source_fingerprint(spark, source_dir)}-{code_fingerprint()}"
    return Warehouse(spark, f"{warehouse_root(spark)}/{tag}", register=register)


def state_for(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    """Where ``job`` keeps what it has loaded from ``source_dir``: the same place whatever lands there later."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    place = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(place.encode()).hexdigest()[:16]
    return Warehouse(spark, f"{warehouse_root(spark)}/state-{tag}/{job}", register=False)


def build_lock() -> threading.RLock:
    """The lock held while stored tables of a landing folder are built."""
    return _BUILD_LOCK


def stored_silver(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Clean lines built from the landed order lines, stored once per input and code fingerprint."""
    wh = wh or warehouse_for(spark, source_dir)
    with _BUILD_LOCK:
        if wh.complete(CACHE_LAYER, "orders_clean"):
            return wh.read(CACHE_LAYER, "orders_clean")
        return wh.write(silver_orders(read_table(spark, source_dir, "order_lines")), CACHE_LAYER, "orders_clean")


def run_together(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent driver-side steps in threads so their Spark jobs share the cluster.

    Small jobs (building or writing one dimension) leave most executors idle;
    submitted together they overlap.  The first error is raised.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def store_star(
    wh: Warehouse, clean: DataFrame, layer: str = "gold", check_keys: bool = True, release: Release | None = None
) -> Star:
    """Build the five star tables from stored clean lines and publish them together.

    Every table is computed and written once.  With ``check_keys`` the primary keys
    are then checked on the written tables, and a null or repeated key raises
    before they replace the current ones.  Within a ``release`` of the caller
    the tables become visible with it.
    """
    own = release or wh.release()
    dims = run_together({
        "dim_customers": lambda: own.write(dim_customers(clean), layer, "dim_customers"),
        "dim_products": lambda: own.write(dim_products(clean), layer, "dim_products"),
        "dim_geography": lambda: own.write(dim_geography(clean), layer, "dim_geography"),
        "dim_date": lambda: own.write(dim_date(clean), layer, "dim_date"),
    })
    # Lines are dealt out by date before the lookups: sampling for the ranges then reads clean lines only.
    # Each file covers a range of dates, so scans filtered by date skip most of the table.
    by_date = clean.repartitionByRange("order_date", "order_item_id")
    fact = fact_sales(by_date, dims["dim_customers"], dims["dim_products"], dims["dim_geography"])
    stored = {**dims, "fact_sales": own.write(fact.sortWithinPartitions("date_key", "order_item_id"), layer, "fact_sales")}
    if check_keys:
        assert_primary_keys(stored, PRIMARY_KEYS)
    if release is None:
        own.publish()
    return Star(**stored)


def read_star(wh: Warehouse, layer: str = "gold") -> Star:
    return Star(**{name: wh.read(layer, name) for name in PRIMARY_KEYS})


def stored_star(spark: SparkSession, source_dir: str) -> Star:
    """The star schema of ``source_dir``, built and stored on first use (no key enforcement)."""
    wh = warehouse_for(spark, source_dir)
    with _BUILD_LOCK:
        if wh.complete(CACHE_LAYER, _BUILT_MARKER):
            return read_star(wh, CACHE_LAYER)
        clean = stored_silver(spark, source_dir, wh)
        star = store_star(wh, clean, layer=CACHE_LAYER, check_keys=False)
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(wh.path(CACHE_LAYER, _BUILT_MARKER))
        return star


def fresh_star(spark: SparkSession, source_dir: str) -> Star:
    """The star schema computed from the landed lines without storing anything."""
    return build_star(silver_orders(read_table(spark, source_dir, "order_lines")))
