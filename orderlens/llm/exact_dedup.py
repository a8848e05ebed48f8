"""Exact de-duplication of documents that stays even when one text makes up much of the corpus.

Equal texts are combined three times, comparing full content each time: within a
map task, within a salt of their digest, and over the salts.  A text that fills a
third of the table reaches the shuffle as one row per task, and its salt winners
are at most ``SALTS`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored

SALTS = 16


def sha256_bytes(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def duplicate_groups(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256_bytes,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical without any change; null counts as empty.  Of
    equal texts the row with the largest ``doc_id`` stays.  Repeated rows with that
    same id count towards ``group_size`` and are all marked kept; a null ``doc_id``
    loses to any other, and a group of null ids keeps all its rows.  An empty table
    gives an empty result.  Other columns of ``docs`` are ignored.

    ``digest`` only steers the shuffle.  Different texts with one digest stay apart,
    because the text itself is part of every grouping key.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("_digest", digest(F.col("text")))
    salted = keyed.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    by_salt = salted.groupBy("_digest", "text", "_salt").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    winners = by_salt.groupBy("_digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # Only a digest shared by different texts still needs its text to be told apart.
    found = stored(
        winners.groupBy("_digest").agg(
            F.count(F.lit(1)).alias("_texts"),
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        ),
        "digests",
    )
    single = found.where("_texts = 1").drop("_texts")
    rows = keyed.select("doc_id", "_digest", F.sha2("text", 256).alias("text_sha256")).join(single, "_digest")
    shared = found.where("_texts > 1").select("_digest")
    if not shared.isEmpty():
        clashing = winners.join(shared, "_digest", "left_semi")
        rows = rows.unionByName(
            keyed.join(clashing, ["_digest", "text"]).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
        )
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    The row with the largest ``doc_id`` stays; of repeated rows with that id, one.
    Null and empty texts count as one text, and a null stays null where it wins.  Columns
    may have any name and any type that Spark can order; an empty table stays empty.
    """
    values = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("values")
    salted = docs.select(
        F.coalesce("text", F.lit("")).alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"),
        F.struct("doc_id", values, F.col("text").isNull().alias("no_text")).alias("row"),
    )
    by_salt = salted.groupBy("content", "salt").agg(F.max("row").alias("row"))
    winners = by_salt.groupBy("content").agg(F.max("row").alias("row"))
    text = F.when(~F.col("row.no_text"), F.col("content"))
    return winners.select(*[(text if c == "text" else F.col(f"row.values.`{c}`")).alias(c) for c in docs.columns])
