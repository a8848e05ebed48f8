"""From raw documents to packed training sequences, one stored table per stage.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the
folder.  Each stage works on all rows that the one before kept: low-quality documents,
exact copies, near copies and documents with benchmark passages go, and the rest is
packed.  All stages but the last return the columns of ``documents``.

Every stage takes null and empty texts, repeated rows and ids, rows without an id, further
columns of any name, and empty tables; what becomes of them is said at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from orderlens.llm.jobs import table
from orderlens.llm.stored import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; those without words are scored as the average label."""
    return quality.keep_accepted(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text, that with the largest id; null and empty texts are one text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, per group of texts that share most of their five-word passages.

    A text without words belongs to no group and stays.
    """
    return near_dedup.keep_one_each(docs, n_words=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage; those without words have none and stay."""
    return decontaminate.remove_documents(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all remaining documents in training sequences; an empty text is its end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
