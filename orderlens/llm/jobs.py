"""The corpus operators applied to a folder of corpus tables.

Every function takes ``(spark, folder)`` and reads whole tables: ``documents``
(``doc_id, text``), ``labels``, ``benchmark`` (``item_id, text``), ``pages``
(``page_id, url, html``) and ``embeddings`` (``vec_id, embedding``), one
``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    centroids,
    decontaminate,
    exact_dedup,
    language_model,
    main_text,
    near_dedup,
    packing,
    personal_data,
    quality,
    repeated_text,
    toxicity,
    warc,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of benchmark passages in every document, and which items they come from."""
    found = decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("hit_words", "_text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens dealt to training sequences, one row per piece."""
    return packing.pack_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.rate(table(spark, folder, "documents"), table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    return warc.archive_pages(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that reveal it, in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    good = table(spark, folder, "labels").where("quality = 1")
    return language_model.score_documents(table(spark, folder, "documents"), good)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that repeat an earlier one."""
    return repeated_text.repeat_report(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's uncorrelated components of unit variance."""
    return whitening.component_report(table(spark, folder, "embeddings"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and its distance from the centroid."""
    return centroids.cluster_report(table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return toxicity.rate(table(spark, folder, "documents"), table(spark, folder, "labels"))
