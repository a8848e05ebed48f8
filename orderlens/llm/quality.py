"""Document quality by the votes of the most similar labelled documents.

A text is described by the shapes of its words: how they begin and end, how long they
are, and whether a word repeats the one before.  A latent semantic model turns shape
frequencies into short vectors.  The vectors of the labelled documents are broadcast,
every document is compared with all of them in blocks, and the nearest vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.words import mix, span_hashes, text_blocks, word_spans

# The model is fitted on at most this many labelled documents, which bounds what is broadcast.
LABELLED = 6000
TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPTED = 0.3
# One document in so many is held out of training.
FOLDS = 5

# Letters count alike, every other ASCII character for itself.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[128:] = 1


def term_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """How often every word shape occurs in each row, for consecutive blocks of rows."""
    for first, last, data, offsets in text_blocks(column, 1 << 20):
        starts, ends, rows = word_spans(data, offsets)
        n, counts = last - first, np.diff(rows)
        if len(starts):
            words = span_hashes(data, starts, ends)
            row = np.repeat(np.arange(n, dtype=np.int64), counts)
            repeated = np.append(False, (words[1:] == words[:-1]) & (row[1:] == row[:-1]))
            kinds = _KIND[data]
            shape = kinds[starts] + (kinds[ends - 1] << np.uint64(8)) + (kinds[(starts + ends) // 2] << np.uint64(16))
            shape += (np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(4) << np.uint64(24)) + (
                repeated.astype(np.uint64) << np.uint64(32)
            )
            term = (mix(shape) % np.uint64(TERMS)).astype(np.int64)
            found = np.bincount(row * TERMS + term, minlength=n * TERMS)
        else:
            found = np.zeros(n * TERMS, np.int64)
        yield first, last, found.reshape(n, TERMS).astype(np.float32)


@dataclass
class QualityModel:
    """Projection into the latent space, and the labelled documents' unit vectors and labels in it."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        spread = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.weights
        vectors = spread @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, block: int = 512) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out, k = np.empty(len(counts)), min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(counts), block):
            near = self.embed(counts[at : at + block]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) + 1e-6
            out[at : at + block] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        out[counts.sum(axis=1) == 0] = self.labels.mean()
        return np.clip(out, 0, 1)


def fit(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent semantic model of labelled word-shape counts."""
    present = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + present)).astype(np.float32) + 1
    model = QualityModel(weights, np.eye(TERMS, dtype=np.float32), np.zeros((0, DIMENSIONS)), labels.astype(np.float32))
    spread = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights
    _, directions = np.linalg.eigh((spread.T @ spread).astype(np.float64))
    model.directions = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    model.vectors = model.embed(counts)
    return model


def is_held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel:
    """Fit on at most ``labelled`` documents with a quality label that are not held out.

    The sample is the labels with the smallest hashes of their ids, so it is the same in
    every run.  Labels that contradict each other for one document, and null labels, are
    left out.  Without any label every document scores 0.5.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
        .where("quality = _other")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).select("doc_id", "quality")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found in term_counts(batch.column(1)):
                rows = pa.array([x.tobytes() for x in found.astype(np.float32)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], batch.column(2)[first:last], rows], ["doc_id", "quality", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.mapInArrow(count, "doc_id long, quality int, counts binary").toArrow().sort_by("doc_id")
    rows = rows.slice(0, 2 * labelled)  # repeated ids
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, TERMS)
    return fit(counts, rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the weighted vote from 0 to 1; a text without words gets the mean label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.names.index("text"))
            scores = [shared.value.score(found) for _, _, found in term_counts(text)]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` is high where label 1 is likelier, and ``predicted`` is 1 from ``ACCEPTED``
    on.  Only texts enter a score.  A null ``doc_id`` is never held out.  Repeated rows are
    scored alike; an empty table gives no rows.
    """
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged.

    Null and empty texts score the mean label of the sample and stay or go by that.  Repeated
    rows share a decision, columns may have any name, and an empty table stays empty.
    """
    texts = docs.withColumn("_all", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("_all", "text")
    scored = score_documents(texts, train(docs, labels)).where(F.col("quality_score") >= ACCEPTED)
    return scored.select("_all.*")
