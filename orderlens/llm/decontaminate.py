"""Removing benchmark passages from training documents.

Every run of ``N_GRAM`` benchmark words is a window; a shorter item is one window as
a whole.  The windows' hashes are broadcast, every window of every document is looked
up among them in the scan itself, and each hit is verified word by word.  Only hits
and one row per document leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.expressions import WORD, words
from orderlens.llm.stored import stored
from orderlens.operators.joins import fits_broadcast

N_GRAM = 10


def _window_hash(grams: Column) -> Column:
    return F.xxhash64(grams)


def benchmark_windows(benchmark: DataFrame, n: int = N_GRAM) -> DataFrame:
    """Distinct windows of all items: ``gram_hash, gram, items`` with the items that hold each.

    Items without words, or without an id, have no window.
    """
    item = benchmark.where("item_id is not null").select("item_id", F.explode_outer(F.array(words(F.col("text")))).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - n + 1, F.lit(1)))
    return (
        item.where(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, n))).alias("gram"))
        .groupBy("gram")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(_window_hash(F.col("gram")).alias("gram_hash"), "gram", "items")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = N_GRAM) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, hit_words``.

    ``hit_words`` lists the zero-based places of all words inside a benchmark window,
    ``n_items`` counts the items with a window in the document, and ``items_sha256``
    digests their ids, sorted as strings and joined by commas.  A null or empty text has
    no words and no hits.  Repeated rows each get a row.  Without any benchmark window,
    nothing is contaminated.  Further columns of either table are ignored.
    """
    windows = stored(benchmark_windows(benchmark, n), "windows")
    lengths = sorted(r[0] for r in windows.select(F.size("gram")).distinct().collect())  # at most n values
    # The empty window occurs once in every document, so a document without a hit keeps its row.
    empty = F.array().cast("array<string>")
    grams = windows.unionByName(
        docs.sparkSession.range(1).select(
            _window_hash(empty).alias("gram_hash"), empty.alias("gram"), empty.alias("items")
        )
    )
    if fits_broadcast(windows):
        grams = F.broadcast(grams)

    # Generators keep Spark from repeating the word search inside every use of ``w``.
    text = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.explode_outer(F.array(words(F.col("text")))).alias("w"))

    def windows_of(k: int) -> Column:
        starts = F.when(F.size("w") >= k, F.sequence(F.lit(1), F.size("w") - k + 1))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("at"), F.lit(k).alias("n"), _window_hash(F.slice("w", i, k)).alias("h")),
        )

    nothing = F.array(F.struct(F.lit(1).alias("at"), F.lit(0).alias("n"), _window_hash(empty).alias("h")))
    looked_up = text.select("doc_id", "_text", "w", F.explode_outer(F.concat(nothing, *map(windows_of, lengths))).alias("window"))
    same_hash = F.col("window.h") == F.col("gram_hash")
    # Equality as two inequalities: only the hash becomes a join key, and words are compared on a hit alone.
    found_words = F.slice("w", F.col("window.at"), F.col("window.n"))
    same_words = (found_words >= F.col("gram")) & (found_words <= F.col("gram"))
    hits = looked_up.join(grams, same_hash & same_words)
    found = hits.groupBy("doc_id", "_text").agg(
        F.count(F.when(F.col("window.n") == 0, 1)).alias("_rows"),
        F.max(F.size("w")).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("window.n") > 0, F.struct("window.at", "window.n"))).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("_items"),
    )
    hit_words = F.array_sort(
        F.array_distinct(F.flatten(F.transform("_hits", lambda x: F.sequence(x["at"] - 1, x["at"] + x["n"] - 2))))
    )
    return (
        found.withColumn("hit_words", hit_words)
        .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
        .select(
            "doc_id",
            "n_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            F.size("_items").cast("long").alias("n_items"),
            F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
            (F.size("hit_words") > 0).alias("contaminated"),
            "hit_words",
            "_text",
        )
    )


def remove_documents(docs: DataFrame, benchmark: DataFrame, n: int = N_GRAM) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all other rows unchanged.

    Rows count as one document when both id and text agree, so of rows that share an id only
    those with a window go.  Null and empty texts stay, and without any window all rows do.
    """
    hit = stored(find_contamination(docs, benchmark, n).where("contaminated").select("doc_id", "_text").distinct(), "hits")
    if fits_broadcast(hit):
        hit = F.broadcast(hit)
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["_text"])
    return docs.join(hit, same, "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, n: int = N_GRAM) -> DataFrame:
    """``docs`` with every word of a benchmark window taken out of its text, with the characters before it.

    Rows without a hit are unchanged, null texts included.  Other columns may have any name.
    """
    hit = stored(
        find_contamination(docs, benchmark, n).where("contaminated").select("doc_id", "_text", "hit_words").distinct(), "spans"
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row.text")
    joined = rows.join(hit, F.col("row.doc_id").eqNullSafe(hit["doc_id"]) & (F.xxhash64(text) == hit["_text"]), "left")
    word = WORD.removesuffix("+")
    other = word.replace("[^", "[")
    pieces = F.regexp_extract_all(text, F.lit(f"{other}*{word}+"), F.lit(0))
    rest = F.regexp_extract(text, f"{other}*\\z", 0)
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("hit_words", i))
    clean = F.when(F.col("hit_words").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    return joined.select(*[(clean if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
