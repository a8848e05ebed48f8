"""Scoring documents by cross-entropy difference between two matched n-gram models.

A target model is counted on chosen documents and a background model on the whole
corpus.  Both are interpolated word bigram models over the corpus's own vocabulary.
Each document's score is its mean loss per token under the target model minus that
under the background model: the lower, the more it reads like the target.

Every word and pair, named by a 64-bit hash, has a count of its own.  Counts of frequent
ones are sent to all tasks, and places in documents where those suffice are scored as they
are read.  The other places are dealt by word, or by pair after a frequent word, so that
all places of one rare word or pair meet and are counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.words import LOWER, mix, span_hashes, text_blocks, word_spans
from orderlens.operators.joins import fits_broadcast

# Weight of the unigram estimate, in observations, and of the uniform one.
PRIOR = 8.0
UNIFORM = 0.5
# Words and pairs are frequent from one in so many tokens, so there are never more of them than that.
FREQUENT_WORDS = 1 << 21
FREQUENT_PAIRS = 1 << 20
# A pair is looked at as a frequent one when a block of text holds it this often.
_OFTEN = 4
_ROWS = 1 << 18
_WORD, _PAIR, _START = 0, 1, 2
# What a dealt row tells, in the low bits of its document's number: the document is a target, another word
# follows, the word is rare; or the row holds a document's sums, or its id and number of words.
_TARGET, _FOLLOWED, _RARE, _SUMS, _ID = 1, 2, 4, 8, 16
_BITS = 5


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of the word before each (0 at the start of a text), of both, and first words of rows."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    word = span_hashes(data, starts, ends)
    before = np.append(np.uint64(0), word[:-1]) if len(word) else word
    before[rows[:-1][np.diff(rows) > 0]] = 0
    return word.view(np.int64), before.view(np.int64), mix(before * np.uint64(0x9E3779B97F4A7C15) + word).view(np.int64), rows


def _find(items: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of every value in the sorted items, or -1."""
    if not len(items):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(items, values), len(items) - 1)
    return np.where(items[at] == values, at, -1)


def _counts(marked: DataFrame) -> DataFrame:
    """``kind, item, n, n_target``: all words, the pairs that some block holds often, and the texts with words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                word, _, pair, rows = _tokens(data, offsets)
                sizes = np.diff(rows)
                target = np.repeat(chosen[first:last], sizes)
                filled = sizes > 0
                parts = [(_START, np.zeros(filled.sum(), np.int64), chosen[first:last][filled], 1)]
                for kind, values, marks, least in [*parts, (_WORD, word, target, 1), (_PAIR, pair, target, _OFTEN)]:
                    items, of, n = np.unique(values, return_inverse=True, return_counts=True)
                    n_target = np.bincount(of[marks], minlength=len(items))
                    kept = n >= least
                    columns = [np.full(kept.sum(), kind), items[kept], n[kept], n_target[kept]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["kind", "item", "n", "n_target"])

    found = marked.select("text", "is_target").mapInArrow(count, "kind long, item long, n long, n_target long")
    return found.groupBy("kind", "item").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def _pair_counts(marked: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How often each of the sorted pairs occurs in all documents and in the targets."""
    shared = marked.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(shared.value)), np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                _, _, pair, rows = _tokens(data, offsets)
                at = _find(shared.value, pair)
                target = np.repeat(chosen[first:last], np.diff(rows))
                counts[0] += np.bincount(at[at >= 0], minlength=counts.shape[1])
                counts[1] += np.bincount(at[(at >= 0) & target], minlength=counts.shape[1])
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, counts[0, at], counts[1, at])], ["at", "n", "n_target"])

    out = np.zeros((2, len(pairs)))
    if len(pairs):
        found = marked.select("text", "is_target").mapInArrow(count, "at long, n long, n_target long")
        summed = found.groupBy("at").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
        out[:, summed["at"].to_numpy()] = summed["n"].to_numpy(), summed["n_target"].to_numpy()
    return out


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, target_loss, background_loss, score``.

    ``targets`` holds the ``doc_id`` of the documents that the target model is counted on;
    repeated and null ids do not matter.  A text without words has no losses and no score.
    Repeated rows are counted and scored each.  Without targets, the target model is uniform.
    """
    chosen = targets.where("doc_id is not null").select("doc_id").distinct().withColumn("_chosen", F.lit(True))
    side = F.broadcast(chosen) if fits_broadcast(chosen, 500_000) else chosen
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    marked = numbered.join(side, "doc_id", "left").withColumn("is_target", F.coalesce("_chosen", F.lit(False)))

    counts = stored(_counts(marked), "counts")
    sums = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("n_target").alias("t"), F.count("n").alias("items")).collect()}
    tokens, vocabulary = (sums[_WORD].n, sums[_WORD].items) if _WORD in sums else (0, 1)
    totals = (tokens, sums[_WORD].t if tokens else 0)
    starts = (sums[_START].n, sums[_START].t) if tokens else (0, 0)
    words = counts.where((F.col("kind") == _WORD) & (F.col("n") >= tokens / FREQUENT_WORDS)).toArrow().sort_by("item")
    pairs = counts.where((F.col("kind") == _PAIR) & (F.col("n") >= tokens / FREQUENT_PAIRS)).select("item").toArrow()
    pairs = np.sort(pairs["item"].to_numpy())
    word_counts = np.stack([words["n"].to_numpy(), words["n_target"].to_numpy()]).astype(np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((words["item"].to_numpy(), word_counts, pairs, _pair_counts(marked, pairs)))

    def losses(model: int, seen: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Losses from counts of pairs and of their second words, without the share of the first words."""
        alone = (word + UNIFORM) / (totals[model] + UNIFORM * vocabulary)
        return -np.log(seen + PRIOR * alone)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_counts, pairs, pair_counts = shared.value
        for batch in batches:
            ids, numbers = batch.column(0), batch.column(2).to_numpy()
            chosen = batch.column(3).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(1)):
                word, before, pair, rows = _tokens(data, offsets)
                sizes = np.diff(rows)
                of = np.repeat(np.arange(last - first), sizes)
                followed = np.ones(len(word), bool)
                followed[rows[1:][sizes > 0] - 1] = False
                at, pair_at = _find(words, word), _find(pairs, pair)
                context, known = np.flatnonzero((at >= 0) & followed), np.flatnonzero((at >= 0) & (pair_at >= 0))
                sums = []
                for model in (0, 1):
                    total = np.where(sizes > 0, np.log(starts[model] + PRIOR), 0)
                    total += np.bincount(of[context], np.log(word_counts[model, at[context]] + PRIOR), last - first)
                    here = losses(model, pair_counts[model, pair_at[known]], word_counts[model, at[known]])
                    sums.append(total + np.bincount(of[known], here, last - first))
                rare = at < 0
                sent = np.flatnonzero(rare | (pair_at < 0))
                kind = chosen[first:last][of] * _TARGET + followed * _FOLLOWED + rare * _RARE
                doc_id = ids[first:last]
                number = numbers[first:last] << _BITS
                columns = [
                    (np.where(rare, word, pair)[sent], sums[0].view(np.int64), doc_id.fill_null(0).to_numpy()),
                    (np.where(rare, before, at)[sent], sums[1].view(np.int64), 2 * sizes + doc_id.is_valid().to_numpy(zero_copy_only=False)),
                    ((number[of] | kind)[sent], number | _SUMS, number | _ID),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in columns], ["a", "b", "row"])

    def score(rows: pa.Table) -> pa.RecordBatch:
        """Losses of every place, a document's own sums, and its id and number of words, a row each."""
        a, b, row = (rows.column(i).to_numpy() for i in range(3))
        kind, row = row & ((1 << _BITS) - 1), row >> _BITS
        sums, ids, token = np.flatnonzero(kind & _SUMS), np.flatnonzero(kind & _ID), np.flatnonzero(kind < _SUMS)
        totals = np.zeros((2, len(row)))
        totals[:, sums] = a[sums].view(np.float64), b[sums].view(np.float64)
        if len(token):
            first, second, kind = a[token], b[token], kind[token]
            rare = kind & _RARE > 0
            new = np.append(True, first[1:] != first[:-1])
            group, part = np.cumsum(new) - 1, np.cumsum(new | np.append(True, second[1:] != second[:-1])) - 1
            after = rare & (kind & _FOLLOWED > 0)
            for model, weight in enumerate((np.ones(len(first)), kind & _TARGET)):
                word = np.bincount(group, weight)[group]
                word[~rare] = shared.value[1][model, second[~rare]]
                loss = losses(model, np.bincount(part, weight)[part], word)
                loss[after] += np.log(word[after] + PRIOR)
                totals[model, token] = loss
        n, given = np.zeros(len(row), np.int64), np.ones(len(row), bool)
        n[ids], given[ids] = b[ids] >> 1, b[ids] & 1 == 0
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (row, n, *totals)] + [pa.array(a, mask=given)], ["row", "n", "background", "target", "doc_id"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores rows sorted by word or pair, all of one together."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= _ROWS:
                rows = pa.Table.from_batches(held).combine_chunks()
                a = rows.column(0).to_numpy()
                cut = int(np.searchsorted(a, a[-1]))  # the last one may go on
                if cut:
                    yield score(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield score(pa.Table.from_batches(held))

    dealt = marked.select("doc_id", "text", "row", "is_target").mapInArrow(read, "a long, b long, row long")
    # All places of a word or pair go to one task; rows of documents go anywhere, even if all are alike.
    of_document = F.col("row").bitwiseAND(_SUMS | _ID) > 0
    met = dealt.repartition(F.when(of_document, F.col("row")).otherwise(F.col("a"))).sortWithinPartitions("a", "b")
    parts = met.mapInArrow(meet, "row long, n long, background double, target double, doc_id long")
    summed = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n", "target", "background")])
    mean = {c: F.when(F.col("n") > 0, F.col(c) / F.col("n")) for c in ("target", "background")}
    return summed.select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        mean["target"].alias("target_loss"),
        mean["background"].alias("background_loss"),
        (mean["target"] - mean["background"]).alias("score"),
    )
