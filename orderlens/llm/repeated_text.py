"""Removing passages that repeat an earlier part of the corpus, byte by byte.

A string of ``LENGTH`` bytes that also starts earlier in the corpus is a repeat.  Equal
strings hold the same least hash of a ``SEED``-byte string, so stretches of text are dealt
by that hash and all copies meet.  A hash seen once cannot belong to a repeat and its text
is never shuffled; of equal stretches only the first goes on.

Where different stretches meet, their Burrows-Wheeler transforms are merged: starting from
any interleaving of the two, each refinement sorts it by one more symbol, reading the
transforms only.  After ``LENGTH`` refinements its blocks are the intervals of suffixes
with that long a common prefix, which are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.words import span_hashes, text_blocks

LENGTH = 100
SEED = 24
_REACH = LENGTH - SEED + 1
_SIDE = (LENGTH - SEED) // 2
# Bits of the filter that tells which hashes occur more than once, and bytes compared at a time.
_FILTER = 1 << 25
_CHUNK = 1 << 19
_LAST = 2**63 - 1


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every ``width`` consecutive values, from running values within blocks of that width."""
    n = len(values) - width + 1
    fill = np.uint64(2**64 - 1) if best is np.minimum else np.uint64(0)
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = best.accumulate(blocks, axis=1).ravel()
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[:n], forward[width - 1 : width - 1 + n])


def _seeds(data: np.ndarray) -> np.ndarray:
    at = np.arange(len(data) - SEED + 1)
    return span_hashes(data, at, at + SEED)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one least hash: row, start, end (exclusive), that hash; and hashes repeated in a run."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    seeds = _seeds(data)
    least = _sliding(seeds, _REACH, np.minimum)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[row + 1]
    begins = inside & np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))
    begins[1:] |= inside[1:] & ~inside[:-1]
    stops = inside & np.append(begins[1:] | ~inside[1:], True)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    # Places that are least in some string; two equal ones within reach of each other repeat inside a run.
    edge = np.zeros(_REACH - 1, np.uint64)
    most = _sliding(np.concatenate([edge, np.where(inside, least, 0), edge]), _REACH, np.maximum)
    chosen = np.flatnonzero(most == seeds)
    again = (np.diff(chosen) < _REACH) & (seeds[chosen[1:]] == seeds[chosen[:-1]])
    return row[starts], starts, ends, least[starts], seeds[chosen[1:][again]]


def _order(symbols: np.ndarray) -> np.ndarray:
    """All rotations of a cyclic text, sorted, by doubling the compared length."""
    n, at = len(symbols), np.arange(len(symbols))
    key, reach = np.zeros(n, np.int64), 7
    for i in range(reach):
        key = (key << 9) | np.roll(symbols, -i).astype(np.int64)
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        if rank[order[-1]] == n - 1 or reach >= n:
            return order
        key = rank * n + rank[(at + reach) % n]
        reach *= 2


def _blocks(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many symbols a refinement takes at a time, and the rank of the block that starts at each place of both texts.

    Blocks are as wide as 16 bits can number, which sort in linear time.
    """
    for width in (5, 4, 2):
        if depth % width == 0:
            keys = np.zeros(len(first) + len(second), np.int64)
            for i in range(width):
                keys = (keys << 9) | np.concatenate([np.roll(first, -i), np.roll(second, -i)])
            different, ranks = np.unique(keys, return_inverse=True)
            if len(different) <= 1 << 16:
                ranks = ranks.astype(np.uint16)
                return width, ranks[: len(first)], ranks[len(first) :]
    return 1, first, second


def merge_transforms(first: np.ndarray, second: np.ndarray, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of two texts in the order of their first ``depth`` symbols, and the interval each lies in.

    Each text's rotations are sorted on their own; the merge only refines which text comes
    next, by the blocks of symbols before the suffixes.
    """
    orders = _order(first), _order(second)
    width, *blocks = _blocks(first, second, depth)
    before = [block[(order - width) % len(order)] for block, order in zip(blocks, orders, strict=True)]
    source = np.repeat([False, True], [len(first), len(second)])
    interval = np.zeros(len(source), np.int32)
    symbol = np.empty(len(source), blocks[0].dtype)
    for _ in range(depth // width):
        symbol[~source], symbol[source] = before
        to = np.argsort(symbol, kind="stable")
        source, symbol_now, interval = source[to], symbol[to], interval[to]
        changes = (symbol_now[1:] != symbol_now[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(changes, out=interval[1:])
    suffix = np.empty(len(source), np.int64)
    suffix[~source], suffix[source] = orders[0], orders[1] + len(first)
    return suffix, interval


def repeated_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes of the stretches, given in corpus order, start a string that also starts earlier."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    # Every stretch ends with symbol 0, which no byte has.
    text = np.zeros(len(data) + n, np.uint16)
    place = np.arange(len(data)) + np.repeat(np.arange(n), sizes)
    text[place] = data.astype(np.uint16) + 1
    half = int(offsets[(n + 1) // 2]) + (n + 1) // 2 if n > 1 else len(text)
    other = text[half:] if half < len(text) else np.zeros(1, np.uint16)
    suffix, interval = merge_transforms(text[:half], other)
    fits = np.zeros(len(text) + 1, bool)
    fits[place] = np.arange(len(data)) + LENGTH <= np.repeat(offsets[1:], sizes)
    kept = fits[suffix]
    suffix, interval = suffix[kept], interval[kept]
    out = np.zeros(len(text), bool)
    if len(suffix):
        begins = np.flatnonzero(np.append(True, np.diff(interval) != 0))
        earliest = np.repeat(np.minimum.reduceat(suffix, begins), np.diff(np.append(begins, len(suffix))))
        out[suffix[suffix > earliest]] = True
    return out[place]


_SPAN = "doc long, text_key long, start long, end long"
_ROW = f"seed long, {_SPAN}, stretch binary"


def _first_of_equal(content: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each set of equal stretches, and all that come later; one place given twice is neither."""
    order = np.lexsort((start, key, doc, content))
    new = np.append(True, np.diff(content[order].view(np.int64)) != 0)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    same = (doc[order] == doc[first]) & (key[order] == key[first]) & (start[order] == start[first])
    return order[new], order[~same]


def _may_repeat(data: np.ndarray, offsets: np.ndarray, seed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Those of the stretches ``first`` that can share a string with another one, or hold one twice.

    A string that holds its seed once reaches ``_SIDE`` bytes beyond it to the left or to the
    right, so two stretches with a common string agree that far on one side.
    """
    own = np.append(_seeds(data), np.zeros(SEED - 1, np.uint64)).view(np.int64) == np.repeat(seed, np.diff(offsets))
    times = np.add.reduceat(own, offsets[:-1], dtype=np.int64)
    at = np.flatnonzero(own)[np.cumsum(times) - times][first]
    _, group = np.unique(seed[first], return_inverse=True)
    again = np.zeros(len(first), bool)
    again[group[times[first] > 1]] = True
    kept = again[group]
    for before, after in ((_SIDE, SEED), (0, SEED + _SIDE)):
        inside = np.flatnonzero((at - before >= offsets[first]) & (at + after <= offsets[first + 1]))
        _, context, n = np.unique(
            span_hashes(data, at[inside] - before, at[inside] + after), return_inverse=True, return_counts=True
        )
        kept[inside[n[context] > 1]] = True
    return first[kept]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among stretches sorted by their seed."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        seed, doc, key, start, end = (rows.column(i).to_numpy() for i in range(5))
        sizes = np.array([len(x) for x in rows.column(5).to_pylist()])
        data = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint8)
        offsets = np.append(0, np.cumsum(sizes))
        first, later = _first_of_equal(span_hashes(data, offsets[:-1], offsets[1:]), doc, key, start)
        found = [(doc[later], key[later], start[later], end[later])]
        held = _may_repeat(data, offsets, seed, first)
        held = held[np.lexsort((start[held], key[held], doc[held]))]
        if len(held):
            n = sizes[held]
            shifted = np.append(0, np.cumsum(n))
            picked = data[np.repeat(offsets[held] - shifted[:-1], n) + np.arange(shifted[-1])]
            flags = repeated_starts(picked, shifted)
            edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
            a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            of = np.searchsorted(shifted, a, "right") - 1
            moved = start[held[of]] - shifted[of]
            found.append((doc[held[of]], key[held[of]], a + moved, b + moved + LENGTH - 1))
        columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.nbytes for x in held) >= _CHUNK:
            rows = pa.Table.from_batches(held)
            seed = rows.column(0).to_numpy()
            cut = int(np.searchsorted(seed, seed[-1]))  # the last seed may go on
            if cut:
                yield spans(rows.slice(0, cut).combine_chunks())
                held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, text_key, start, end``: bytes that repeat an earlier part of the corpus; spans may overlap."""
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                *_, least, again = _stretches(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([least, again]).view(np.int64))], ["seed"])

    counted = texts.select("text").mapInArrow(seeds, "seed long").groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod("seed", F.lit(_FILTER))
    bits = counted.where("n > 1").groupBy((place / 8).cast("int").alias("at"))
    bits = bits.agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))).cast("short").alias("bits")).toArrow()
    packed = np.zeros(_FILTER // 8, np.uint8)
    packed[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # stretches that this task sends on
        for batch in batches:
            docs_here, keys_here = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, data, offsets in text_blocks(batch.column(2)):
                row, start, stop, least, _ = _stretches(data, offsets)
                at = least.view(np.int64) % _FILTER
                kept = np.flatnonzero(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                row, start, end, least = row[kept], start[kept], stop[kept] + LENGTH - 1, least[kept]
                doc, key = docs_here[first:last][row], keys_here[first:last][row]
                place = start - offsets[row]
                content = span_hashes(data, start, end)
                ahead, later = _first_of_equal(content, doc, key, place)
                at = np.searchsorted(known, content[ahead])
                seen = np.append(known, np.uint64(0))[at] == content[ahead]
                old = seen & (np.append(known_doc, _LAST)[at] < doc[ahead])
                known = np.insert(known, at[~seen], content[ahead[~seen]])
                known_doc = np.insert(known_doc, at[~seen], doc[ahead[~seen]])
                ahead, later = ahead[~old], np.concatenate([later, ahead[old]])
                text = data.tobytes()
                chosen = np.concatenate([ahead, later])
                stretch = [text[a:b] for a, b in zip(start[ahead], end[ahead], strict=True)] + [None] * len(later)
                columns = [least.view(np.int64), doc, key, place, place + end - start]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x[chosen], pa.int64()) for x in columns), pa.array(stretch, pa.binary())],
                    ["seed", "doc", "text_key", "start", "end", "stretch"],
                )

    rows = stored(texts.mapInArrow(cut, _ROW), "stretches")
    met = rows.where("stretch is not null").repartition("seed").sortWithinPartitions("seed")
    known = rows.where("stretch is null").select("doc", "text_key", "start", "end")
    return met.mapInArrow(_compare, _SPAN).unionByName(known)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans: ``doc_id, n_bytes, n_removed, n_spans, kept``."""
    for batch in batches:
        rows = []
        for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            text, kept, at, n = text or b"", [], 0, 0
            for a, b in sorted(zip(starts or [], ends or [], strict=True)):
                if a > at or not n:
                    kept.append(text[at:a])
                    n += 1
                at = max(at, b)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), n, kept))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 3, pa.binary()], strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts count as UTF-8 bytes, null as empty.  Every byte that lies in a ``LENGTH``-byte
    string which also starts earlier goes: in a document with a smaller ``doc_id``, or before
    in the same one.  ``kept`` joins the remaining bytes, which may cut a character.  Rows
    repeated with their id count as one document, and rows without an id come last.
    """
    spans = repeated_spans(docs).groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select("doc", "text_key", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    texts = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("text_key")
    )
    joined = texts.join(stored(spans, "spans"), ["doc", "text_key"], "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` with the SHA-256 of the remaining bytes, ``kept_sha256``, in place of the bytes."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
