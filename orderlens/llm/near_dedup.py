"""Near-duplicate documents by MinHash with tensored bands, every link confirmed on the full sets.

A document is the set of its distinct shingles, runs of a given number of words.  Two small collections of
MinHash bands are computed, and each pair of a left and a right band is one table key:
``BANDS`` squared tables cost only twice ``BANDS`` bands of hashing.  Documents that
share a key and look similar by their MinHash values form candidate clusters; those unlike
the key's first document meet again, with all others that share one of their left bands.  The texts of a cluster meet in tiles of bounded
size, where shared shingles are counted exactly.

Identical sets are combined first, so exact copies cost one comparison.  A cluster of
more than ``TILE`` documents is dealt over tiles that all hold its most connected
members.  What stays apart from the cluster's main component then meets every part of
that component with which it shares a key, and is clustered anew among itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.stored import stored
from orderlens.llm.words import LOWER, mix, span_hashes, text_blocks, word_spans
from orderlens.operators.joins import fits_broadcast

SIMILARITY_PERCENT = 80
BANDS = 8
BAND_HASHES = 3
# Share of equal MinHash values under which a shared key counts as chance: over four deviations below 0.8.
LEAST_ESTIMATE = 0.55
# From this share on a document stands for another: what is similar to one is likely found by the other.
SAME_ESTIMATE = 0.8
# Documents compared at once; their counts of common shingles take TILE ** 2 * 8 bytes.
TILE = 4096
CENTRAL = 256
BROADCAST_ROWS = 500_000

_N_HASHES = 2 * BANDS * BAND_HASHES
_random = np.random.default_rng(4801)
_FACTORS = _random.integers(1, 2**63, _N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 2**63, _N_HASHES, dtype=np.uint64)


def shingles(data: np.ndarray, offsets: np.ndarray, n_words: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``n_words`` words of each row, repeats included, and each row's first one.

    A row of fewer words has all of them as its only shingle.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    counts = np.diff(rows)
    left = np.repeat(rows[1:], counts) - np.arange(len(words))  # words from here to the end of the row
    found = words.copy()
    for i in range(1, n_words):
        at = np.flatnonzero(left > i)
        found[at] = mix(found[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + i])
    keep = left >= n_words
    keep[rows[:-1][(counts > 0) & (counts < n_words)]] = True
    kept = np.where(counts < n_words, np.minimum(counts, 1), counts - n_words + 1)
    return found[keep], np.append(0, np.cumsum(kept))


def signatures(docs: DataFrame, n_words: int = 2) -> DataFrame:
    """``doc_id, n_shingles, set_key, left, right, sketch`` per document; all but the first two null without words."""
    band = pa.list_(pa.int64())
    names = ["doc_id", "n_shingles", "set_key", "left", "right", "sketch"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                found, rows = shingles(data, offsets, n_words)
                filled = np.flatnonzero(np.diff(rows))
                lows = np.empty((len(filled), _N_HASHES), np.uint64)
                for i in range(_N_HASHES if len(filled) else 0):
                    lows[:, i] = np.minimum.reduceat((found ^ _MASKS[i]) * _FACTORS[i], rows[:-1][filled])
                grouped = mix(lows).reshape(len(filled), 2 * BANDS, BAND_HASHES)
                bands = np.full((len(filled), 2 * BANDS), 0, np.uint64) + np.arange(2 * BANDS, dtype=np.uint64)
                for i in range(BAND_HASHES):
                    bands = mix(bands * np.uint64(3) + grouped[:, :, i])
                bands = bands.view(np.int64)
                sketch = (mix(lows) & np.uint64(0xFFFF)).astype(np.uint16)
                n = last - first
                sizes, keys = np.zeros(n, np.int64), [None] * n
                left, right, sketches = [None] * n, [None] * n, [None] * n
                for k, i in enumerate(filled):
                    own = np.unique(found[rows[i] : rows[i + 1]])
                    sizes[i], keys[i] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    left[i], right[i], sketches[i] = bands[k, :BANDS], bands[k, BANDS:], sketch[k].tobytes()
                columns = [
                    batch.column(0)[first:last].cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(keys, pa.binary()),
                    pa.array(left, band),
                    pa.array(right, band),
                    pa.array(sketches, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(
        sign,
        "doc_id long, n_shingles long, set_key binary, left array<long>, right array<long>, sketch binary",
    )


def _table_keys(signed: DataFrame) -> DataFrame:
    """``doc_id, key``: the key of every pair of a left and a right band."""
    tables = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    return signed.select("doc_id", F.explode(tables).alias("key"))


def _shared_keys(signed: DataFrame) -> DataFrame:
    """``doc_id, first, tables``: each document with the first holder of keys they share, and how many.

    Rows are sorted by key over range partitions, which also split a key that much of the
    table shares, so no task gathers a whole key.  The first holders in the parts of a key
    that may be split are given with themselves.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_first = None
        names = ["doc_id", "first"]
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            firsts = doc[begins]
            if last_key == key[0]:
                firsts[0] = last_first
            elif last_key is None:
                yield pa.RecordBatch.from_arrays([pa.array(doc[:1]), pa.array(doc[:1])], names)
            first = np.repeat(firsts, np.diff(np.append(begins, len(key))))
            last_key, last_first = key[-1], first[-1]
            paired = np.flatnonzero(first != doc)
            yield pa.RecordBatch.from_arrays([pa.array(doc[paired]), pa.array(first[paired])], names)
        if last_key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last_first], pa.int64())] * 2, names)

    ordered = _table_keys(signed).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    met = ordered.mapInArrow(meet, "doc_id long, first long")
    return met.groupBy("doc_id", "first").agg(F.count(F.lit(1)).alias("tables"))


def _judged(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs with ``likely``: whether their sketches agree often enough to be similar."""
    sketch = signed.select("doc_id", "sketch")
    both = pairs.join(sketch, "doc_id").join(
        sketch.select(F.col("doc_id").alias("first"), F.col("sketch").alias("other")), "first"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, _N_HASHES) for i in (3, 4))
            likely = (a == b).mean(axis=1) >= LEAST_ESTIMATE if len(a) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(likely)], ["doc_id", "first", "tables", "likely"])

    return both.select("doc_id", "first", "tables", "sketch", "other").mapInArrow(
        compare, "doc_id long, first long, tables long, likely boolean"
    )


def _meet_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``doc_id, first`` that connect the similar ones among rows ``band, doc_id, sketch`` sorted by band.

    Later documents meet only those that nobody stands for yet.  A document is paired once with
    every group of connected ones that it is like, so there are fewer pairs than rows.
    """
    last_band, leaders, groups, sketches = None, [], np.zeros(16, np.int64), np.zeros((16, _N_HASHES), np.uint16)
    for batch in batches:
        found: list[tuple[int, int]] = []
        held = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, _N_HASHES)
        for band, doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), held, strict=True):
            if band != last_band:
                last_band, leaders = band, []
            n = len(leaders)
            alike = (sketches[:n] == own).mean(axis=1)
            like = np.flatnonzero(alike >= LEAST_ESTIMATE)
            joined, one_each = np.unique(groups[like], return_index=True)
            found.extend((doc, leaders[i]) for i in like[one_each])
            if len(joined) > 1:
                groups[:n][np.isin(groups[:n], joined)] = joined[0]
            if alike.max(initial=0) < SAME_ESTIMATE:
                if n == len(sketches):
                    sketches, groups = np.concatenate([sketches, sketches]), np.concatenate([groups, groups])
                sketches[n], groups[n] = own, joined[0] if len(joined) else n
                leaders.append(doc)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["doc_id", "first"])


def _likely_pairs(signed: DataFrame) -> DataFrame:
    """``doc_id, first, tables``: pairs that share keys and look similar, which connect the similar holders of each key."""
    judged = stored(_judged(_shared_keys(signed), signed), "judged")
    same = F.col("doc_id") == F.col("first")
    unlike = judged.where(same | ~F.col("likely")).select("doc_id").distinct()
    small = fits_broadcast(judged, BROADCAST_ROWS)
    bands = signed.select("doc_id", "sketch", F.explode("left").alias("band"))
    open_bands = bands.join(F.broadcast(unlike) if small else unlike, "doc_id", "left_semi").select("band").distinct()
    again = bands.join(F.broadcast(open_bands) if small else open_bands, "band", "left_semi").select("band", "doc_id", "sketch")
    again = again.repartition("band").sortWithinPartitions("band", "doc_id").mapInArrow(_meet_again, "doc_id long, first long")
    again = again.groupBy("doc_id", "first").agg(F.count(F.lit(1)).alias("tables"))
    return judged.where(F.col("likely") & ~same).select("doc_id", "first", "tables").unionByName(again)


def links_within(sets: list[np.ndarray]) -> np.ndarray:
    """For every set the number of the first set it is connected to by links; exact for all pairs."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    values, column, counts = np.unique(every, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, step = np.zeros((n, n), np.float32), 1024  # exact up to 2**24 shared shingles
    more = np.empty_like(common)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        held = np.zeros((n, min(step, column[-1] + 1 - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += np.matmul(held, held.T, out=more)
    linked = np.empty((n, n), bool)
    for at in range(0, n, 256):
        both = common[at : at + 256].astype(np.int64)
        linked[at : at + 256] = 100 * both >= SIMILARITY_PERCENT * (sizes[at : at + 256, None] + sizes[None, :] - both)
    label = np.full(n, -1)
    for i in range(n):
        if label[i] < 0:
            reached = np.zeros(n, bool)
            reached[i] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            label[reached] = i
    return label


def _tile_links(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """Links of every tile, whose rows come together; each member is linked to the first of its component."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        docs, sets = rows.column("doc_id").to_numpy(), []
        for _, _, data, offsets in text_blocks(rows.column("text").combine_chunks()):
            found, first = shingles(data, offsets, n_words)
            sets.extend(np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True))
        root = docs[links_within(sets)]
        apart = np.flatnonzero(root != docs)
        return pa.RecordBatch.from_arrays([pa.array(docs[apart]), pa.array(root[apart])], ["doc_id", "other"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        begins = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
        if held and held[-1].column("tile")[0].as_py() != tile[0]:
            yield link(pa.Table.from_batches(held))
            held = []
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            held.append(batch.slice(a, b - a))
            if b < len(tile):
                yield link(pa.Table.from_batches(held))
                held = []
    if held:
        yield link(pa.Table.from_batches(held))


def _confirmed(docs: DataFrame, tiles: DataFrame, n_words: int) -> DataFrame:
    """Links between documents ``(doc_id, tile)`` of the same tile, decided on whole texts."""
    side = F.broadcast(tiles) if fits_broadcast(tiles, BROADCAST_ROWS) else tiles
    texts = docs.select("doc_id", "text").join(side, "doc_id")
    tiled = texts.repartition("tile").sortWithinPartitions("tile")
    return tiled.mapInArrow(lambda batches: _tile_links(batches, n_words), "doc_id long, other long")


def _tiles_beside_main(signed: DataFrame, inner: DataFrame, apart: DataFrame) -> DataFrame:
    """Tiles ``doc_id, tile`` where documents apart from a main component meet its members.

    ``inner`` holds the members ``doc_id, component, n`` of main components of ``n``
    documents, ``apart`` the other documents ``doc_id, component`` of the same clusters.
    Members are dealt into blocks, and a document meets each block that holds one of its keys.
    """
    inner = inner.select("doc_id", "component", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / TILE)).alias("block"))
    keys = _table_keys(signed)
    outer = keys.join(apart, "doc_id")
    held = keys.join(outer.select("key").distinct(), "key", "left_semi").join(inner, "doc_id")
    meetings = outer.join(held.select("component", "key", "block").distinct(), ["component", "key"])
    meetings = meetings.select("doc_id", "component", "block").distinct()
    parts = apart.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    meetings = stored(meetings.join(parts, "component").select("doc_id", "component", "block", part), "meetings")
    members = inner.join(meetings.select("component", "block", "part").distinct(), ["component", "block"])
    both = meetings.unionByName(members)
    return both.select("doc_id", F.xxhash64("component", "block", "part").alias("tile"))


def _links(docs: DataFrame, signed: DataFrame, n_words: int) -> DataFrame:
    """Confirmed links that connect every near-duplicate component of the signed documents."""
    found, left, everything = None, signed, False
    while True:
        pairs = stored(_likely_pairs(left), "pairs")
        cluster = components(pairs.select("doc_id", "first"))
        roots = cluster.select(F.col("component").alias("node"), "component").distinct()
        members = cluster.unionByName(roots)
        sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        members = stored(members.join(sizes, "component"), "members")
        large = members.where(F.col("size") > TILE)
        tiles = members.where(F.col("size") <= TILE).select("node", F.xxhash64("component").alias("tile"))
        n_large = large.count()
        if n_large:
            blocks = F.ceil(F.col("size") / TILE).cast("int")
            own = F.pmod(F.xxhash64("node"), blocks).cast("int")
            others = F.sequence(F.lit(0), blocks - 1)
            if everything:  # no main component splits off any more: every two blocks meet
                meet = F.transform(others, lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
            else:
                degree = pairs.select("doc_id", "tables").unionByName(pairs.select(F.col("first").alias("doc_id"), "tables"))
                degree = degree.groupBy(F.col("doc_id").alias("node")).agg(F.sum("tables").alias("degree"))
                order = Window.partitionBy("component").orderBy(F.desc("degree"), "node")
                central = large.join(degree, "node").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= CENTRAL)
                large = large.join(central.select("node", F.lit(True).alias("central")), "node", "left")
                at = F.when(F.col("central"), others).otherwise(F.array(own))
                meet = F.transform(at, lambda j: F.struct(j.alias("a"), j.alias("b")))
            dealt = large.select("node", "component", F.explode(meet).alias("block"))
            tiles = tiles.unionByName(dealt.select("node", F.xxhash64("component", "block").alias("tile")))
        links = stored(_confirmed(docs, stored(tiles.withColumnRenamed("node", "doc_id"), "tiles"), n_words), "confirmed")
        found = links if found is None else found.unionByName(links)
        if not n_large or everything:
            return found
        reached = components(found)
        placed = members.where(F.col("size") > TILE).join(reached.withColumnRenamed("component", "_main"), "node", "left")
        placed = stored(placed.withColumn("_main", F.coalesce("_main", "node")), "placed")
        counts = placed.groupBy("component", "_main").agg(F.count(F.lit(1)).alias("n"))
        main = counts.groupBy("component").agg(F.max(F.struct("n", "_main")).alias("most")).select("component", "most.*")
        placed = placed.withColumnRenamed("node", "doc_id")
        inner = placed.join(main, ["component", "_main"]).select("doc_id", "component", "n")
        apart = stored(placed.join(main, ["component", "_main"], "left_anti").select("doc_id", "component"), "apart")
        n_apart = apart.count()
        if not n_apart:
            return found
        beside = stored(_tiles_beside_main(left, inner, apart), "tiles")
        found = found.unionByName(stored(_confirmed(docs, beside, n_words), "confirmed"))
        everything = n_apart > 0.9 * n_large
        left = stored(left.join(apart, "doc_id", "left_semi"), "left")


def near_duplicates(docs: DataFrame, n_words: int = 2) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, with A to Z in lower case, and ``n_words`` of
    them in a row are a shingle: the more, the closer linked texts are.  Documents are
    linked when their sets share at least 80 percent of their union; ``component_id`` is
    the smallest ``doc_id`` reachable over links and that document is ``kept``.  A null
    text, or one without words, has no shingles and no links.  Repeated rows share a
    component, and rows with its smallest id are all kept.  A row without a ``doc_id``
    joins the component of an identical set, or stands alone with a null component and
    is kept.  Other columns are ignored, and an empty table gives no rows.
    """
    signed = stored(signatures(docs, n_words), "signatures")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(sets, "sets")
    distinct = stored(signed.join(sets, ["doc_id", "set_key"], "left_semi"), "distinct")
    reached = components(_links(docs, distinct, n_words)).withColumnRenamed("node", "doc_id")
    named = sets.join(reached, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("_found"))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(stored(named, "named"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("_found"))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_each(docs: DataFrame, n_words: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate component: that with the smallest ``doc_id``.

    Id and text together tell documents apart, so an id that stands on different texts drops
    only those that are copies, and a document without an id goes if any other of its
    component has one.  Rows repeated whole stay or go together.  Texts without words stay.
    All columns are unchanged and may have any name; an empty table stays empty.
    """
    node = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(node.alias("doc_id"), "text"), n_words)
    copies = stored(found.where("not kept").select(F.col("doc_id").alias("node"), "component_id").distinct(), "copies")
    firsts = copies.select(F.col("component_id").alias("node"), "component_id").distinct()
    members = copies.unionByName(firsts)
    side = F.broadcast(members) if fits_broadcast(copies, BROADCAST_ROWS) else members
    named = stored(docs.select(node.alias("node"), "doc_id").join(side, "node"), "members")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("best")
    stay = named.groupBy("component_id").agg(best).select("best.node")
    dropped = stored(named.select("node").distinct().join(stay, "node", "left_anti"), "dropped")
    side = F.broadcast(dropped) if fits_broadcast(dropped, BROADCAST_ROWS) else dropped
    return docs.join(side, F.xxhash64(docs["doc_id"], docs["text"]) == dropped["node"], "left_anti")
