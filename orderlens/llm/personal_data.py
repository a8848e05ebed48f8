"""Personal data in documents, and the words around it that give it away.

Addresses and numbers are found by their form.  A word in the same text can reveal such an
entity even when the entity is gone: the corpus tells how much.  A word's disclosure is the
pointwise mutual information between word and entity over the information content of
the entity; it is 1 when the word occurs with that entity only.  Every occurrence
of a word above a threshold is marked as a further span in texts with that entity.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.words import letter_words, span_hashes
from orderlens.operators.joins import join_small

KINDS = ("email", "ip", "card", "phone")
# What stands before and after the @ of an address.
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive, and tried at the first digit of a run only: no part of a long run is read twice.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Different texts needed as evidence, and the disclosure from which a word is marked.
EVIDENCE = 2
DISCLOSURE = 0.8
# Pairs of entity and word that a task holds before it adds them up.
_PAIRS = 1 << 20


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int, int]]:
    """Mail addresses from left to right, found at their @ and extended both ways."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, 0, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of addresses and numbers, sorted; matches that fail their check are dropped."""
    found = list(_addresses(text))
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _number(text: str) -> int:
    """A 64-bit hash that names an entity."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)])).view(np.int64)[0]) if len(data) else 0


def _words_outside(column: pa.Array, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text the hashes and places of all words outside addresses and numbers."""
    for first, last, words, starts, ends, numbers in letter_words(column):
        for row in range(last - first):
            own = slice(numbers[row], numbers[row + 1])
            word, start, end = words[own], starts[own], ends[own]
            spans = base_spans(texts[first + row])
            if spans and len(word):
                # Spans are sorted by start; how far they reach up to each one never falls.
                reach = np.maximum.accumulate([b for _, _, b in spans])
                before = np.searchsorted([a for a, _, _ in spans], end) - 1
                outside = (before < 0) | (reach[np.maximum(before, 0)] <= start)
                word, start, end = word[outside], start[outside], end[outside]
            yield word, start, end


_FOUND = (
    "doc_id long, text_key string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "base array<struct<start: long, rank: int, end: long>>, "
    "entities array<long>"
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        rows: list[list] = [[] for _ in range(8)]
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = base_spans(text)
            labels = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
            rows[0].append(hashlib.md5(text.encode()).hexdigest())
            for kind in range(4):
                rows[1 + kind].append(sum(k == kind for _, k, _ in spans))
            rows[5].append(hashlib.sha256(labels.encode()).hexdigest())
            rows[6].append([{"start": a, "rank": k, "end": b} for a, k, b in spans])
            rows[7].append(sorted({_number(f"{k}:{text[a:b].lower()}") for a, k, b in spans}))
        types = [pa.string(), *[pa.int64()] * 4, pa.string(), pa.list_(span), pa.list_(pa.int64())]
        names = ["doc_id", "text_key", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "entities"]
        columns = [pa.array(x, t) for x, t in zip(rows, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], names)


def _with_copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``text, text_key, copies``: the texts with the number of rows that hold the same one."""
    copied = found.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    keyed = docs.select("text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    return join_small(keyed, stored(copied, "copied"), ["text_key"]).select("text", "text_key", F.coalesce("copies", F.lit(1)).alias("copies"))


def _document_frequency(texts: DataFrame) -> DataFrame:
    """In how many distinct texts each word occurs: ``term, n_docs``.  Each of several copies counts for its share."""

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = 1 / batch.column(1).to_numpy()
            for first, last, words, _, _, numbers in letter_words(batch.column(0)):
                row = np.repeat(np.arange(last - first), np.diff(numbers))
                order = np.lexsort((row, words))
                words, row = words[order], row[order]
                once = np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[: len(words)]
                values, of = np.unique(words[once], return_inverse=True)
                counts = np.bincount(of, share[first + row[once]], len(values))
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["term", "n"])

    found = texts.select("text", "copies").mapInArrow(occur, "term long, n double")
    return found.groupBy("term").agg(F.round(F.sum("n")).alias("n_docs"))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many distinct texts ``(text, copies, entities)`` each entity and word occur together.

    However many entities and words a text has, at most about ``_PAIRS`` pairs are held at once.
    """

    def added(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        entity, term, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((term, entity))
        entity, term, n = entity[order], term[order], n[order]
        new = np.flatnonzero(np.append(True, (entity[1:] != entity[:-1]) | (term[1:] != term[:-1])))
        return pa.RecordBatch.from_arrays([pa.array(entity[new]), pa.array(term[new]), pa.array(np.add.reduceat(n, new))], ["entity", "term", "n"])

    parts, held = [], 0
    for batch in batches:
        texts, copies, entities = (batch.column(i).to_pylist() for i in range(3))
        for row, (word, _, _) in enumerate(_words_outside(batch.column(0), texts)):
            terms = np.unique(word)
            step = max(1, _PAIRS // max(len(terms), 1))
            for at in range(0, len(entities[row]) if len(terms) else 0, step):
                some = np.array(entities[row][at : at + step], np.int64)
                n = len(some) * len(terms)
                parts.append((np.repeat(some, len(terms)), np.tile(terms, len(some)), np.full(n, 1 / copies[row])))
                held += n
                if held >= _PAIRS:
                    yield added(parts)
                    parts, held = [], 0
    if parts:
        yield added(parts)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of the chosen words in texts ``(text, text_key, terms)``."""
    place = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))
    for batch in batches:
        texts, terms, found = batch.column(0).to_pylist(), batch.column(2).to_pylist(), []
        for row, (word, start, end) in enumerate(_words_outside(batch.column(0), texts)):
            chosen = np.isin(word, terms[row])
            found.append([{"start": a, "rank": len(KINDS), "end": b} for a, b in zip(start[chosen].tolist(), end[chosen].tolist(), strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, place)], ["text_key", "extra"])


def _all_spans(docs: DataFrame) -> DataFrame:
    """What the scan finds, with ``extra``: the places of revealing words."""
    found = stored(docs.select("doc_id", "text").mapInArrow(_find, _FOUND), "entities")
    texts = _with_copies(docs, found)
    # Copies of one text are one piece of evidence.
    held = found.where(F.size("entities") > 0).select("text_key", F.explode("entities").alias("entity")).distinct()
    entities = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= EVIDENCE)
    held = stored(held.join(stored(entities, "repeated"), "entity"), "held")
    by_text = stored(held.groupBy("text_key").agg(F.collect_list("entity").alias("entities")), "by-text")
    together = join_small(texts, by_text, ["text_key"], "inner").select("text", "copies", "entities")
    joint = together.mapInArrow(_together, "entity long, term long, n double").groupBy("entity", "term")
    joint = stored(joint.agg(F.round(F.sum("n")).alias("n_joint")).where(F.col("n_joint") >= EVIDENCE), "joint")
    n = F.lit(float(max(found.select("text_key").distinct().count(), 2)))
    known = joint.join(_document_frequency(texts), "term")
    known = known.join(held.select("entity", "n_entity").distinct(), "entity")
    information = F.log(n * F.col("n_joint") / (F.col("n_entity") * F.greatest("n_docs", "n_joint")))
    disclosure = information / F.greatest(F.log(n / F.col("n_entity")), F.lit(1e-9))
    revealing = stored(known.where(disclosure >= DISCLOSURE).select("entity", "term"), "revealing")
    marked = held.join(revealing, "entity").groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    marked = join_small(texts, stored(marked, "marked"), ["text_key"], "inner").select("text", "text_key", "terms")
    extra = marked.mapInArrow(_occurrences, "text_key string, extra array<struct<start: long, rank: int, end: long>>")
    return found.join(extra.groupBy("text_key").agg(F.first("extra").alias("extra")), "text_key", "left")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and then
    kind; revealing words have the kind ``term``.  ``base_sha256`` digests the list without
    them.  A null or empty text has no spans.  Repeated rows each get a row.
    """
    spans = F.array_sort(F.concat("base", F.coalesce("extra", F.array().cast("array<struct<start: long, rank: int, end: long>>"))))
    kinds = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    labels = F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"]))
    return _all_spans(docs).select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", F.array_join(labels, ",").alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities generalised to their kind, as ``<email>``, and revealing words removed.

    Null and empty texts stay as they are, and so do all other columns whatever their names.
    Repeated rows are changed alike.
    """
    kind = "array<struct<start: long, rank: int, end: long>>"
    found = _all_spans(docs).where(F.size("base") > 0)
    spans = found.select(F.col("doc_id").alias("_doc"), "text_key", F.concat("base", F.coalesce("extra", F.array().cast(kind))).alias("_spans")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    text = F.col("_row.text")
    joined = rows.join(spans, F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.md5(text) == F.col("text_key")), "left")
    marks = F.array(*[F.lit(f"<{k}>") for k in KINDS], F.lit(""))
    # From the last span to the first, so that earlier places stay right; of overlapping spans the later goes.
    ordered = F.reverse(F.array_sort("_spans"))
    start = F.struct(text.alias("text"), F.length(text).cast("long").alias("limit"))
    cut = F.aggregate(
        ordered,
        start,
        lambda state, x: F.struct(
            F.concat(
                F.substring(state["text"], F.lit(1), x["start"].cast("int")),
                F.get(marks, x["rank"]),
                F.substring(state["text"], F.least(x["end"], state["limit"]).cast("int") + 1, F.length(state["text"])),
            ).alias("text"),
            x["start"].alias("limit"),
        ),
    )
    clean = F.when(F.col("_spans").isNull(), text).otherwise(cut["text"])
    return joined.select(*[clean.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])
