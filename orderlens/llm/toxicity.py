"""Toxic documents by abusive terms, misspelled ones included, read in their context.

The abusive terms are learned from labelled documents.  They form a trie, which is joined
with a Levenshtein automaton to one transition table: it reads any word once and ends in the
term at most one edit away.  Ordinary words that happen to be that near a term are in the
trie too, so they are not taken for misspellings.  A term inside quotation marks, or named by
words such as "insult" just before it, counts apart from one that is used.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.stored import stored
from orderlens.llm.words import code_points, text_blocks, word_spans

# The model is fitted on at most this many labelled documents, with at most so many terms.
LABELLED = 12_000
TERMS = 400
# A word is a term if most documents with it are toxic, and if that is no chance find even
# among a million words (likelihood ratio statistic).
EVIDENCE = 25.0
# Shorter words must match letter by letter.
SHORTEST_MISSPELLED = 5
TOXIC = 0.3
# One document in so many is held out of training: the one with remainder HELD_OUT.
FOLDS, HELD_OUT = 4, 2

# Characters within which quotation marks must open and close around a term.
QUOTE_WINDOW = 80
# Words before a term in which it may be named as a word.
NAMING_WINDOW = 3
# Words that announce a word as a word, in English, German, French and Spanish.
NAMING = (
    "word", "term", "insult", "slur", "called", "said", "says", "wrote", "quoted",
    "wort", "begriff", "beleidigung", "sagte", "mot", "terme", "insulte", "palabra", "insulto", "dijo",
)

# Lower-case letters and digits of the basic plane; everything else is 0 and separates words.
_FOLD = np.array([ord(chr(i).lower()[0]) if chr(i).isalnum() else 0 for i in range(1 << 16)], np.uint16)
_SEPARATOR = np.arange(1 << 16) == 0
# These stand for a letter between two letters, as in "st*pid".
_MASKS = np.isin(np.arange(1 << 16), [ord(c) for c in "*@$!#|+"])
_QUOTES = np.isin(np.arange(1 << 16), [ord(c) for c in '"«»„“”'])

ABUSIVE, ORDINARY, NAMED = 0, 1, 2


def split_words(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters, the start and end of every word, and each row's first word number."""
    folded = _FOLD[points]
    masked = np.flatnonzero(_MASKS[points])
    masked = masked[(masked > 0) & (masked < len(points) - 1)]
    masked = masked[(folded[masked - 1] > 0) & (folded[masked + 1] > 0)]
    folded[masked] = points[masked]
    return folded, *word_spans(folded, rows, _SEPARATOR)


@dataclass
class TermAutomaton:
    """A transition table over character classes; ``term`` and ``errors`` say what a final state has found."""

    classes: np.ndarray
    table: np.ndarray
    term: np.ndarray
    errors: np.ndarray

    @classmethod
    def build(cls, terms: list[str], exact_words: Sequence[str] = ()) -> TermAutomaton:
        """Join the trie of ``terms`` with the automaton of all words at most one edit away.

        A state is a set of trie nodes, each reached with no error or with one.  Of terms
        equally far from a word, the first in ``terms`` is found.  ``exact_words`` are numbered
        after the terms and found letter by letter only, so each adds no more states than letters.
        """
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        misspelled = 1
        for number, term in enumerate([*terms, *exact_words]):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends.setdefault(node, number)
            if number < len(terms):
                misspelled = len(children)  # nodes from here on belong to exact words alone
        alphabet = {c: k for k, c in enumerate(sorted({c for nodes in children for c in nodes}), start=1)}
        classes = np.zeros(1 << 16, np.int32)
        for c, k in alphabet.items():
            classes[ord(c)] = k

        def closed(exact: set[int], wrong: set[int]) -> tuple[frozenset[int], frozenset[int]]:
            """A missing letter is an error that reads nothing."""
            skipped = {child for node in exact for child in children[node].values()}
            return frozenset(exact), frozenset(node for node in (wrong | skipped) - exact if node < misspelled)

        dead = (frozenset(), frozenset())
        states = {dead: 0, closed({0}, set()): 1}
        waiting, rows = deque(list(states)), []
        while waiting:
            exact, wrong = waiting.popleft()
            changed = {child for node in exact for child in children[node].values()} | exact
            letters = {c for node in exact | wrong for c in children[node]}
            row = np.empty(len(alphabet) + 1, np.int32)
            for c in [None, *letters]:
                right = {children[node][c] for node in exact if c in children[node]}
                later = {children[node][c] for node in wrong if c in children[node]}
                following = closed(right, later | changed)
                if following not in states:
                    states[following] = len(states)
                    waiting.append(following)
                if c is None:
                    row[:] = states[following]
                else:
                    row[alphabet[c]] = states[following]
            rows.append(row)
        term, errors = np.full(len(states), -1, np.int32), np.zeros(len(states), np.int8)
        for (exact, wrong), state in states.items():
            found = [(0, ends[node]) for node in exact if node in ends]
            found += [(1, ends[node]) for node in wrong if ends.get(node, len(terms)) < len(terms) and len(terms[ends[node]]) >= SHORTEST_MISSPELLED]
            if found:
                errors[state], term[state] = min(found)
        return cls(classes, np.array(rows), term, errors)

    def search(self, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that match a term: their numbers, the terms' numbers and the errors."""
        state, reading = np.ones(len(starts), np.int32), np.flatnonzero(ends > starts)
        at = 0
        while len(reading):
            letters = self.classes[characters[starts[reading] + at]]
            state[reading] = self.table[state[reading], letters]
            at += 1
            reading = reading[(state[reading] > 0) & (starts[reading] + at < ends[reading])]
        found = np.flatnonzero(self.term[state] >= 0)
        return found, self.term[state[found]], self.errors[state[found]]


def _mentioned(points: np.ndarray, folded: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether quotation marks open and close around each span of its row (``first`` to ``last``)."""
    marks = np.flatnonzero(_QUOTES[points])
    if not len(marks):
        return np.zeros(len(start), bool)
    before, after = np.searchsorted(marks, start) - 1, np.searchsorted(marks, end)
    opening, closing = marks[np.maximum(before, 0)], marks[np.minimum(after, len(marks) - 1)]
    near = (before >= 0) & (after < len(marks)) & (opening >= np.maximum(first, start - QUOTE_WINDOW)) & (closing < np.minimum(last, end + QUOTE_WINDOW))
    space = np.isin(points, [0x20, 0x0A, 0x0D, 0x09])
    opens = ~space[np.minimum(opening + 1, len(points) - 1)] & ((opening == first) | (folded[opening - 1] == 0))
    closes = ~space[closing - 1] & ((closing + 1 >= last) | (folded[np.minimum(closing + 1, len(points) - 1)] == 0))
    return near & opens & closes


@dataclass
class Findings:
    """Matches in a block of ``n`` rows: row, place in code points, term number, errors, and whether it is only mentioned."""

    n: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    errors: np.ndarray
    mentioned: np.ndarray


@dataclass
class ToxicityModel:
    """Terms with their kinds and weights, the automaton that finds them, and the weights of what it finds."""

    terms: list[str]
    kinds: np.ndarray
    weights: np.ndarray
    automaton: TermAutomaton
    coefficients: np.ndarray

    def find(self, column: pa.Array) -> Iterator[Findings]:
        """All terms in whole texts, for consecutive blocks of rows."""
        for first, last, data, offsets in text_blocks(column):
            points, rows = code_points(data, offsets)
            folded, starts, ends, words = split_words(points, rows)
            word, term, errors = self.automaton.search(folded, starts, ends)
            row = np.searchsorted(words, word, side="right") - 1
            naming = word[(self.kinds[term] == NAMED) & (errors == 0)]
            found = self.kinds[term] != NAMED
            word, term, errors, row = word[found], term[found], errors[found], row[found]
            mentioned = _mentioned(points, folded, starts[word], ends[word], rows[row], rows[row + 1])
            if len(naming):
                named_by = naming[np.maximum(np.searchsorted(naming, word) - 1, 0)]
                mentioned |= (named_by < word) & (named_by >= np.maximum(words[row], word - NAMING_WINDOW))
            begins = rows[row]
            yield Findings(last - first, row, starts[word] - begins, ends[word] - begins, term, errors, mentioned)

    def features(self, found: Findings, unseen: np.ndarray | None = None) -> np.ndarray:
        """Per row a constant, and the weight of terms used, of those misspelled, and of terms only mentioned.

        ``unseen`` marks ordinary words that count as misspellings, as a word would that the
        model has not met.
        """
        wrong = (self.kinds[found.term] == ABUSIVE) & (found.errors > 0)
        if unseen is not None:
            wrong |= unseen[found.term] & (found.errors == 0)
        either = (self.kinds[found.term] == ABUSIVE) | wrong
        weight = self.weights[found.term]
        columns = [
            np.bincount(found.row[chosen], weight[chosen], minlength=found.n)
            for chosen in (either & ~found.mentioned, wrong & ~found.mentioned, either & found.mentioned)
        ]
        return np.column_stack([np.ones(found.n), *np.log1p(columns)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))


# What the weights are before any evidence: about one document in ten is toxic, terms that are
# used count, misspelled ones no less, and mentioned ones not at all.
PRIOR = np.array([-2.0, 2.0, 0.0, 0.0])


def fit_weights(features: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression that stays near ``PRIOR`` where labels say little."""
    weights = PRIOR.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - toxic) + (weights - PRIOR)
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def is_held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def _labelled_texts(docs: DataFrame, labels: DataFrame, labelled: int) -> DataFrame:
    """``text, toxic`` of the labels with the smallest hashes, without held-out, null and contradictory ones."""
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_other"))
        .where("toxic = _other")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").cast("int").alias("toxic"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, clean``: in how many surroundings labelled documents of either kind hold each word.

    Each document counts a word once, between the words next to its first occurrence.  Copies
    and near copies have the same surroundings, so a large group of them counts as one document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, _, data, offsets in text_blocks(batch.column(0)):
                folded, starts, ends, rows = split_words(*code_points(data, offsets))
                text = folded.tobytes().decode("utf-16-le", "replace")
                words, around, label = [], [], []
                for row in range(len(rows) - 1):
                    span = slice(rows[row], rows[row + 1])
                    own = [text[a:b] for a, b in zip(starts[span].tolist(), ends[span].tolist(), strict=True)]
                    near = dict(zip(reversed(own), zip(reversed(["", *own][:-1]), reversed([*own, ""][1:]), strict=True), strict=True))
                    words += near
                    around += map(" ".join, near.values())
                    label += [int(toxic[first + row])] * len(near)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(around, pa.string()), pa.array(label, pa.int32())], ["word", "around", "toxic"])

    rows = texts.select("text", "toxic").mapInArrow(count, "word string, around string, toxic int")
    once = rows.select("word", F.xxhash64("around").alias("around"), "toxic").distinct()
    return once.groupBy("word").agg(F.sum("toxic").cast("long").alias("toxic"), F.sum(1 - F.col("toxic")).cast("long").alias("clean"))


def _evidence(toxic: int, clean: int):
    """Likelihood ratio statistic of a word's documents being toxic more often than all labelled ones."""
    share = toxic / (toxic + clean)
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(own / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0)
    return F.when(own > share, 2 * gain).otherwise(0)


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn terms and weights from at most ``labelled`` documents with a label that are not held out.

    Of documents with one id the one with the smallest text is learned from.  Without toxic or
    without clean labels no term is learned, and every text gets the same low score.
    """
    texts = stored(_labelled_texts(docs, labels, labelled), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    naming = list(NAMING)
    if len(totals) < 2:
        automaton = TermAutomaton.build([], naming)
        return ToxicityModel(naming, np.full(len(naming), NAMED), np.zeros(len(naming)), automaton, PRIOR)
    counts = stored(_word_counts(texts), "labelled-words")
    evidence = counts.withColumn("evidence", _evidence(totals[1], totals[0])).where((F.col("evidence") >= EVIDENCE) & (F.col("toxic") > F.col("clean")))
    learned = evidence.orderBy(F.desc("evidence"), "word").limit(TERMS).collect()
    terms = [r["word"] for r in learned]
    odds = [np.log((r["toxic"] + 0.5) / (totals[1] + 1) * (totals[0] + 1) / (r["clean"] + 0.5)) for r in learned]

    first = TermAutomaton.build(terms)

    def misread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column(0)):
                points, rows = code_points(data, offsets)
                found, _, errors = first.search(points, rows[:-1], rows[1:])
                yield batch.slice(begin, end - begin).take(pa.array(found[errors > 0]))

    alike = counts.where("clean > 0").select("word", "clean").mapInArrow(misread, "word string, clean long").orderBy("word").collect()
    alike = [r for r in alike if r["word"] not in NAMING]
    naming = [word for word in naming if word not in terms]
    kinds = np.repeat([ABUSIVE, ORDINARY, NAMED], [len(terms), len(alike), len(naming)])
    weights = np.array([*odds, *[np.mean(odds or [0])] * len(alike), *[0.0] * len(naming)])
    everything = [*terms, *[r["word"] for r in alike], *naming]
    model = ToxicityModel(everything, kinds, weights, TermAutomaton.build(terms, everything[len(terms) :]), PRIOR)
    once = np.array([*[False] * len(terms), *[r["clean"] == 1 for r in alike], *[False] * len(naming)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [model.features(found, once) for found in model.find(batch.column(0))]
            columns = np.concatenate(features).T if features else np.zeros((len(PRIOR), 0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, columns)], ["toxic", *(f"f{k}" for k in range(len(PRIOR)))])

    kind = ", ".join(["toxic int", *(f"f{k} double" for k in range(len(PRIOR)))])
    seen = texts.select("text", "toxic").mapInArrow(describe, kind).toArrow()
    features = np.column_stack([seen[f"f{k}"].to_numpy() for k in range(len(PRIOR))])
    model.coefficients = fit_weights(features, seen["toxic"].to_numpy())
    return model


FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("term", T.StringType()),
            T.StructField("errors", T.IntegerType()),
            T.StructField("mentioned", T.BooleanType()),
        ]
    )
)


def score_documents(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic_terms``, the abusive terms found.

    Every term has its place in code points, its spelling in the model, its errors, and whether
    it is only mentioned.  Null and empty texts hold none and get the score of any text without
    terms.  Repeated rows are scored alike.  Columns of ``docs`` with these two names are replaced.
    ``keep`` names the columns to return with them, by default all; texts that nobody needs
    afterwards are then read once and not passed on.
    """
    kept = [F.col(f"`{c}`") for c in keep or docs.columns if c not in ("toxicity", "toxic_terms")]
    rows = docs.select(F.col("text").alias("_text"), F.struct(*kept).alias("_row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array(known.terms, pa.string())
        for batch in batches:
            begin = 0
            for found in known.find(batch.column(0)):
                abusive = np.flatnonzero(known.kinds[found.term] == ABUSIVE)
                ends = np.searchsorted(found.row[abusive], np.arange(found.n + 1)).astype(np.int32)
                values = [found.start[abusive], found.end[abusive], names.take(pa.array(found.term[abusive])), found.errors[abusive].astype(np.int32), found.mentioned[abusive]]
                spans = pa.StructArray.from_arrays([pa.array(v) for v in values], FOUND.elementType.names)
                columns = [batch.column(1)[begin : begin + found.n], pa.array(known.score(known.features(found))), pa.ListArray.from_arrays(pa.array(ends), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["_row", "toxicity", "toxic_terms"])
                begin += found.n

    added = [T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_terms", FOUND)]
    out = rows.mapInArrow(score, T.StructType([rows.schema["_row"], *added]))
    return out.select("_row.*", "toxicity", "toxic_terms")


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` is high where a document is likelier toxic, and ``predicted`` is 1 from ``TOXIC``
    on.  Only texts enter a score.  A null ``doc_id`` is never held out.  An empty table gives no
    rows.
    """
    scored = score_documents(docs, train(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
