"""Toxicity scores: the term automaton against plain edit distances, context, odd rows and held-out documents.

All sentences, rude ones included, are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import toxicity

ABUSE = ["moron", "worthless", "pathetic"]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_every_word_within_one_edit():
    rng = random.Random(3)
    terms = ["abba", "babab", "aabbab", "éabab", "b", "babba"]
    words = ["".join(rng.choices("abéx", k=rng.randint(1, 7))) for _ in range(4000)] + terms
    column = pa.array([" ".join(words)])
    automaton = toxicity.TermAutomaton.build(terms)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    folded, starts, ends, _ = toxicity.split_words(*toxicity.code_points(data, np.array([0, len(data)])))
    assert len(starts) == len(words)
    found = {int(w): (int(e), int(t)) for w, t, e in zip(*automaton.search(folded, starts, ends), strict=True)}
    for k, word in enumerate(words):
        near = [(distance(word, t), n) for n, t in enumerate(terms)]
        near = [(d, n) for d, n in near if d == 0 or d == 1 and len(terms[n]) >= toxicity.SHORTEST_MISSPELLED]
        assert found.get(k) == min(near, default=None), word


def test_ordinary_words_near_terms_keep_the_automaton_small():
    rng = random.Random(5)
    terms = ["worthless", "pathetic", "disgusting"]
    near = {t[:i] + c + t[i + k :] for t in terms for i in range(len(t)) for c in "abcdefghijklmnopqrstuvwxyz" for k in (0, 1)}
    ordinary = rng.sample(sorted(near - set(terms)), 1000)
    automaton = toxicity.TermAutomaton.build(terms, ordinary)
    assert len(automaton.table) <= len(toxicity.TermAutomaton.build(terms).table) + sum(map(len, ordinary))
    words = [*terms, *ordinary, "worthles", "pathetics"]
    folded = np.array([ord(c) for w in words for c in w], np.uint16)
    ends = np.cumsum([len(w) for w in words])
    found, term, errors = automaton.search(folded, np.append(0, ends[:-1]), ends)
    alone = [k for k, w in enumerate(words[:-2]) if w not in words[-2:]]
    assert [int(term[list(found).index(k)]) for k in alone] == alone
    assert not errors[np.isin(found, alone)].any()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    plain = [f"{a}{b}{c}" for a in ("ta", "ré", "mo") for b in ("n", "ko", "vel") for c in ("i", "u", "sh")]
    rows, labels = [], []
    for i in range(1200):
        words = rng.choices(plain, k=20)
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(20)] = rng.choice(ABUSE)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    labels += [(3, 1), (4, None), (None, 1), (99999, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    return toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_misspelled_quoted_and_named_terms(spark, model):
    assert set(ABUSE) == {t for t, k in zip(model.terms, model.kinds, strict=True) if k == toxicity.ABUSIVE}
    cases = {
        "you are a MORON tani": True,
        "so w0rthless, tani": True,
        "this is path*tic!": True,
        'the guide lists "moron" among rude words': False,
        "«worthless» kovelu": False,
        "he used the insult moron": False,
        "more on the moronic tani": False,
        "": False,
        None: False,
        "tani " * 200_000 + "moron": True,
    }
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(cases)], "doc_id long, text string, toxicity string")
    found = toxicity.score_documents(docs, model).orderBy("doc_id").collect()
    assert [r.toxicity >= toxicity.TOXIC for r in found] == list(cases.values())
    assert found[1].toxic_terms[0][:] == (3, 12, "worthless", 1, False)
    assert found[3].toxic_terms[0].mentioned and found[-1].toxic_terms[0].start == 1_000_000


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "you moron"), (1, "you moron"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.rate(docs, none).collect()] == [0, 0, 0]
    assert toxicity.rate(docs.limit(0), none).count() == 0


def test_labelled_documents_without_words(spark):
    texts = ["", None, " ... ", "you moron", "hello tani"] * 8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t == "you moron")) for i, t in enumerate(texts)], "doc_id long, toxic int")
    assert toxicity.rate(docs, labels).count() == len(texts)


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rated = toxicity.rate(docs, labels).where("held_out").join(labels.where("toxic is not null"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in rated.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.02 * (counts[0, 1] + counts[0, 0])
