"""The whole corpus pipeline on small made-up tables, and column names that its operators use themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from orderlens.llm import decontaminate, exact_dedup, near_dedup, quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def prose(rng, n):
    """Made-up sentences."""
    return " ".join("The " + " ".join(rng.choices(["river", "old", "house", "walks", "slowly", "near", "green"], k=9)) + "." for _ in range(n))


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    good = [prose(rng, 12) for _ in range(60)]
    junk = ["".join(rng.choices("#$%&0123456789|~ ", k=400)) for _ in range(40)]
    passage = "which of these seven planets has the longest day of all in our system"
    texts = [*good, *junk, good[3], good[4] + " End", prose(rng, 12) + " " + passage, None, ""]
    docs = [(i, t, "en", "x", 0) for i, t in enumerate(texts)]
    docs += [docs[7], (None, good[8], "en", "x", 0), (9, good[10] + " Again", "en", "x", 0)]
    labels = [(i, int(i < 60), 0) for i in range(100)]
    folder = write(spark, tmp_path, docs, labels, [(1, passage), (2, None)])
    held = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    # 100 is the later of two equal texts, and the second text with id 9 is a near copy of text 10.
    assert set(range(60)) - {3, 10} <= held and 100 in held
    assert not held & {3, 10, 101, 102, None, *range(60, 100)}


def test_an_empty_table_packs_nothing(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows under every column name that the operators use inside."""
    names = ["_null", "_row", "_content", "_key", "_text", "_doc", "_salt", "node", "row", "values", "content", "component_id", "best", "a.b"]
    text = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"v{i}" for i in range(80))
    rows = [(1, text), (2, text), (3, f"{text} end"), (3, other), (None, f"{text} x"), (4, None), (5, "")]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names)
    return spark.createDataFrame([(*r, *names) for r in rows], schema)


def test_columns_of_any_name_stay_as_they_are(spark, odd):
    benchmark = spark.createDataFrame([(1, "v3 v4 v5 v6 v7 v8 v9 v10 v11 v12")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    names = tuple(odd.columns[2:])
    for found, n in (
        (exact_dedup.drop_duplicates(odd), 5),
        (near_dedup.keep_one_each(odd), 4),
        (decontaminate.remove_documents(odd, benchmark), 6),
        (decontaminate.remove_spans(odd, benchmark), 7),
        (quality.keep_accepted(odd, labels), 7),
    ):
        rows = found.collect()
        assert found.columns == odd.columns and len(rows) == n
        assert all(tuple(r)[2:] == names for r in rows)


def test_ids_on_several_texts_drop_copies_only(odd):
    kept = near_dedup.keep_one_each(odd).collect()
    assert sorted((r.doc_id, (r.text or "")[:2]) for r in kept) == [(1, "w0"), (3, "v0"), (4, ""), (5, "")]
