"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import (
    decontaminate,
    exact_dedup,
    language_model,
    main_text,
    near_dedup,
    packing,
    personal_data,
    quality,
    repeated_text,
    warc,
)

SCHEMA = "doc_id long, text string, _digest string"


@pytest.fixture(scope="module")
def rows():
    """Invented words with copies, near copies, a repeated row, nulls, an empty and a long text."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ta", "ré", "mo", "lu", "shi") for b in ("n", "ko", "vel", "x9", "ß")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    near = texts[0].replace(" ", "  ", 3) + " end"
    texts += [texts[3], texts[3], near, None, "", "one", "One", " ".join(texts[:6] * 20)]
    out = [(i, t, "x") for i, t in enumerate(texts)]
    return [*out, out[5], (None, "one", "x"), (None, None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates_keep_the_largest_id_even_when_digests_clash(spark, rows):
    groups: dict = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    keep = {t: max((i for i in v if i is not None), default=None) for t, v in groups.items()}
    expected = sorted((str(i), str(keep[t or ""]), len(groups[t or ""])) for i, t, _ in rows)
    for digest in (exact_dedup.sha256_bytes, lambda text: text.substr(1, 1)):
        found = exact_dedup.duplicate_groups(frame(spark, rows), digest).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    kept = exact_dedup.drop_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "_digest"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)


def test_near_duplicates_match_all_pairs(spark, rows):
    sets = {}
    for i, t, _ in rows:
        w = (t or "").encode().lower().split()
        if i is not None:
            sets[i] = set(zip(w, w[1:], strict=False)) or {(x,) for x in w}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_dedup.near_duplicates(frame(spark, rows)).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(found) == len(sets) + 1


def test_groups_larger_than_a_tile_lose_no_member(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 4)
    monkeypatch.setattr(near_dedup, "CENTRAL", 1)
    # Each text is linked with its two neighbours on either side only.
    texts = [" ".join(f"w{j}" for j in range(5 * i, 5 * i + 100)) for i in range(16)]
    found = near_dedup.near_duplicates(frame(spark, [(i, t, "x") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(16), 0)


def test_near_copies_meet_under_a_key_that_another_text_heads(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_table_keys", lambda signed: signed.selectExpr("doc_id", "1L AS key"))
    # Made-up words: two pairs of near copies after an unrelated text, all under one key.
    texts = [" ".join(f"{c}{i}" for i in range(100)) for c in "abc"]
    texts += [f"{t} end" for t in texts[1:]]
    found = near_dedup.near_duplicates(frame(spark, [(i, t, "x") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 2}


def test_pipeline_keeps_texts_that_share_word_pairs_but_not_passages(spark):
    # Made-up words; one in twenty differs, so 82 percent of the word pairs but 60 percent of the passages are shared.
    texts = [[f"w{i}" for i in range(400)] for _ in range(3)]
    texts[1][5::20] = [f"x{i}" for i in range(20)]
    texts[2][5] = "y"
    docs = frame(spark, [(i, " ".join(t), "x") for i, t in enumerate(texts)])
    assert [r.doc_id for r in near_dedup.keep_one_each(docs).collect()] == [0]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 1]


def test_benchmark_passages_are_found_and_removed(spark, rows):
    passage = " ".join(rows[2][1].split()[5:20]).upper().replace("SS", "ß").replace("É", "é")
    benchmark = spark.createDataFrame([(1, passage), (2, "one"), (3, None), (None, "ta")], "item_id long, text string")
    docs = frame(spark, rows)
    found = {r.doc_id: r for r in decontaminate.find_contamination(docs, benchmark).where("doc_id is not null").collect()}
    assert found[2].n_hit == 15 and found[2].n_items == 1
    assert found[2].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert {i for i, r in found.items() if r.contaminated} == {2, 17, 18, 19}
    for clean in (decontaminate.remove_documents(docs, benchmark), decontaminate.remove_spans(docs, benchmark)):
        assert clean.columns == docs.columns
        assert decontaminate.find_contamination(clean, benchmark).where("contaminated").isEmpty()


def test_repeated_passages_match_a_scan_of_all_strings(spark, rows):
    seen, expected = set(), {}
    for i, t in sorted({(i, t or "") for i, t, _ in rows if i is not None}):
        text, gone = t.encode(), bytearray(len(t.encode()))
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(text[at : at + 100])
        expected[i] = bytes(c for c, x in zip(text, gone, strict=True) if not x)
    found = repeated_text.remove_repeats(frame(spark, rows)).where("doc_id is not null").collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_packed_pieces_hold_every_token_once(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    sequences, pieces = {}, {}
    for r in packing.pack_documents(frame(spark, rows), sequence_tokens=256).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces[r.doc_id] = pieces.get(r.doc_id, 0) + r.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    assert all(pieces[i] == len(ids[i]) * (2 if i == 5 else 1) for i in ids if i is not None)


def test_archives_round_trip_payloads_that_hold_records(spark):
    # Made-up pages; one payload is itself an archive record.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "plain é"), (2, None, f"x{inner}y"), (3, "w\n", inner * 2), (4, "w", None), (5, "w", "plain é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r for r in warc.archive_pages(frame).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (found[5].record_type, found[5].refers_to, found[1].record_type) == ("revisit", 1, "response")


def test_main_text_leaves_out_everything_around_the_article():
    page = (
        "<body><header>Site</header><div class='cookie-notice'>Cookies</div><main><h1>Title</h1><p>First &amp;\n second"
        "<div class=advert>Buy</div><ul><li>item</ul><script>'<p>no</p>'</script></main>"
        "<section id=comments><p>I disagree</p></section><aside>More</aside><footer>end</footer>"
    )
    assert main_text.main_text(page) == "Title\nFirst & second\nitem"
    assert main_text.main_text("") == ""


def test_personal_data_and_revealing_words(spark):
    # Addresses and numbers are made up.
    texts = ["Mail ann@example.org now", "call +49 (30) 1234567, or 10.0.0.256 and 10.0.0.1", "card 4111 1111 1111 1111", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: "email:5:20", 1: "phone:5:21,ip:41:49", 2: "card:5:24", 3: ""}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[0] == "Mail <email> now" and clean[3] is None


def test_copies_do_not_hide_revealing_words(spark):
    # The address and all texts are made up.
    texts = ["Zanzibo wrote from ann@example.org today", "ask ann@example.org or Zanzibo again"] * 20
    texts += [f"today some other text again {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.sanitise(docs).collect()]
    assert len(clean) == 100 and not any("Zanzibo" in t for t in clean)


def test_revealing_words_are_removed_wherever_they_stand(spark):
    # The address and all texts are made up.
    texts = [f"Zanzibo {'some other text ' * n} ann@example.org {'again some text ' * n} zanzibo" for n in (30, 40)]
    texts += [f"some other text again {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[0] == texts[0].replace("Zanzibo", "").replace("zanzibo", "").replace("ann@example.org", "<email>")
    assert "zanzibo" not in clean[1].lower() and clean[2] == texts[2]


def test_quality_and_likeness_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.rate(docs, labels).where("held_out").join(labels.where("quality is not null"), "doc_id")
    assert rated.where("predicted = quality").count() >= 0.97 * rated.count()
    scores = language_model.score_documents(docs, labels.where("quality = 1")).join(labels, "doc_id")
    means = {r.quality: r.m for r in scores.groupBy("quality").agg({"score": "avg"}).toDF("quality", "m").collect()}
    assert means[1] < means[0]


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_likeness_counts_every_word_and_pair_by_itself(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 10 * frequent)
    chosen = {0, 3, 16, 17}
    texts = [(i, (t or "").encode().lower().split()) for i, t, _ in rows]
    models = []
    for part in (texts, [x for x in texts if x[0] in chosen]):
        words = Counter(w for _, t in part for w in t)
        pairs = Counter(p for _, t in part for p in zip([None, *t], t, strict=False))
        models.append((words, pairs, words | {None: sum(bool(t) for _, t in part)}, words.total()))
    n_words = len(models[0][0])

    def loss(text, words, pairs, contexts, total):
        alone = {w: (words[w] + 0.5) / (total + 0.5 * n_words) for w in text}
        return np.mean([-np.log((pairs[a, b] + 8 * alone[b]) / (contexts.get(a, 0) + 8)) for a, b in zip([None, *text], text, strict=False)])

    expected = [(str(i), len(t), *([loss(t, *m) for m in models] if t else [None, None])) for i, t in texts]
    targets = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    found = language_model.score_documents(frame(spark, rows), targets).collect()
    found = sorted((str(r.doc_id), r.n_tokens, r.background_loss, r.target_loss) for r in found)
    for a, b in zip(found, sorted(expected, key=lambda x: x[:2]), strict=True):
        assert a[:2] == b[:2] and (a[2:] == b[2:] or a[2:] == pytest.approx(b[2:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        exact_dedup.duplicate_groups(docs),
        near_dedup.near_duplicates(docs),
        decontaminate.find_contamination(docs, benchmark),
        repeated_text.repeat_report(docs),
        packing.pack_documents(docs),
        personal_data.find_personal_data(docs),
        quality.rate(docs, labels),
        language_model.score_documents(docs, labels),
        main_text.extract(pages),
        warc.archive_pages(pages),
    ):
        assert found.count() == 0
