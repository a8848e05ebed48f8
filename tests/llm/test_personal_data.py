"""Personal data against the plain patterns that define it, on random and on very long texts.

All addresses, numbers and names are made up for these tests.
"""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from orderlens.llm import personal_data
from orderlens.llm.words import letter_words

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else True,
                9 <= len(digits) <= 15,
            )[kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    for alphabet in ("a1.@", "ab.@-é ", "012.", "0189 -", "+12 ().-", "a@b.c1+%_\n"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert personal_data.base_spans(text) == plain_spans(text), repr(text)
    texts = ["4111 1111 1111 1111 and 10.0.0.255.7", "x@y.z@a.bc", "+49 (30) 1234-567", "٣.1.1.1.1"]
    assert [personal_data.base_spans(t) for t in texts] == [plain_spans(t) for t in texts]


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000 + "@", "a@" * 500_000, "1." * 500_000 + "x", "+1 " * 300_000, "a.b@c" + "-" * 900_000])
def test_long_runs_take_linear_time(text):
    begun = time.process_time()
    personal_data.base_spans(text)
    assert time.process_time() - begun < 3


def test_words_are_runs_of_letters_in_any_alphabet():
    texts = ["“Zoë” naïve_x9 ab 𝒳 Straße", "", None, "ΑΒΓ3δεζ’ηθι² one"]
    found = {}
    for first, last, hashes, starts, ends, numbers in letter_words(pa.array(texts)):
        for row in range(last - first):
            own = slice(numbers[row], numbers[row + 1])
            found[first + row] = [texts[first + row][a:b] for a, b in zip(starts[own], ends[own], strict=True)]
    assert found == {i: re.findall(r"[^\W\d_]{3,}", t or "") for i, t in enumerate(texts)}


def test_quoted_words_count_in_both_frequencies(spark):
    # "zanzibo" stands beside the address in two texts and without it in sixty, always in curly quotes.
    texts = [f"“zanzibo” ann@example.org {'other text ' * n}" for n in (3, 4)] + [f"“zanzibo” other text {'x' * i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all("term" not in r.spans for r in personal_data.find_personal_data(docs).collect())


def test_sanitise_keeps_columns_of_any_name(spark):
    rows = [(1, "write to ann@example.org", "a", "b", "c"), (1, "write to ann@example.org", "a", "b", "c"), (2, None, "d", None, "e"), (None, "10.0.0.1", "f", "g", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans string, _row string, text_key string")
    want = [(1, "write to <email>", "a", "b", "c")] * 2 + [(2, None, "d", None, "e"), (None, "<ip>", "f", "g", "h")]
    assert sorted(map(tuple, personal_data.sanitise(docs).collect()), key=str) == sorted(want, key=str)
