"""Title case agrees with a plain-Python statement of the rule on random label text."""

from __future__ import annotations

from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.text import title_case

# Letters (plain and accented), digits, spaces and punctuation seen in labels.
ALPHABET = "abcxyzABCXYZáéíóúñçäöüÁÉÑÇ0129 -'./&()_"


def reference(text: str) -> str:
    """Each maximal run of letters and digits: first character upper, rest lower; others unchanged."""
    out = []
    for is_word, run in groupby(text, key=str.isalnum):
        run = "".join(run)
        out.append(run[0].upper() + run[1:].lower() if is_word else run)
    return "".join(out)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=200, max_size=200))
def test_title_case_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [reference(t) for t in texts]
