"""Pairs of items in baskets against counting them one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlens.operators import baskets


@pytest.mark.parametrize("block", [200, 7])
def test_pairs_equal_brute_force_with_one_very_large_basket(spark, block):
    rng = random.Random(4)
    rows = [(o, rng.randint(1, 40)) for o in range(60) for _ in range(rng.randint(1, 6))]
    rows += [(99, p) for p in range(1, 500)] + [(None, 1), (5, None), (None, None)]
    held: dict = {}
    for o, p in rows:
        if o is not None and p is not None:
            held.setdefault(o, set()).add(p)
    want = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    df = spark.createDataFrame(rows, "basket long, item long")
    unique = spark.createDataFrame([(o, p) for o, products in held.items() for p in products], "basket long, item long")
    assert {(r.item_a, r.item_b): r.together for r in baskets.item_pairs(unique, "basket", "item", block).collect()} == want
    own = Counter(p for products in held.values() for p in products)
    found = baskets.bought_together(df, "basket", "item").collect()
    assert len(found) == len(want)
    for r in found:
        assert (r.baskets_a, r.baskets_b) == (own[r.item_a], own[r.item_b])
        assert r.lift == pytest.approx(r.together * len(held) / (r.baskets_a * r.baskets_b))
