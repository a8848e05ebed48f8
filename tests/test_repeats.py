"""Rows that are alone with their key are told from the others without being shuffled or sorted."""

from __future__ import annotations

import pytest

from orderlens.operators.clean import dedup_latest
from orderlens.operators.joins import MAX_BROADCAST_BYTES_CONF, MAX_BROADCAST_ROWS_CONF
from orderlens.operators.repeats import split_repeats
from orderlens.schema import LINEAGE_COLUMNS, RAW_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few", [True, False])
def test_split_repeats(spark, few):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d"), (3, None), (4, "x"), (4, "y")]
    df = spark.createDataFrame(rows, "k int, v string")
    if not few:
        spark.conf.set(MAX_BROADCAST_BYTES_CONF, "1")
        spark.conf.set(MAX_BROADCAST_ROWS_CONF, "1")
    try:
        alone, others = split_repeats(df, "k")
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_CONF)
        spark.conf.unset(MAX_BROADCAST_ROWS_CONF)
    assert {tuple(r) for r in alone.collect()} == {(1, "a"), (3, None)}
    assert sorted(map(str, map(tuple, others.collect()))) == sorted(str(r) for r in rows if r[0] in (2, None, 4))
    for part in (alone, others):
        assert ("BroadcastHashJoin" if few else "ShuffledHashJoin") in _plan(part)
        assert "Sort" not in _plan(part).replace("SortAggregate", "")


def test_lines_that_landed_once_are_not_shuffled(spark):
    columns = [*RAW_COLUMNS, *LINEAGE_COLUMNS]
    df = spark.range(100).selectExpr(*[f"cast(id % 90 as string) as {c}" for c in columns])
    best = dedup_latest(df)
    assert best.count() == 90
    once, resent = _plan(best).split("WindowGroupLimit", 1)[0], _plan(best)
    assert "LeftAnti" in once and "Exchange hashpartitioning" not in once.split("LeftAnti")[0]
    assert resent.count("Exchange hashpartitioning") == 1
