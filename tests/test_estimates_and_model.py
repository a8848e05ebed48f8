"""Queries without reference SQL: checked against exact counts, a plain sort and held-out accuracy."""

from __future__ import annotations

import pyarrow.parquet as pq

from orderlens import jobs


def test_preview_rows_are_the_first_in_landing_order(spark, sf001):
    rows = pq.read_table(f"{sf001}/order_lines.parquet").to_pylist()
    cols = ["order_id", "order_date_dateorders", "category_name", "customer_segment", "order_region", "sales",
            "late_delivery_risk"]

    def key(r):
        item = r["order_item_id"]
        return (r["landed_at"], r["source_file"], item is None, (item or "").encode())

    ordered = sorted(rows, key=key)
    cut = key(ordered[4])
    allowed = {tuple(r[c] for c in cols) for r in ordered if key(r) <= cut}
    got = [tuple(r) for r in jobs.preview_rows(spark, sf001).collect()]
    assert len(got) == 5 and set(got) <= allowed
    assert [tuple(r[c] for c in cols) for r in ordered[:5] if key(r) < cut] == got[: sum(key(r) < cut for r in ordered[:5])]


def test_approx_distinct_values_are_close_to_exact(spark, sf001):
    table = pq.read_table(f"{sf001}/order_lines.parquet")
    got = {r.column_name: r.value for r in jobs.approx_distinct_values(spark, sf001).collect()}
    assert set(got) == set(table.column_names)
    for name in table.column_names:
        exact = len({v for v in table.column(name).to_pylist() if v is not None})
        bound = 10 if exact < 200 else 0.05 * exact
        assert abs(got[name] - exact) <= bound, (name, got[name], exact)


def test_approx_total_orders_close_to_exact(spark, sf001):
    exact = {r.market: r.value for r in jobs.total_orders(spark, sf001).collect()}
    approx = {r.market: r.value for r in jobs.approx_total_orders(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for market, n in exact.items():
        assert abs(approx[market] - n) <= (0.05 * n if n >= 1000 else 50), market


def test_measure_parity_agrees_everywhere_the_query_has_a_region(spark, sf001):
    rows = jobs.measure_parity(spark, sf001).collect()
    with_query = [r for r in rows if r.query_value is not None]
    assert with_query and all(r.matches for r in with_query)
