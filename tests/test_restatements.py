"""Monthly reports against clean lines built anew from what had landed by the end of each month."""

from __future__ import annotations

import duckdb
import pytest

from orderlens import jobs
from orderlens.plans.oracle import SILVER_CTE
from tests.compare import assert_same, spark_rows


def reports_one_by_one(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE landed AS SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS report FROM read_parquet('{folder}/order_lines.parquet')")
    before, rows = {}, []
    for (report,) in con.execute("SELECT DISTINCT report FROM landed ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW order_lines AS SELECT * EXCLUDE (report) FROM landed WHERE report <= DATE '{report}'")
        lines = con.execute(f"WITH {SILVER_CTE} SELECT year(order_date), month(order_date), order_item_id, sales FROM silver").fetchall()
        now = {}
        for year, month, item, sales in lines:
            now.setdefault((year, month), {})[item] = sales
        for at in now.keys() | before.keys():
            new, old = now.get(at, {}), before.get(at, {})
            added = sum(new[i] for i in new.keys() - old.keys())
            removed = sum(old[i] for i in old.keys() - new.keys())
            revised = sum(new[i] - old[i] for i in new.keys() & old.keys())
            rows.append((report, *at, len(new), sum(new.values()), added, removed, revised))
        before = now
    return rows


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_report_equals_one_built_from_scratch(spark, data_dir, sample):
    folder = str(data_dir / sample)
    found = spark_rows(jobs.sales_restatements(spark, folder))
    assert found
    assert_same(found, reports_one_by_one(folder), sample)
