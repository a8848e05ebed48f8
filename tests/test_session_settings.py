"""Results do not depend on the session's time zone, ANSI mode or shuffle partition count."""

from __future__ import annotations

from orderlens.plans import analysis
from orderlens.plans.gold import build_star
from orderlens.plans.silver import silver_orders
from orderlens.sources.tables import read_table
from orderlens.sources.text_layer import land_as_text
from tests.compare import assert_same, spark_rows


def _results(spark, folder):
    lines = read_table(spark, folder, "order_lines")
    clean = silver_orders(lines)
    star = build_star(clean)
    return {
        "silver": spark_rows(clean),
        "fact": spark_rows(star.fact_sales),
        "dim_date": spark_rows(star.dim_date),
        "region_on_time": spark_rows(analysis.region_on_time(star)),
        "segment_value": spark_rows(analysis.segment_value(star)),
        "land_as_text": spark_rows(land_as_text(read_table(spark, folder, "landing_files"))),
    }


def test_same_results_under_other_session_settings(spark, sf0001):
    baseline = _results(spark, sf0001)
    keys = ["spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.shuffle.partitions"]
    prior = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _results(spark, sf0001)
    finally:
        for k, v in prior.items():
            spark.conf.set(k, v)
    for name in baseline:
        assert_same(other[name], baseline[name], name)
