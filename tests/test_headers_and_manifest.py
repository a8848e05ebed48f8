"""Header collisions and every manifest status, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from orderlens.sources import headers


def test_header_collisions_are_flagged(spark):
    # Made-up manifest and export header for the test; the second header repeats one spelling.
    landing = spark.createDataFrame(
        [("a.csv", dt.datetime(2017, 1, 1), 1, "Order Id,order_id,Sales", "latin1", 10),
         ("b.csv", dt.datetime(2017, 1, 2), 1, None, "latin1", 10)],
        "source_file string, landed_at timestamp, declared_rows bigint, header_text string, encoding string, "
        "file_bytes bigint",
    )
    records = spark.createDataFrame([("c.csv", 0, "﻿Order Id,Sales"), ("c.csv", 1, "1,2")],
                                    "source_file string, record_no bigint, record_text string")
    got = {(r.position, r.raw_name): (r.column_name, r.n_headers, r.collides)
           for r in headers.normalize_headers(landing, records).collect()}
    assert got == {
        (1, "Order Id"): ("order_id", 1, True),
        (2, "order_id"): ("order_id", 1, True),
        (3, "Sales"): ("sales", 1, False),
        (1, "﻿Order Id"): ("order_id", 1, False),
        (2, "Sales"): ("sales", 1, False),
    }
