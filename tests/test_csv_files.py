"""Reading CSV export files: header names, Latin-1 text, quoting and strict field counts."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.csv_files import read_export_csv, read_export_csv_fixed


def _write(folder: str, name: str, text: str) -> str:
    path = Path(folder) / name
    path.write_bytes(text.encode("latin-1"))
    return str(path)


def test_header_names_latin1_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export for the test: an accented city, a quoted comma, doubled quotes, a line break, empties.
    text = (
        'Order Item Id,order date (DateOrders),Order City,Product Name,Order Zipcode\n'
        '7,1/5/2016 3:07,México,"Rod, ""Pro""",\n'
        '8,01/05/2016 03:07,"Two\nLines","",123\n'
    )
    df = read_export_csv(spark, _write(folder, "a.csv", text))
    assert df.columns == ["order_item_id", "order_date_dateorders", "order_city", "product_name", "order_zipcode"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("7", "1/5/2016 3:07", "México", 'Rod, "Pro"', None),
                    ("8", "01/05/2016 03:07", "Two\nLines", "", "123")]


def test_header_collision_raises(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with pytest.raises(ValueError, match="normalise"):
        read_export_csv(spark, _write(folder, "b.csv", "Order Id,order_id\n1,2\n"))


def test_fixed_load_reads_53_fields_and_fails_on_other_counts(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(RAW_COLUMNS)
    good = ",".join(str(i) for i in range(53))
    path = _write(folder, "c.csv", f"{header}\n{good}\n")
    df = read_export_csv_fixed(spark, path)
    assert df.columns == list(RAW_COLUMNS) and df.first()["shipping_mode"] == "52"
    bad_folder = tempfile.mkdtemp(prefix="csv-")
    bad = _write(bad_folder, "d.csv", f"{header}\n{good}\n{','.join(['x'] * 52)}\n")
    with pytest.raises(Exception):
        read_export_csv_fixed(spark, bad)
