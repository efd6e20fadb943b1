"""CSV sources: quoting, missing-value text and file order."""

from __future__ import annotations

import os
import tempfile

from accessgap.sources.tables import read_area_attributes, read_retailers


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_attribute_csv_quotes_and_null(spark):
    # Made-up rows in the attribute file's layout.
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "atlas.csv", 'CensusTract,County,POP2010\n6001000100,"a ""b"", c",NULL\n6001000200,x,42\n')
    rows = read_area_attributes(spark, folder).orderBy("censustract").collect()
    assert [(r.censustract, r.county, r.pop2010) for r in rows] == [
        ("6001000100", 'a "b", c', None), ("6001000200", "x", "42")]


def test_retailer_rows_numbered_in_file_order(spark):
    # Made-up retailer rows spread over three files.
    folder = tempfile.mkdtemp(prefix="csv-")
    names = []
    for i in range(3):
        lines = ["Store_Name,Store_Type,Latitude"]
        for j in range(50):
            n = f"s{i}-{j:03d}"
            names.append(n)
            lines.append(f"{n},Supermarket,{'' if j % 7 == 0 else 'NULL' if j % 11 == 0 else '37.5'}")
        _write(folder, f"part-{i}.csv", "\n".join(lines) + "\n")
    rows = read_retailers(spark, folder).orderBy("record_id").collect()
    assert [r.record_id for r in rows] == list(range(1, 151))
    assert [r.store_name for r in rows] == names
    assert all(r.latitude is None for r in rows if r.store_name.endswith(("000", "007", "011")))
