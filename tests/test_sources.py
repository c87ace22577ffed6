"""Readers for delivered ACS replies and long-form block-group estimates."""

from __future__ import annotations

import json
import os

from loadatlas.operators.census import drop_margin_columns
from loadatlas.schema import ACS_CODES
from loadatlas.sources.census import block_groups_from_long, read_acs_replies


def test_read_replies(spark, workdir):
    # Made-up replies in the service's layout: header first, then rows of strings.
    header = ["NAME", "B01003_001E", "state", "place"]
    for state, rows in [("01", [["A city, One", "12000", "01", "00001"],
                               ["B CDP, One", "N/A", "01", "00002"]]),
                        ("02", [["C town, Two", "900", "02", "00003"]]),
                        ("03", [])]:
        with open(os.path.join(workdir, f"reply_{state}.json"), "w") as fh:
            json.dump([header] + rows, fh)
    got = read_acs_replies(spark, workdir, ["NAME", "B01003_001E", "B23025_005E", "state", "place"])
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("A city, One", "12000", None, "01", "00001"),
                    ("B CDP, One", "N/A", None, "01", "00002"),
                    ("C town, Two", "900", None, "02", "00003")]


def test_long_to_wide_and_margins(spark):
    rows = [("010010000001", "Block Group 1", "B01003_001E", 10.0, 2.0),
            ("010010000001", "Block Group 1", "B23025_005E", 3.0, 1.0),
            ("010010000002", "Block Group 2", "B01003_001E", 20.0, None)]
    long = spark.createDataFrame(rows, "GEOID string, NAME string, variable string, "
                                       "estimate double, moe double")
    wide = block_groups_from_long(long)
    assert wide.columns == ["GEOID", "NAME"] + [c for code in ACS_CODES
                                                for c in (code, code[:-1] + "M")]
    got = {r["GEOID"]: r for r in wide.collect()}
    assert got["010010000001"]["B01003_001E"] == 10.0
    assert got["010010000001"]["B23025_005M"] == 1.0
    assert got["010010000002"]["B23025_005E"] is None
    est = drop_margin_columns(wide)
    assert est.columns == ["GEOID", "NAME"] + ACS_CODES


def test_geoparquet_srid(spark, workdir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from loadatlas.sources.geoparquet import stored_srid

    table = pa.table({"geometry": pa.array([b""], pa.binary())})
    plain = os.path.join(workdir, "plain.parquet")
    pq.write_table(table, plain)
    assert stored_srid(spark, plain) is None
    for crs, want in [(None, 4326), ({"id": {"authority": "EPSG", "code": 4269}}, 4269)]:
        geo = {"version": "1.0.0", "primary_column": "geometry",
               "columns": {"geometry": {"encoding": "WKB", "geometry_types": [], "crs": crs}}}
        if crs is None:
            del geo["columns"]["geometry"]["crs"]
        path = os.path.join(workdir, f"geo_{want}.parquet")
        pq.write_table(table.replace_schema_metadata({"geo": json.dumps(geo)}), path)
        assert stored_srid(spark, path) == want
