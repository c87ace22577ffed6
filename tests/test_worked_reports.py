"""Reports on a small made-up folder of tables, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from test_geometry import box, multi, poly

from loadatlas.plans import block_group_demographics as bg
from loadatlas.plans import census_places as places
from loadatlas.plans import input_audits as audits
from loadatlas.plans import load_reports as reports
from loadatlas.plans import utility_territories as territories
from loadatlas.schema import ACS_CODES, HOURS

ONE, TWO = "010010001001", "020010001001"  # block groups in Alabama and Alaska
BOW_TIE = [(0, 40), (0.1, 40.1), (0.1, 40), (0, 40.1), (0, 40)]


def load_row(geoid, category, scenario, ports, hours, file="evolved_1/a.parquet", month=1):
    rest = [None if hours[0] is None else 0.0] * 22
    return (geoid, category, scenario, 2030, ports, *hours, *rest, file, dt.datetime(2026, month, 2))


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="loadatlas-case-")

    def table(name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")

    late = {"file": "evolved_1/late.parquet", "month": 7}
    table("load_curves", [
        load_row(ONE, "L1", "base", 10, [2.0, 4.0]), load_row(ONE, "L2", "base", 5, [2.0, 2.0]),
        load_row(ONE, "L2", "base", 1, [1.0, 0.0], **late), load_row(ONE, "L1", "high", 4, [6.0, 0.0], **late),
        load_row(TWO, "L1", "base", 2, [None, None]), load_row(ONE, "L1", "base", 10, [9.0, 9.0], "baseline/a.parquet")],
        "geoid string, charge_category string, scenario string, year long, ports long, "
        + ", ".join(f"{h} double" for h in HOURS) + ", source_file string, file_modified_at timestamp")
    table("place_crosswalk", [(ONE, "L1", "P", "AL", 1.0), (ONE, "L2", "P", "AL", 1.0), (TWO, "L1", "P", "AK", 1.0),
                              ("9", "L1", None, None, None), ("9", "L1", None, None, None)],
          "destination_bgrp string, charger_type string, place_name string, place_state string, weight double")
    table("utility_crosswalk", [(ONE, "L1", "U1", 0.5), (ONE, "L2", "U1", 1.0), (ONE, "L1", "u1", 0.5),
                                (TWO, "L1", None, 1.0)] + [("9", "L1", "U9", 0.5)] * 3,
          "destination_bgrp string, charger_type string, utility_name string, weight double")
    blank = [None] * (2 * len(ACS_CODES) - 1)
    table("acs_block_groups", [(ONE, "a", 22.0, *blank), (ONE, "a", 22.0, *blank), (TWO, "b", -666666666.0, *blank)],
          "GEOID string, NAME string, " + ", ".join(f"{c} double, {c[:-1]}M double" for c in ACS_CODES))
    table("states", [("AL", "01", "Alabama"), ("AK", "02", "Alaska")], "Abbreviation string, FIPS string, State_Name string")
    blank = [None] * (len(ACS_CODES) - 1)
    table("acs_places", [("P city, Alabama", "20000", *blank, "01", "00001"), ("Q city, Alaska", " 30000 ", *blank, "02", "00001"),
                         ("R town, Nowhere", "N/A", *blank, "99", "00001"), ("S city, Alabama", None, *blank, "01", "00002"),
                         ("T city, Alabama", "-666666666", *blank, "01", "00003")],
          "NAME string, " + ", ".join(f"{c} string" for c in ACS_CODES) + ", state string, place string")
    table("place_boundaries", [("0100001", "01", "AL", "25", 3_000_000, bytearray(poly(box(0, 40, 0.1)))),
                               ("0200001", "02", "AK", "25", 3_000_000, bytearray(poly(BOW_TIE))),
                               ("0100004", "01", "AL", "25", 3_000_000, None)],
          "GEOID string, STATEFP string, STUSPS string, LSAD string, ALAND long, geometry binary")
    big = box(0, 40, 0.1)
    table("service_territories", [
        (1, 1, "x", "U1", "AL", "A", 4, bytearray(poly(big, box(0.02, 40.02, 0.01)))),
        (2, 2, "x", "U1", None, "B", -9, bytearray(multi([big], [box(1, 40, 0.1)]))),
        (3, 3, "x", "U2", "AL", "A", 5, bytearray(multi([big], [BOW_TIE]))),
        (4, 4, "x", "U3", "AL", "A", 5, bytearray(poly(box(0, 40, 0.001)))),
        (5, 5, "x", None, "AL", "A", 5, bytearray(poly(big))), (6, 6, "x", "U4", "AL", "A", 5, None)],
        "OBJECTID long, ID long, LABEL string, NAME string, STATE string, TYPE string, CUSTOMERS long, geometry binary")
    return folder


def rows(df, *columns):
    """Rows as a sorted list of tuples, of some columns if named."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def expect(df, *wanted):
    assert rows(df) == sorted(wanted, key=str)


def test_coincident_peaks(spark, tables):
    expect(reports.utility_peak_by_scenario(spark, tables),  # two hours of U1 tie: the earlier counts
           ("U1", "base", 2030, 8.0, 4.0, 0), ("U1", "high", 2030, 3.0, 3.0, 0), ("u1", "base", 2030, 3.0, 2.0, 1),
           ("u1", "high", 2030, 3.0, 3.0, 0), (None, "base", 2030, None, None, None))
    expect(reports.state_coincident_peak(spark, tables), ("AL", "base", 2030, 11.0, 6.0, 1),
           ("AL", "high", 2030, 6.0, 6.0, 0), ("AK", "base", 2030, None, None, None))


def test_scenarios_and_late_files(spark, tables):
    expect(reports.scenario_difference_by_place(spark, tables),
           ("P", "L1", 2030, 6.0, 6.0, None, 0.0), ("P", "L2", 2030, 5.0, None, None, None))
    expect(reports.late_file_rollup_delta(spark, tables), ("P", "L1", "high", 2030, 6.0, None, 6.0, 4.0, None),
           ("P", "L2", "base", 2030, 5.0, 4.0, 1.0, 6.0, 5.0))


def test_load_per_resident_customer_and_type(spark, tables):
    expect(reports.block_group_load_with_demographics(spark, tables), (ONE, "base", 2030, 11.0, 16, 22.0, 0.5),
           (ONE, "high", 2030, 6.0, 4, 22.0, 6 / 22), (TWO, "base", 2030, None, 2, None, None))
    expect(reports.load_per_customer_by_utility(spark, tables), ("U1", "base", 2030, 8.0, 4, 2.0),
           ("U1", "high", 2030, 3.0, 4, 0.75), ("u1", "base", 2030, 3.0, None, None),
           ("u1", "high", 2030, 3.0, None, None), (None, "base", 2030, None, None, None))
    expect(reports.load_by_utility_type(spark, tables), *[(t, s, 2030, 1, kwh) for t in "AB" for s, kwh in (
        ("base", 8.0), ("high", 3.0))], (None, "base", 2030, 2, 3.0), (None, "high", 2030, 1, 3.0))


def test_audits(spark, tables):
    expect(audits.crosswalk_duplicates(spark, tables), ("place_crosswalk", "9", "L1", None, None, None, 2),
           ("utility_crosswalk", "9", "L1", "U9", None, 0.5, 3))
    found = {(r[0], r[1]): tuple(r)[2:] for r in audits.acs_sentinel_report(spark, tables).collect()}
    assert len(found) == 3 * len(ACS_CODES)
    assert found["acs_places", "B01003_001E"] == (5, 1, 1, 1)
    assert found["acs_block_groups", "B01003_001E"] == (3, 0, 0, 1)
    assert found["acs_block_groups", "B01003_001M"] == (3, 3, 0, 0)
    expect(audits.acs_state_coverage(spark, tables), ("01", True, 3, 2, 2), ("02", True, 1, 1, 1), ("99", False, 1, 0, 0))


def test_census_places(spark, tables):
    assert rows(places.place_boundaries_wgs84(spark, tables), "GEOID", "srid") == [
        ("0100001", 4326), ("0100004", 4326), ("0200001", 4326)]
    assert rows(places.attach_demographics(spark, tables), "GEOID", "NAME", "total_pop", "place") == [
        ("0100001", "P", 20000.0, "00001"), ("0200001", "Q", 30000.0, "00001")]
    expect(places.census_place_rejects(spark, tables), ("0200001", "AK", "02", "Q"))
    expect(places.ports_per_capita_by_place(spark, tables), ("P", "AL", "base", 2030, 16.0, 20000.0, 0.8),
           ("P", "AL", "high", 2030, 4.0, 20000.0, 0.2))
    expect(places.load_density_by_place(spark, tables), ("P", "AL", "base", 2030, 11.0, 3.0, 11 / 3),
           ("P", "AL", "high", 2030, 6.0, 3.0, 2.0))


def test_territories(spark, tables):
    expect(territories.decode_territories(spark, tables), (1, "U1", "Polygon", 1, 2, 10, 4326),
           *[(i, f"U{i - 1}", "MultiPolygon", 2, 2, 10, 4326) for i in (2, 3)], (4, "U3", "Polygon", 1, 1, 5, 4326),
           (5, None, "Polygon", 1, 1, 5, 4326), (6, "U4", None, None, None, None, 4326))
    large = territories.filter_territories_by_area(spark, tables)
    assert "LABEL" not in large.columns and rows(large, "OBJECTID") == [(1,), (2,), (3,), (5,)]
    expect(territories.distinct_large_utilities(spark, tables), ("U1",), ("U2",))
    assert rows(territories.territory_state_summary(spark, tables), "STATE", "utilities", "polygons") == [
        ("AL", 1, 1), ("No_State", 1, 2)]
    chosen = territories.select_territories_by_utility(spark, tables, ["U1", "U1", "u2"])
    assert rows(chosen, "OBJECTID") == [(1,), (2,)]
    assert rows(territories.select_territories_by_utility(spark, tables), "OBJECTID") == [(3,)]
    with pytest.raises(ValueError):
        territories.select_territories_by_utility(spark, tables, [])


def test_demographics_follow_the_crosswalk(spark, tables):
    got = bg.demographics_by_place_via_crosswalk(spark, tables)  # a repeated block group counts once
    assert rows(got, "place_name", "place_state", "total_pop", "unemployed") == [("P", "AL", 22.0, None)]
