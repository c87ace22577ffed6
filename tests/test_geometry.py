"""Boundary geometry: WKB round trips, areas, WKT text, validity and the gates."""

from __future__ import annotations

import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadatlas.functions import geometry as G
from loadatlas.operators import boundaries as B
from loadatlas.operators import validity as V
from loadatlas.plans import census_places, utility_territories


def poly(*rings):
    return G.polygon_wkb([np.array(r, dtype=float) for r in rings])


def multi(*polys):
    return struct.pack("<BII", 1, 6, len(polys)) + b"".join(poly(*p) for p in polys)


def box(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


SQ = box(0, 0, 4)
VALIDITY_CASES = [
    ("repeated_vertex", poly([(0, 0), (4, 0), (4, 0), (4, 4), (0, 4), (0, 0)]), True),
    ("bow_tie", poly([(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]), False),
    ("hole_outside", poly(SQ, [(5, 5), (6, 5), (6, 6), (5, 5)]), False),
    ("hole_touches_once", poly(SQ, [(0, 2), (2, 1), (2, 3), (0, 2)]), True),
    ("hole_splits_interior", poly(SQ, [(0, 2), (2, 1), (4, 2), (2, 3), (0, 2)]), False),
    ("shared_corner", multi([box(0, 0, 1)], [box(1, 1, 1)]), True),
    ("shared_edge", multi([box(0, 0, 1)], [box(1, 0, 1)]), False),
    ("hole_inside", poly(SQ, box(1, 1, 1)), True),
    ("nested_holes", poly(SQ, box(1, 1, 2), box(1.5, 1.5, 0.5)), False),
    ("part_inside_part", multi([SQ], [box(1, 1, 1)]), False),
    ("part_inside_hole", multi([SQ, box(1, 1, 2)], [box(1.5, 1.5, 0.5)]), True),
    ("crossing_parts", multi([SQ], [box(2, 2, 4)]), False),
    ("not_closed", poly([(0, 0), (4, 0), (4, 4), (0, 4)]), False),
    ("too_few_points", poly([(0, 0), (4, 0), (0, 0)]), False),
    ("spike", poly([(0, 0), (4, 0), (4, 4), (4, 6), (4, 4), (0, 4), (0, 0)]), False),
    ("self_touching_ring", poly([(0, 0), (4, 0), (4, 4), (2, 0), (0, 4), (0, 0)]), False),
    ("touch_cycle_of_two_holes", poly(box(0, 0, 10), [(0, 5), (3, 4), (3, 6), (0, 5)],
                                      [(3, 6), (5, 5), (3, 4), (2, 5), (3, 6)]), False),
    ("not_finite", poly([(0, 0), (4, 0), (float("nan"), 4), (0, 4), (0, 0)]), False),
    ("hole_at_infinity", poly(SQ, [(float("-inf"), 1), (2, 1), (2, 2), (float("-inf"), 1)]), False),
    ("inscribed_part", multi([SQ], [[(2, 0), (4, 2), (2, 4), (0, 2), (2, 0)]]), False),
    ("chain_of_touching_holes", poly(box(0, 0, 40), *[
        [(i, 5), (i + 1, 4), (i + 2, 5), (i + 1, 6), (i, 5)] for i in range(2, 36, 2)]), True),
    ("chain_from_side_to_side", poly(box(0, 0, 40), *[
        [(i, 5), (i + 1, 4), (i + 2, 5), (i + 1, 6), (i, 5)] for i in range(0, 40, 2)]), False),
    ("parts_touching_at_vertices_and_middles", multi(
        [[(0, 0), (2, -1), (4, 0), (6, -1), (8, 0), (8, 2.5), (6, 4), (6, 6.5), (4, 8), (2, 6.5), (2, 4), (0, 2.5),
          (0, 0)]], [[(0, 0), (8, 0), (4, 8), (0, 0)]]), False),
    ("parts_side_by_side_at_points", multi(
        [[(0, 0), (8, 0), (8, -4), (0, -4), (0, 0)]],
        [[(0, 4), (2, 0), (3, 4), (4, 0), (5, 4), (6, 0), (8, 4), (0, 4)]]), False),
    ("teeth_on_a_side", multi(
        [[(0, 0), (8, 0), (8, -4), (0, -4), (0, 0)]],
        [[(0, 5), (2, 0), (3, 4), (4, 0), (5, 4), (6, 0), (8, 5), (0, 5)]]), True),
    ("comb", poly([(0, -1), *[(i / 400, (i // 2) % 2 * 3.0) for i in range(1, 4000)], (10, -1), (0, -1)]), True),
    ("missing", None, False),
]


def test_wkb_round_trip_and_structure(spark):
    big_endian = struct.pack(">BII", 0, 3, 1) + struct.pack(">I", 5) + b"".join(
        struct.pack(">dd", x, y) for x, y in box(1, 2, 3))
    rows = [("le", multi([SQ, box(1, 1, 1)], [box(10, 10, 1)])), ("be", big_endian),
            ("null", None)]
    df = B.decode(spark.createDataFrame(rows, "k string, geometry binary"))
    got = {r["k"]: r for r in df.collect()}
    assert got["le"]["geom_type"] == "MultiPolygon" and len(got["le"]["polygons"]) == 2
    assert got["be"]["geom_type"] == "Polygon"
    assert [(p["x"], p["y"]) for p in got["be"]["polygons"][0][0]] == box(1, 2, 3)
    assert got["null"]["polygons"] is None
    parts = B.explode_parts(df.where("k = 'le'")).select(
        "part_index", G.encode_polygon_wkb(F.col("part")).alias("wkb")).collect()
    assert [r["wkb"] for r in parts] == [poly(SQ, box(1, 1, 1)), poly(box(10, 10, 1))]


def test_equal_area_of_small_boxes(spark):
    rows = [("small", poly(box(-122.0, 37.0, 0.01))), ("large", poly(box(-122.0, 38.0, 0.02))),
            ("island", multi([box(-122.0, 37.0, 0.01)], [box(-122.0, 38.0, 0.02)])),
            ("holed", poly(box(-122.0, 38.0, 0.02), box(-121.998, 38.002, 0.016)))]
    df = B.with_equal_area(B.decode(spark.createDataFrame(rows, "k string, geometry binary")))
    area = {r["k"]: r["area_m2"] for r in df.collect()}
    assert area["small"] == pytest.approx(987_392, rel=2e-3)
    assert area["large"] == pytest.approx(3_896_749, rel=2e-3)
    assert area["island"] == pytest.approx(area["small"] + area["large"], rel=1e-12)
    assert area["holed"] < 2_220_000 < area["large"]


def test_wkt_text(spark):
    rows = [("p", poly([(-122.0, 37.5), (-121.1234564, 37.5), (-121.5, 38.0000001),
                        (-122.0, 37.5)])),
            ("m", multi([box(1, 2, 1)]))]
    df = B.decode(spark.createDataFrame(rows, "k string, geometry binary"))
    got = {r["k"]: r["w"] for r in df.select(
        "k", G.geometry_wkt(F.col("geom_type"), F.col("polygons")).alias("w")).collect()}
    assert got["p"] == "POLYGON ((-122 37.5, -121.123456 37.5, -121.5 38, -122 37.5))"
    assert got["m"] == "MULTIPOLYGON (((1 2, 2 2, 2 3, 1 3, 1 2)))"
    nums = [float(v) for v in re.findall(r"-?[0-9.]+", got["p"])]
    assert abs(nums[2] - (-121.1234564)) <= 5e-7


def test_validity_cases(spark):
    df = spark.createDataFrame([(n, g) for n, g, _ in VALIDITY_CASES], "name string, geometry binary")
    got = {r["name"]: r["is_valid"] for r in B.whole_validity(B.decode(df), ["name"]).collect()}
    assert got == {n: v for n, _, v in VALIDITY_CASES}


def test_part_validity_ignores_overlap_between_parts(spark):
    df = spark.createDataFrame([("o", multi([SQ], [box(2, 2, 4)]))], "name string, geometry binary")
    parts = B.explode_parts(B.decode(df))
    assert [r["is_valid"] for r in B.part_validity(parts, ["name", "part_index"]).collect()] == \
        [True, True]


def test_long_diagonal_segments_and_dense_rings(spark):
    # A square whose sides are single long segments, plus a ring of many short
    # steps crossing one long diagonal: both need every grid cell on the line.
    steps = [(i * 0.01, 0.0) for i in range(201)] + [(2.0, 2.0), (0.0, 0.0)]
    zig = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0)] + [(2.0 - i * 0.01, 2.0 - (i % 2) * 0.001)
                                                  for i in range(1, 200)] + [(0.0, 2.0), (1.0, -1.0),
                                                                             (0.0, 0.0)]
    df = spark.createDataFrame([("steps", poly(steps)), ("zig", poly(zig))],
                               "name string, geometry binary")
    got = {r["name"]: r["is_valid"] for r in B.whole_validity(B.decode(df), ["name"]).collect()}
    assert got == {"steps": True, "zig": False}


def test_territory_gate_is_all_or_nothing(spark, sf_dir):
    report = utility_territories.invalid_utility_report(spark, sf_dir).toPandas()
    kept = utility_territories.utility_territories(spark, sf_dir).toPandas()
    skipped = set(report.loc[report["skipped"], "NAME"])
    assert not skipped & set(kept["NAME"])
    assert kept["is_valid"].all()
    assert set(kept["NAME"]) == set(report.loc[~report["skipped"], "NAME"])
    assert kept["STATE"].notna().all()
    rejects = utility_territories.utility_rejects(spark, sf_dir).toPandas()
    assert set(rejects["NAME"]) == skipped


def test_census_gate_drops_whole_states(spark, sf_dir):
    places = census_places.census_places(spark, sf_dir).toPandas()
    report = census_places.invalid_place_state_report(spark, sf_dir).toPandas()
    skipped = set(report.loc[report["skipped"], "state_fips"])
    assert not skipped & set(places["state_fips"])
    assert places["is_valid"].all()
    assert set(places["state_fips"]) == set(report.loc[~report["skipped"], "state_fips"])


def test_segments_of_a_small_file_are_not_broadcast(spark, workdir):
    spark.createDataFrame([(1, poly(SQ, box(1, 1, 1)))], "id int, geometry binary").write.parquet(f"{workdir}/g")
    rings = V.rings_of(V.with_grid(B.decode(spark.read.parquet(f"{workdir}/g"))), ["id"])
    segments = V.segments_of(rings, ["id"])
    contacts = V._contacts(V._strips(V._cells(segments), ["id"]), ["id"])
    outside = V._containment(rings, segments, contacts, ["id"])
    assert "BroadcastHashJoin [id" not in contacts._jdf.queryExecution().executedPlan().toString()
    assert "band" not in "".join(line for line in outside._jdf.queryExecution().executedPlan().toString().splitlines()
                                 if "BroadcastHashJoin" in line)
    assert outside.count() == 0
