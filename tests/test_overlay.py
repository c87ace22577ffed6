"""Overlay of places and territories, on made-up shapes whose areas are known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_geometry import box, multi, poly

from loadatlas.functions import geometry as G
from loadatlas.operators import overlay
from loadatlas.plans.boundary_overlap import overlay_places


def pieces(rings, cell):
    return {(x, y): e for x, y, e in overlay.cut_polygon([np.array(r, float) for r in rings], cell)}


def area(a, b, cell):
    """Shared area of two lists of polygons over all cells."""
    def cells(polygons):
        out = {}
        for rings in polygons:
            for key, edges in pieces(rings, cell).items():
                out[key] = out.get(key, b"") + edges
        return out
    a, b = cells(a), cells(b)
    return sum(overlay.shared_area(a[k], b[k]) for k in a.keys() & b.keys())


@pytest.mark.parametrize("cell", [1.0, 2.5, 3.0, 100.0])
def test_areas_in_closed_form(cell):
    square = [box(0, 0, 10)]
    diamond = [[(5, -5), (15, 5), (5, 15), (-5, 5), (5, -5)]]
    assert area([square], [[box(5, 5, 10)]], cell) == pytest.approx(25)
    assert area([square], [[box(10, 0, 5)]], cell) == 0
    assert area([square], [diamond], cell) == pytest.approx(100)
    assert area([square], [[[(0, 0), (10, 10), (0, 10), (0, 0)]]], cell) == pytest.approx(50)
    assert area([[box(0, 0, 10), box(2, 2, 4)]], [[box(1, 1, 4)]], cell) == pytest.approx(16 - 9)
    assert area([square], [[box(5, 5, 10)], [box(5, 5, 10)], [box(4, 4, 2)]], cell) == pytest.approx(25 + 3)
    assert area([[square[0][::-1]]], [[box(-5, -5, 30)[::-1], box(1, 1, 2)]], cell) == pytest.approx(96)


def test_random_rectangles_with_holes_match_counting(monkeypatch):
    monkeypatch.setattr(overlay, "BLOCK_PAIRS", 50)  # several blocks of strips even here
    rng = np.random.default_rng(3)

    def some(n):
        """Polygons, and the unit squares they cover on a 24 by 24 board."""
        board, polygons = np.zeros((24, 24), bool), []
        for _ in range(n):
            x, y, size = rng.integers(0, 12, 2).tolist() + [int(rng.integers(4, 12))]
            own = np.zeros_like(board)
            own[x:x + size, y:y + size] = True
            own[x + 1:x + 3, y + 1:y + 3] = False
            board |= own
            polygons.append([box(x, y, size), box(x + 1, y + 1, 2)])
        return polygons, board

    turn = np.array([[0.8, 0.6], [-0.6, 0.8]])  # a rotation, so that edges are slanted
    for _ in range(20):
        (a, on_a), (b, on_b) = some(3), some(4)
        tilted = [[[np.array(r) @ turn for r in p] for p in s] for s in (a, b)]
        assert area(*tilted, 5.0) == pytest.approx((on_a & on_b).sum(), abs=1e-6)


def test_places_and_territories(spark):
    size = 0.25  # degrees: several grid cells
    places = spark.createDataFrame([
        ("whole", bytearray(poly(box(-100, 40, size)))), ("two parts", bytearray(multi([box(-99, 40, size)], [box(-98, 40, size)]))),
        ("alone", bytearray(poly(box(-90, 30, size)))), ("missing", None),
        ("bow tie", bytearray(poly([(-100, 40), (-99, 41), (-99, 40), (-100, 41), (-100, 40)])))],
        "GEOID string, geometry binary")
    territories = spark.createDataFrame([
        (1, "A", bytearray(poly(box(-100, 40, size)))), (2, "A", bytearray(poly(box(-100, 40, size)))),
        (3, "B", bytearray(multi([box(-98, 40, size)], [[(-99, 40), (-98.5, 41), (-98.5, 40), (-99, 41), (-99, 40)]]))),
        (4, None, bytearray(poly(box(-90, 30, size)))), (5, "C", None)], "OBJECTID long, NAME string, geometry binary")
    result, left_out = overlay_places(places, territories)
    rows = {(r.GEOID, r.utility_name): r for r in result.collect()}
    assert set(rows) == {("whole", "A"), ("two parts", "B"), ("alone", None)}
    decoded = places.where("GEOID = 'whole'").select(G.decode_wkb("geometry")["polygons"].alias("p"))
    whole = decoded.select(G.equal_area_m2(F.col("p"))).first()[0]
    assert rows["whole", "A"].overlap_m2 == pytest.approx(whole, rel=1e-9)
    assert rows["whole", "A"].place_share == pytest.approx(1)
    assert rows["two parts", "B"].place_share == pytest.approx(0.5, rel=1e-3)
    assert (rows["alone", None].overlap_m2, rows["alone", None].place_share) == (0, 0)
    assert {tuple(r) for r in left_out.collect()} == {("place", "missing", None), ("place", "bow tie", None),
                                                      ("territory", "3", 1)}


def test_cells_meet_without_a_broadcast(spark):
    square = spark.createDataFrame([(1, 0, 0, [pieces([box(0, 0, 4)], 10)[0, 0]])],
                                   "k int, cell_x int, cell_y int, edges array<binary>")
    shared = overlay.overlap_areas(square.toDF("a", "cell_x", "cell_y", "a_edges").limit(1),
                                   square.toDF("b", "cell_x", "cell_y", "b_edges").limit(1))
    assert "BroadcastHashJoin" not in shared._jdf.queryExecution().executedPlan().toString()
    assert shared.first()["overlap_m2"] == pytest.approx(16)
