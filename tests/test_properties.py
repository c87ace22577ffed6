"""Properties of the roll-up and the boundary steps on generated inputs."""

from __future__ import annotations

import struct

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadatlas.functions.geometry import polygon_wkb
from loadatlas.operators import boundaries as B
from loadatlas.operators.apportion import rollup
from loadatlas.schema import HOURS

LOAD_SCHEMA = ("geoid string, charge_category string, scenario string, year long, ports long, "
               + ", ".join(f"{h} double" for h in HOURS))
XW_SCHEMA = "destination_bgrp string, charger_type string, place_name string, " \
            "place_state string, weight double"
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

loads = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["L1", "L2"]),
                           st.sampled_from(["base", "high"]), st.integers(0, 50),
                           st.lists(st.integers(0, 400), min_size=24, max_size=24)),
                 min_size=1, max_size=30)
# Eighths are exact in binary, so sums do not depend on order.
splits = st.lists(st.integers(1, 8), min_size=1, max_size=3)


def _frames(spark, load_rows, split):
    load = spark.createDataFrame(
        [(g, c, s, 2025, p, *[float(v) for v in hours]) for g, c, s, p, hours in load_rows],
        LOAD_SCHEMA)
    total = sum(split)
    xw = [(g, c, f"P{i}", "S", part / total) for g in "ABC" for c in ("L1", "L2")
          for i, part in enumerate(split)]
    return load, spark.createDataFrame(xw, XW_SCHEMA)


@SETTINGS
@given(load_rows=loads, split=st.just([1, 3, 4]))
def test_load_is_conserved_when_weights_sum_to_one(spark, load_rows, split):
    load, xw = _frames(spark, load_rows, split)
    out = rollup(load, xw, "place_name").groupBy("charge_category", "scenario") \
        .agg(*[F.sum(h).alias(h) for h in HOURS]).collect()
    raw = load.groupBy("charge_category", "scenario").agg(*[F.sum(h).alias(h) for h in HOURS])
    want = {(r[0], r[1]): [r[h] for h in HOURS] for r in raw.collect()}
    got = {(r[0], r[1]): [r[h] for h in HOURS] for r in out}
    assert got == want


@SETTINGS
@given(load_rows=loads, split=splits)
def test_decimal_ports_do_not_depend_on_partitioning(spark, load_rows, split):
    load, xw = _frames(spark, load_rows, split)
    one = rollup(load.repartition(1), xw, "place_name", decimal_ports=True).collect()
    many = rollup(load.repartition(7, "ports"), xw, "place_name", decimal_ports=True).collect()
    assert [r["ports"] for r in one] == [r["ports"] for r in many]


def _box(x, y, s):
    return np.array([(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)], dtype=float)


def _multi(parts):
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(polygon_wkb([p]) for p in parts)


@SETTINGS
@given(cells=st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=6))
def test_part_areas_add_up_to_the_whole(spark, cells):
    parts = [_box(-100 + 0.02 * i, 40 + 0.02 * j, 0.015) for i, j in sorted(cells)]
    df = B.decode(spark.createDataFrame([("g", _multi(parts))], "k string, geometry binary"))
    whole = B.with_equal_area(df).first()["area_m2"]
    each = B.with_equal_area(B.explode_parts(df).withColumn("polygons", F.array("part"))) \
        .agg(F.sum("area_m2")).first()[0]
    assert abs(whole - each) <= 1e-9 * whole


@SETTINGS
@given(groups=st.lists(st.lists(st.booleans(), min_size=1, max_size=4), min_size=1, max_size=5))
def test_gate_keeps_or_drops_whole_groups(spark, groups):
    bow_tie = np.array([(0, 0), (1, 1), (1, 0), (0, 1), (0, 0)], dtype=float)
    rows = [(f"U{g}", f"{g}-{i}", polygon_wkb([_box(i * 2, 0, 1) if ok else bow_tie + i * 2]))
            for g, flags in enumerate(groups) for i, ok in enumerate(flags)]
    df = B.decode(spark.createDataFrame(rows, "NAME string, id string, geometry binary"))
    checked = df.select("NAME", "id").join(B.whole_validity(df, ["id"]), "id")
    kept = {r["NAME"] for r in B.drop_groups_with_invalid(checked, ["NAME"]).collect()}
    assert kept == {f"U{g}" for g, flags in enumerate(groups) if all(flags)}
