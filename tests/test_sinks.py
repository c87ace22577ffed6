"""Job outputs: written tables, replaced on rerun, with the expected layout."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_geometry import box, multi, poly

from loadatlas.functions.geometry import parse_wkb
from loadatlas.functions.text import is_block_group_id
from loadatlas.plans import block_group_demographics, census_places, input_audits, utility_territories
from loadatlas.schema import HOURS
from loadatlas.sources.load_curves import scan_load_curve_folders
from loadatlas.sources.geoparquet import stored_srid, write_geoparquet


def test_census_places_output(spark, sf_dir, workdir):
    for _ in range(2):  # a rerun replaces the earlier output
        out = census_places.run_census_places(spark, sf_dir, workdir)
    path = os.path.join(workdir, census_places.OUTPUT_NAME)
    written = spark.read.parquet(path)
    assert written.count() == census_places.census_places(spark, sf_dir).count()
    assert {r["srid"] for r in written.select("srid").distinct().collect()} <= {4326}
    assert dict(written.dtypes)["geometry"] == "binary"
    assert set(out) == {"result", "rejects", "duplicate_names"}
    assert out["duplicate_names"].count() == 51


def test_territory_output_and_rejects(spark, sf_dir, workdir):
    rejects = utility_territories.run_utility_territories(spark, sf_dir, workdir)
    written = spark.read.parquet(os.path.join(workdir, utility_territories.OUTPUT_NAME))
    assert written.columns == utility_territories.ATTRIBUTES + ["is_valid", "boundary_wkt"]
    assert written.where(~F.col("is_valid")).count() == 0
    assert rejects.where(~F.col("skipped")).count() == 0
    assert not {r["NAME"] for r in rejects.collect()} & \
        {r["NAME"] for r in written.select("NAME").distinct().collect()}


def test_quarantine(spark, sf_dir, workdir):
    quarantine, clean = os.path.join(workdir, "quarantine"), os.path.join(workdir, "clean")
    counts = input_audits.run_load_validation(spark, sf_dir, quarantine, clean)
    flagged = spark.read.parquet(quarantine)
    kept = spark.read.parquet(clean)
    total = spark.read.parquet(os.path.join(sf_dir, "load_curves.parquet")).count()
    assert flagged.count() + kept.count() == total
    assert flagged.where(F.size("issues") == 0).count() == 0
    assert "issues" not in kept.columns
    assert counts.agg(F.sum("rows")).first()[0] >= flagged.count()


def test_state_outputs_are_replaced_one_by_one(spark, workdir):
    rows = [("010010001001", "AL"), ("010010001002", "AL"), ("020010001001", "AK")]
    df = spark.createDataFrame(rows, "GEOID string, state_abbr string").repartition(2)
    block_group_demographics.write_by_state(df, workdir)
    block_group_demographics.write_by_state(df.limit(0).union(df.where("GEOID = '010010001001'")), workdir)
    assert sorted(os.listdir(workdir)) == ["AK_BGs", "AL_BGs"]
    assert [spark.read.parquet(os.path.join(workdir, f)).count() for f in ("AK_BGs", "AL_BGs")] == [1, 1]


def test_unknown_coordinate_system_is_an_error(spark, workdir):
    crs = {"id": {"authority": "ESRI", "code": 102008}}
    for label, expected in ((None, None), ({}, 4326), ({"crs": crs}, "error"),
                            ({"crs": {"id": {"authority": "EPSG", "code": 4269}}}, 4269)):
        table = pa.table({"geometry": pa.array([b""], pa.binary())})
        if label is not None:
            table = table.replace_schema_metadata({"geo": json.dumps({"columns": {"geometry": label}})})
        path = os.path.join(workdir, "b.parquet")
        pq.write_table(table, path)
        if expected == "error":
            with pytest.raises(ValueError, match="102008"):
                stored_srid(spark, path)
        else:
            assert stored_srid(spark, path) == expected


def test_numbered_hours_and_strict_identifiers(spark, sf_dir, workdir):
    load = spark.read.parquet(os.path.join(sf_dir, "load_curves.parquet")).drop("source_file", "file_modified_at")
    load.limit(5).withColumnsRenamed({h: str(i) for i, h in enumerate(HOURS)}).write.parquet(
        os.path.join(workdir, "evolved_a"))
    assert set(HOURS) <= set(scan_load_curve_folders(spark, workdir).columns)
    ids = spark.createDataFrame([("010010001001",), ("010010001001\n",)], "g string")
    assert [r[0] for r in ids.select(is_block_group_id(F.col("g"))).collect()] == [True, False]


def test_files_with_different_systems_are_an_error(spark, workdir):
    for name, code in (("a", 4269), ("b", 4269), ("c", 4326)):
        geo = {"columns": {"geometry": {"crs": {"id": {"authority": "EPSG", "code": code}}}}}
        table = pa.table({"OBJECTID": [1], "NAME": ["A"], "geometry": pa.array([b""], pa.binary())})
        os.makedirs(f"{workdir}/service_territories.parquet", exist_ok=True)
        pq.write_table(table.replace_schema_metadata({"geo": json.dumps(geo)}),
                       f"{workdir}/service_territories.parquet/{name}.parquet")
        if name == "b":
            assert stored_srid(spark, f"{workdir}/service_territories.parquet") == 4269
            with pytest.raises(ValueError, match="4269"):
                utility_territories.read_territories(spark, workdir)
    with pytest.raises(ValueError, match="mixes"):
        stored_srid(spark, f"file://{workdir}/service_territories.parquet")


def test_geoparquet_round_trip_and_replacement(spark, workdir):
    path = f"{workdir}/places"
    shapes = [("a", bytearray(poly(box(-100, 40, 1)))), ("b", bytearray(multi([box(0, 0, 1)]))), ("c", None)]
    rows = spark.createDataFrame(shapes, "name string, geometry binary").repartition(3, "name")
    write_geoparquet(rows, path)
    assert sorted(spark.read.parquet(path).collect()) == sorted(rows.collect())
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    geo = [json.loads(pq.read_metadata(f"{path}/{f}").metadata[b"geo"]) for f in files]
    assert {g["primary_column"] for g in geo} == {"geometry"}
    assert {k for g in geo for k in g["columns"]["geometry"]["geometry_types"]} == {"Polygon", "MultiPolygon"}
    assert stored_srid(spark, path) == 4326

    broken = rows.withColumn("name", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        write_geoparquet(broken, path)
    assert spark.read.parquet(path).count() == 3  # the earlier output is still there
    write_geoparquet(rows.where("name = 'none'"), path)
    assert spark.read.parquet(path).isEmpty() and spark.read.parquet(path).schema == rows.schema
    assert stored_srid(spark, path) == 4326


def test_census_places_by_state(spark, sf_dir, workdir):
    got = {r.STATE: r for r in census_places.census_places_geoparquet(spark, sf_dir, workdir).collect()}
    written = spark.read.parquet(os.path.join(workdir, census_places.OUTPUT_NAME)).toPandas()
    assert {s: r.places for s, r in got.items()} == written.groupby("STATE").size().to_dict()
    for state, rows in written.groupby("STATE"):
        parsed = [parse_wkb(bytes(g)) for g in rows["geometry"]]
        points = np.concatenate([ring for _, parts in parsed for rings in parts for ring in rings])
        assert got[state][3:] == (*points.min(axis=0), *points.max(axis=0))
        assert got[state].geometry_types == sorted({kind for kind, _ in parsed})
