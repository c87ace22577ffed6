"""Repair of load rows, on rows made up to hold each fault."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loadatlas.plans.load_repair import repaired_load_curves
from loadatlas.schema import HOURS
from loadatlas.sources.load_curves import read_evolved_load

COLUMNS = "geoid string, charge_category string, scenario string, year long, ports long, " + \
    ", ".join(f"{h} double" for h in HOURS) + ", source_file string, file_modified_at timestamp"


def row(geoid, category, scenario="base", year=2030, hour=1.0, file="a", day=1):
    return (geoid, category, scenario, year, 2, hour, *[1.0] * 23, f"evolved_1/{file}.parquet", dt.datetime(2026, 1, day))


def test_mended_merged_and_set_aside(spark, workdir):
    rows = [row("010010001001", "L2", file="b"), row(" 10010001001 ", "l2", " BASE", file="a"),
            row("010010001001", "L2", file="0", day=2), row("010010001001", "L2", hour=None),
            row("010010001001", "L2", hour=None), row("010010001001", "DCFC"), row("010010001001", "dcfc", year=None),
            row(None, "L2"), row("1001", "L2"), row("010010001001", "L3"), row("010010001001\n", "L2")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{workdir}/load_curves.parquet")
    spark.createDataFrame([("L2",), ("dcFC",), ("DcFC",), ("L2",)], "charger_type string") \
        .write.parquet(f"{workdir}/place_crosswalk.parquet")
    got = repaired_load_curves(spark, workdir, f"{workdir}/aside")
    assert {(r.charge_category, r.year, r.h00, r.copies, r.source_file) for r in got.collect()} == {
        ("L2", 2030, 1.0, 3, "evolved_1/a.parquet"), ("L2", 2030, None, 2, "evolved_1/a.parquet"),
        ("DcFC", 2030, 1.0, 1, "evolved_1/a.parquet"), ("DcFC", None, 1.0, 1, "evolved_1/a.parquet")}
    assert {(r.geoid, r.scenario) for r in got.collect()} == {("010010001001", "base")}
    aside = spark.read.parquet(f"{workdir}/aside")
    assert sorted((r.geoid or "", r.reason) for r in aside.collect()) == [
        ("", "null_geoid"), ("010010001001", "unknown_category"), ("010010001001\n", "bad_geoid"), ("1001", "bad_geoid")]


def test_nothing_is_lost_and_a_second_repair_changes_nothing(spark, data_root, workdir):
    for folder in ("sf0.001", "odd"):
        tables, again = os.path.join(data_root, folder), f"{workdir}/{folder}"
        got = repaired_load_curves(spark, tables, f"{again}/aside")
        got.write.parquet(f"{again}/load_curves.parquet")
        got = spark.read.parquet(f"{again}/load_curves.parquet")
        aside = spark.read.parquet(f"{again}/aside").count()
        assert got.agg(F.sum("copies")).first()[0] + aside == read_evolved_load(spark, tables).count()
        spark.read.parquet(f"{tables}/place_crosswalk.parquet").write.parquet(f"{again}/place_crosswalk.parquet")
        second = repaired_load_curves(spark, again, f"{again}/aside2")
        assert second.drop("copies").exceptAll(got.drop("copies")).isEmpty()
        assert second.count() == got.count() and second.where("copies <> 1").isEmpty()
        assert spark.read.parquet(f"{again}/aside2").isEmpty()
