"""Delivered load files: every file's columns are checked, both kinds of hour names are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadatlas.plans import load_rollup
from loadatlas.schema import HOURS, LOAD_REQUIRED, NUMBERED_HOURS
from loadatlas.sources.load_curves import scan_load_curve_folders


def load_rows(spark, n):
    hours = [F.lit(float(h)).alias(name) for h, name in enumerate(HOURS)]
    return spark.range(n).select(F.lit("A").alias("geoid"), F.lit("L1").alias("charge_category"),
                                 F.lit("base").alias("scenario"), F.lit(2030).cast("long").alias("year"),
                                 F.lit(2).cast("long").alias("ports"), *hours)


def test_one_file_without_an_hour_stops_the_job(spark, workdir):
    load_rows(spark, 5).write.parquet(f"{workdir}/evolved_a")
    load_rows(spark, 5).drop("h05").write.parquet(f"{workdir}/evolved_b")
    with pytest.raises(ValueError, match="evolved_b.*lacks required column.*h05"):
        scan_load_curve_folders(spark, workdir)


def test_files_outside_the_pattern_do_not_matter(spark, workdir):
    load_rows(spark, 5).write.parquet(f"{workdir}/evolved_a")
    load_rows(spark, 5).drop("h05").write.parquet(f"{workdir}/baseline")
    load_rows(spark, 5).drop("h05").write.parquet(f"{workdir}/evolved_a/archive")
    assert scan_load_curve_folders(spark, workdir).count() == 5


def test_mixed_hour_names_lose_nothing(spark, workdir):
    load_rows(spark, 3).write.parquet(f"{workdir}/evolved_a")
    numbered = load_rows(spark, 4).withColumnsRenamed(dict(zip(HOURS, NUMBERED_HOURS)))
    numbered.withColumn("note", F.lit("x")).write.parquet(f"{workdir}/evolved_b")
    rows = scan_load_curve_folders(spark, workdir)
    assert set(rows.columns) == {*LOAD_REQUIRED, "note", "source_file", "file_modified_at"}
    total = rows.agg(*[F.sum(h) for h in HOURS], F.count("note"), F.count("file_modified_at")).first()
    assert list(total) == [7.0 * h for h in range(24)] + [4, 7]
    folders = rows.select(F.split("source_file", "/")[0]).distinct().collect()
    assert {r[0] for r in folders} == {"evolved_a", "evolved_b"}


def test_job_registers_the_joined_table_under_the_given_name(spark, workdir):
    load_rows(spark, 3).write.parquet(f"{workdir}/in/block_group_load_curves/evolved_a")
    spark.createDataFrame([("A", "L1", "Town", 0.5), ("A", "L1", "City", 0.25)],
                          "destination_bgrp string, charger_type string, place_name string, weight double") \
        .write.parquet(f"{workdir}/crosswalk")
    spark.range(1).createOrReplaceTempView("joined_table")
    result = load_rollup.run_load_rollup(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/crosswalk",
                                         "place_name", view="mine")
    assert result.columns == ["place_name", "charge_category", "scenario", "year", *NUMBERED_HOURS, "ports"]
    assert [(r.place_name, r["10"], r.ports) for r in result.collect()] == [("City", 7.5, 2.0), ("Town", 15.0, 3.0)]
    assert spark.table("mine").count() == 6 and spark.table("joined_table").columns == ["id"]
