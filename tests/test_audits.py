"""Input audits, checked against DuckDB SQL or brute force on small made-up rows."""

from __future__ import annotations

import os

import pytest
from oracle import duckdb_over, same_rows
from pyspark.sql import functions as F

from loadatlas.operators import quality
from loadatlas.plans import input_audits as A
from loadatlas.plans import load_reports as R
from loadatlas.schema import HOURS



def compare(spark, tables, fn, sql, rel=1e-9):
    got = fn(spark, tables).toPandas()
    want = duckdb_over(tables).sql(sql).df()
    want.columns = got.columns
    same_rows(got, want, rel=rel)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicates_and_weights(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    compare(spark, t, A.load_duplicate_rows, A.LOAD_DUPLICATE_ROWS_SQL)
    compare(spark, t, A.crosswalk_weight_audit, A.CROSSWALK_WEIGHT_AUDIT_SQL)
    compare(spark, t, A.geoid_format_audit, A.GEOID_FORMAT_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_and_reconciliation(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    compare(spark, t, R.unmatched_load, R.UNMATCHED_LOAD_SQL)
    compare(spark, t, R.rollup_reconciliation, R.ROLLUP_RECONCILIATION_SQL, rel=1e-7)


def test_late_files(spark, sf_dir):
    got = A.late_load_files(spark, sf_dir).toPandas()
    want = duckdb_over(sf_dir).sql(A.LATE_LOAD_FILES_SQL).df()
    want.columns = got.columns
    want["file_modified_at"] = want["file_modified_at"].dt.tz_localize(None)
    same_rows(got, want)


def test_flagged_rows_and_quarantine(spark, workdir):
    cols = "geoid string, charge_category string, scenario string, year long, ports long, " + \
        ", ".join(f"{h} double" for h in HOURS) + ", source_file string"
    good = ["012345678901", "L1", "base", 2025, 1] + [1.0] * 24 + ["f"]
    rows = [good,
            [None, "L1", "base", None, None] + [None] + [1.0] * 23 + ["f"],
            ["12345678901 ", "l1", "base", 2025, 1] + [-1.0] + [1.0] * 23 + ["f"]]
    load = spark.createDataFrame(rows, cols)
    types = spark.createDataFrame([("L1",)], "charger_type string")
    flagged = {r["geoid"]: sorted(r["issues"]) for r in quality.flag_load_rows(load, types).collect()}
    assert flagged["012345678901"] == []
    assert flagged[None] == ["null_geoid", "null_hour", "null_ports", "null_year"]
    assert flagged["12345678901 "] == ["bad_geoid", "negative_hour", "unknown_category"]


def test_name_match_and_sketch(spark, sf_dir):
    match = A.utility_name_match(spark, sf_dir).toPandas()
    variants = match[match["case_variant"]]
    assert len(variants) and not (variants["in_crosswalk"] & variants["in_territories"]).any()
    approx = A.approx_distinct_block_groups_by_place(spark, sf_dir).toPandas()
    exact = duckdb_over(sf_dir).sql(
        "SELECT place_name, place_state, count(DISTINCT destination_bgrp) FILTER (WHERE weight > 0) "
        "FROM place_crosswalk GROUP BY 1, 2").df()
    exact.columns = approx.columns
    same_rows(approx, exact.astype({"block_groups": float}))  # small groups are exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_inventory(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    got = A.evolved_file_inventory(spark, t).toPandas()
    want = duckdb_over(t).sql(A.EVOLVED_FILE_INVENTORY_SQL).df()
    want.columns = got.columns
    want["file_modified_at"] = want["file_modified_at"].dt.tz_localize(None)
    same_rows(got, want)


def test_categories_reach_the_load_without_a_shuffle(spark):
    load = spark.range(1, 4).select(F.concat(F.lit("L"), "id").alias("charge_category"), F.lit("110010001001").alias("geoid"),
                                    F.lit(2030).alias("year"), F.lit(1).alias("ports"), *[F.lit(1.0).alias(h) for h in HOURS])
    types = spark.createDataFrame([("L1",), ("L1",), ("L2",)], "charger_type string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the crosswalk's file were large
    try:
        flagged = quality.flag_load_rows(load, types)
        assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["charge_category"], r["issues"]) for r in flagged.collect()) \
            == [("L1", []), ("L2", []), ("L3", ["unknown_category"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
