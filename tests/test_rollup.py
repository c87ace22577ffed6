"""Load roll-up: worked examples, edge cases, the folder job and DuckDB SQL."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle import duckdb_over, same_rows

from loadatlas.operators.apportion import crosswalk_join, rollup
from loadatlas.plans import load_rollup
from loadatlas.schema import HOURS

LOAD_SCHEMA = ("geoid string, charge_category string, scenario string, year long, ports long, "
               + ", ".join(f"{h} double" for h in HOURS))
XW_SCHEMA = "destination_bgrp string, charger_type string, place_name string, " \
            "place_state string, weight double"


def load_row(geoid, cat, ports, h0, rest, scenario="base", year=2025):
    return (geoid, cat, scenario, year, ports, float(h0), *[float(rest)] * 23)


def frames(spark, loads, xws):
    return spark.createDataFrame(loads, LOAD_SCHEMA), spark.createDataFrame(xws, XW_SCHEMA)


def by_key(df, key="place_name"):
    return {r[key]: r for r in df.collect()}


def test_two_row_example(spark):
    load, xw = frames(spark, [load_row("A", "L1", 2, 10, 15), load_row("B", "L2", 3, 20, 25)],
                      [("A", "L1", "City1", "CA", 0.8), ("B", "L2", "City2", "NY", 1.0)])
    out = rollup(load, xw, "place_name")
    assert out.columns == ["place_name", "charge_category", "scenario", "year"] + HOURS + ["ports"]
    rows = out.collect()
    assert [r["place_name"] for r in rows] == ["City1", "City2"]
    assert (rows[0]["h00"], rows[0]["h01"], rows[0]["ports"]) == (8.0, 12.0, 2.0)
    assert (rows[1]["h00"], rows[1]["h23"], rows[1]["ports"]) == (20.0, 25.0, 3.0)
    assert "place_state" not in out.columns


def test_join_keeps_both_sides_and_suffixes_repeats(spark):
    load, xw = frames(spark, [load_row("A", "L1", 2, 10, 15)], [("A", "L1", "City1", "CA", 0.8)])
    xw = xw.withColumn("year", xw["weight"] * 0 + 1999)
    joined = crosswalk_join(load, xw)
    assert joined.columns[:len(load.columns)] == load.columns
    assert joined.columns[len(load.columns):] == [
        "destination_bgrp", "charger_type", "place_name", "place_state", "weight", "year_1"]
    row = joined.first()
    assert row["year"] == 2025 and row["year_1"] == 1999


def test_fan_out_ceiling_and_duplicates(spark):
    load, xw = frames(spark, [
        load_row("A", "L1", 1, 100, 0), load_row("B", "L1", 1, 0, 0), load_row("C", "L1", 1, 0, 0),
        load_row("D", "L1", 100, 0, 0), load_row("E", "L1", 0, 10, 0)],
        [("A", "L1", "P1", "S", 0.25), ("A", "L1", "P2", "S", 0.75),
         ("B", "L1", "Q", "S", 0.25), ("C", "L1", "Q", "S", 0.25),
         ("D", "L1", "R", "S", 0.07),
         ("E", "L1", "T", "S", 0.5), ("E", "L1", "T", "S", 0.5)])
    out = by_key(rollup(load, xw, "place_name"))
    assert out["P1"]["h00"] == 25.0 and out["P2"]["h00"] == 75.0
    assert out["Q"]["ports"] == 1.0  # rounded up once, after the sum
    assert out["R"]["ports"] == 8.0  # 100 x 0.07 is 7.000000000000001 in doubles
    assert out["T"]["h00"] == 10.0  # a repeated crosswalk row counts twice
    exact = by_key(rollup(load, xw, "place_name", decimal_ports=True))
    assert exact["R"]["ports"] == 7.0


def test_unmatched_nulls_and_homonyms(spark):
    load, xw = frames(spark, [
        load_row("A", "L1", 1, 1, 1), load_row(None, "L1", 1, 1, 1), load_row("S1", "L2", 1, 4, 4),
        load_row("S2", "L2", 1, 6, 6), load_row("N", "L1", 1, 5, 5), load_row("W", "L1", 1, 3, 3)],
        [("A", "L2", "Half", "S", 1.0), (None, "L1", "Nul", "S", 1.0),
         ("S1", "L2", "Springfield", "IL", 1.0), ("S2", "L2", "Springfield", "MO", 1.0),
         ("N", "L1", None, "S", 1.0), ("W", "L1", "Nw", "S", None)])
    rows = rollup(load, xw, "place_name").collect()
    names = [r["place_name"] for r in rows]
    assert "Half" not in names and "Nul" not in names
    assert names[-1] is None  # null target sorts last
    spring = [r for r in rows if r["place_name"] == "Springfield"]
    assert len(spring) == 1 and spring[0]["h00"] == 10.0
    nw = [r for r in rows if r["place_name"] == "Nw"][0]
    assert nw["h00"] is None and nw["ports"] is None
    both = rollup(load, xw, ["place_name", "place_state"]).where("place_name = 'Springfield'")
    assert both.count() == 2


def write_file(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = list(zip(*rows))
    names = ["geoid", "charge_category", "scenario", "year", "ports"] + HOURS
    pq.write_table(pa.table({n: list(c) for n, c in zip(names, cols)}), path)


def test_job_reads_only_evolved_files_and_writes_full_results(spark, workdir):
    root = os.path.join(workdir, "in", "block_group_load_curves")
    for folder, value in [("evolved_a", 1), ("evolved_b", 2), ("other", 100),
                          ("evolved_a/deep", 1000)]:
        write_file(os.path.join(root, folder, "p.parquet"), [load_row("A", "L1", 1, value, 0)])
    xw_path = os.path.join(workdir, "xw.parquet")
    spark.createDataFrame([("A", "L1", "City", "ST", 1.0)], XW_SCHEMA).write.parquet(xw_path)
    out_dir = os.path.join(workdir, "out")
    for _ in range(2):  # a rerun replaces the earlier output
        res = load_rollup.run_load_rollup(spark, os.path.join(workdir, "in"), out_dir, xw_path,
                                          "place_name")
    assert os.path.isdir(os.path.join(out_dir, "full_results.parquet"))
    assert [r["0"] for r in res.collect()] == [3.0]


def test_job_checks_columns_before_running(spark, workdir):
    root = os.path.join(workdir, "in", "block_group_load_curves", "evolved_a")
    os.makedirs(root)
    pq.write_table(pa.table({"geoid": ["A"], "charge_category": ["L1"]}),
                   os.path.join(root, "p.parquet"))
    xw_path = os.path.join(workdir, "xw.parquet")
    spark.createDataFrame([("A", "L1", "City", "ST", 1.0)], XW_SCHEMA).write.parquet(xw_path)
    with pytest.raises(ValueError, match="lacks required column"):
        load_rollup.run_load_rollup(spark, os.path.join(workdir, "in"), workdir, xw_path,
                                    "place_name")
    with pytest.raises(ValueError, match="names no column"):
        load_rollup.parse_target(" , ")


@pytest.mark.parametrize("name,sql", [
    ("load_rollup_by_place", load_rollup.PLACE_ROLLUP_SQL),
    ("load_rollup_by_utility", load_rollup.UTILITY_ROLLUP_SQL),
    ("load_rollup_by_place_state", load_rollup.PLACE_STATE_ROLLUP_SQL),
    ("load_rollup_by_state", load_rollup.STATE_ROLLUP_SQL),
    ("load_rollup_decimal_ports", load_rollup.DECIMAL_PORTS_ROLLUP_SQL),
    ("crosswalk_join_place", load_rollup.PLACE_PAIRS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, sql, folder):
    tables = os.path.join(data_root, folder)
    got = getattr(load_rollup, name)(spark, tables).toPandas()
    want = duckdb_over(tables).sql(sql).df()
    want.columns = got.columns
    same_rows(got, want)


def test_sorted_by_keys_nulls_last(spark, sf_dir):
    rows = load_rollup.load_rollup_by_place(spark, sf_dir).select(
        "place_name", "charge_category", "scenario", "year").collect()
    keyed = [tuple((v is None, v) for v in r) for r in rows]
    assert keyed == sorted(keyed)
