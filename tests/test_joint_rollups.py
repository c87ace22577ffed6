"""Roll-ups over combined or scaled crosswalk weights, and charging by income bracket."""

from __future__ import annotations

import os

import pytest
from oracle import duckdb_over, same_rows
from pyspark.sql import functions as F

from loadatlas.plans import block_group_demographics as demographics
from loadatlas.plans import joint_rollups, load_reports
from loadatlas.schema import HOURS, INCOME_NAMES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (joint_rollups.place_utility_load, joint_rollups.PLACE_UTILITY_LOAD_SQL),
    (joint_rollups.crosswalk_weight_normalised_rollup, joint_rollups.NORMALISED_ROLLUP_SQL)])
def test_equals_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    got, want = job(spark, tables).toPandas(), duckdb_over(tables).sql(sql).df()
    # A sum next to a whole number may round up in one order of adding and not in the other.
    for name in [c for c in want.columns if c.endswith("ports")]:
        keys = list(want.columns[: len(want.columns) - (50 if "norm_ports" in want.columns else 25)])
        both = got[[*keys, name]].merge(want[[*keys, name]], on=keys)
        assert ((both[f"{name}_x"] - both[f"{name}_y"]).abs().fillna(0) <= 1).all()
    ports = [c for c in want.columns if c.endswith("ports")]
    same_rows(got.drop(columns=ports), want.drop(columns=ports))


def test_combined_weights_by_hand(spark):
    places = spark.createDataFrame(
        [("A", "L1", 0.5, "P", "S"), ("A", "L1", 0.5, "P", "S"), ("A", "L1", None, "Q", "S"), ("B", "L1", 1.0, "P", "S")],
        "destination_bgrp string, charger_type string, weight double, place_name string, place_state string")
    utilities = spark.createDataFrame([("A", "L1", 0.25, "U"), ("A", "L1", 0.75, None), ("A", "L2", 1.0, "U")],
                                      "destination_bgrp string, charger_type string, weight double, utility_name string")
    got = joint_rollups.combined_crosswalk(places, utilities).collect()
    assert {(r.place_name, r.utility_name): r.weight for r in got} == {
        ("P", "U"): 0.25, ("P", None): 0.75, ("Q", "U"): None, ("Q", None): None}


def test_scaled_weights_by_hand(spark):
    rows = spark.createDataFrame([("A", "L1", 2.0), ("A", "L1", 6.0), ("A", "L1", None), ("B", "L1", 0.0)],
                                 "destination_bgrp string, charger_type string, weight double")
    got = joint_rollups.scaled_weights(rows).collect()
    assert sorted(((r.destination_bgrp, r.weight, r.scaled) for r in got), key=str) == sorted(
        [("A", 2.0, 0.25), ("A", 6.0, 0.75), ("A", None, None), ("B", 0.0, None)], key=str)


def test_median_bracket_by_hand(spark):
    names = INCOME_NAMES[:4]
    cases = [([1, 1, 1, 1], names[1]), ([0, 0, 5, 0], names[2]), ([3, 0, 0, 3], names[0]), ([1, 1, 1, 4], names[3])]
    rows = spark.createDataFrame([(*map(float, c),) for c, _ in cases], ", ".join(f"{n} double" for n in names))
    got = [r[0] for r in rows.select(demographics.median_bracket(names)).collect()]
    assert got == [want for _, want in cases]


def test_charging_by_income_bracket_adds_up(spark, sf_dir):
    got = demographics.charging_by_income_bracket(spark, sf_dir).toPandas()
    assert len(got) and not got.duplicated(["income_bracket", "scenario", "year"]).any()
    assert (got.groupby("income_bracket").residents.nunique() == 1).all()
    groups = duckdb_over(sf_dir).sql("SELECT DISTINCT * FROM acs_block_groups").df().drop_duplicates("GEOID")
    usable = groups[["B01003_001E"] + [f"B19001_{i:03d}E" for i in range(2, 18)]]
    covered = set(duckdb_over(sf_dir).sql("SELECT FIPS FROM states").df().FIPS)
    good = groups[(usable >= 0).all(axis=1) & (usable.iloc[:, 1:].sum(axis=1) > 0) & groups.GEOID.str[:2].isin(covered)]
    load = duckdb_over(sf_dir).sql(f"SELECT geoid, ports FROM {joint_rollups._LOAD_SQL}").df()
    assert got.ports.sum() == load[load.geoid.isin(good.GEOID)].ports.sum()


def test_utility_load_by_hour(spark, sf_dir):
    wide = load_reports.table_rollup(spark, sf_dir, "utility_crosswalk", "utility_name")
    long = load_reports.utility_hourly_load_long(spark, sf_dir)
    assert long.count() == 24 * wide.count()
    assert long.where("hour = 7").agg(F.sum("load_kw")).first()[0] == pytest.approx(wide.agg(F.sum(HOURS[7])).first()[0])


def test_place_utility_load_is_not_sorted_as_a_whole(spark, sf_dir):
    plan = joint_rollups.place_utility_load(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
    # The load itself is summed once, by the keys of the result.
    assert "hashpartitioning(geoid" not in plan
