"""The stored place roll-up under changing crosswalk releases."""

from __future__ import annotations

import os

from oracle import same_rows
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy
from loadatlas.operators.apportion import rollup, weighted_rollup
from loadatlas.operators.snapshots import read_current
from loadatlas.plans import crosswalk_releases as R
from loadatlas.schema import HOURS
from loadatlas.sources.load_curves import read_evolved_load


def test_only_touched_groups_are_summed_again(spark, workdir):
    hours = [F.lit(1.0).alias(h) for h in HOURS]
    load = spark.createDataFrame([("1", "L1", "base", 2030, 10), ("2", "L1", "base", 2030, 10)],
                                 "geoid string, charge_category string, scenario string, year long, ports long") \
        .select("*", *hours)
    columns = "destination_bgrp string, charger_type string, place_name string, place_state string, weight double"
    old = spark.createDataFrame([("1", "L1", "kept", None, 1.0), ("1", "L1", "gone", "AL", 1.0),
                                 ("2", "L1", "reweighted", "AL", 0.5), ("2", "L1", None, "AL", 1.0)], columns)
    new = spark.createDataFrame([("1", "L1", "kept", None, 1.0), ("2", "L1", "new", "AL", 1.0), ("2", "L1", "reweighted", "AL", 0.25),
                                 ("2", "L1", None, "AL", 1.0), ("2", "L1", None, "AL", 1.0)], columns)
    R.carry_over(spark, load, None, old, workdir)
    # Ten times the load shows which groups were summed anew.
    R.carry_over(spark, load.withColumn("ports", F.col("ports") * 10), old, new, workdir)
    assert {(r.place_name, r.ports) for r in read_current(spark, workdir).collect()} == {
        ("kept", 10.0), ("reweighted", 25.0), ("new", 100.0), (None, 200.0)}


def test_releases_share_one_shuffle_of_the_load(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    releases = spark.read.parquet(f"{tables}/place_crosswalk_releases.parquet")
    placed = R.placed_load(read_evolved_load(spark, tables), releases)
    newest = releases.agg(F.max("release")).first()[0]
    summed = weighted_rollup(R.weighted_by(placed, newest), R.PLACE, sort=False)
    plan = summed._jdf.queryExecution().executedPlan().toString()
    # Summing needs no shuffle besides the one that spread the placed rows.
    assert plan.count("Exchange hashpartitioning(place_name") == 1
    same_rows(summed.toPandas(), rollup(read_evolved_load(spark, tables), releases.where(F.col("release") == newest),
                                        R.PLACE, sort=False).toPandas())


def test_every_release_equals_a_full_rollup(spark, data_root, workdir):
    for folder in ("sf0.001", "odd"):
        tables, state = os.path.join(data_root, folder), f"{workdir}/{folder}"
        got = R.crosswalk_release_update(spark, tables, state).persist()
        releases = spark.read.parquet(f"{tables}/place_crosswalk_releases.parquet")
        numbers = sorted(r.release for r in releases.select("release").distinct().collect())
        load = read_evolved_load(spark, tables)
        full = {n: rollup(load, releases.where(F.col("release") == n), R.PLACE, sort=False)
                .select(*R.KEYS, daily_energy().alias("daily_kwh"), "ports").toPandas() for n in numbers}
        shown = got.toPandas()
        for i, n in enumerate(numbers):
            rows = shown[shown.release == n]
            keys = set(full[n][R.KEYS].astype(str).agg("|".join, axis=1))
            if i:
                earlier = full[numbers[i - 1]]
                keys |= set(earlier[R.KEYS].astype(str).agg("|".join, axis=1))
                assert abs(rows.previous_daily_kwh.sum() - earlier.daily_kwh.sum()) < 1e-6 * earlier.daily_kwh.sum()
            else:
                assert rows.previous_ports.isna().all() and rows.previous_daily_kwh.isna().all()
            assert len(rows) == len(keys)
            assert abs(rows.ports.sum() - full[n].ports.sum()) <= 1
            assert abs(rows.daily_kwh.sum() - full[n].daily_kwh.sum()) < 1e-6 * full[n].daily_kwh.sum()
        stored = read_current(spark, state).select(*R.KEYS, daily_energy().alias("daily_kwh"), "ports").toPandas()
        same_rows(stored, full[numbers[-1]])
        got.unpersist()
