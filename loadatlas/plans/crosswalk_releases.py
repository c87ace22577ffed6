"""The stored place roll-up carried from one crosswalk release to the next.

A new release mostly repeats the old one. Only groups that an added, removed or
reweighted crosswalk row reaches are summed again; all others are taken over as
they were, so the load is not multiplied by weights that didn't change.

Where several releases are carried over in one go, the load is brought to its
places once, with the weights of every release, and each release sums from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy
from loadatlas.operators.apportion import crosswalk_join, weighted_rollup
from loadatlas.operators.joins import sized_broadcast
from loadatlas.operators.snapshots import make_current, read_current, write_aside
from loadatlas.schema import HOURS, LOAD_REQUIRED, ROLLUP_KEYS
from loadatlas.session import scratch_path
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table

PLACE = ["place_name", "place_state"]
KEYS = [*PLACE, *ROLLUP_KEYS]
TOUCHED = [*PLACE, "charger_type"]
WEIGHTS = ["destination_bgrp", "charger_type", *PLACE, "weight"]


def changed_places(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places and charger types with a crosswalk row that only one release has, or has more often."""
    both = old.select(*WEIGHTS, F.lit(-1).alias("n")).unionByName(new.select(*WEIGHTS, F.lit(1).alias("n")))
    return both.groupBy(*WEIGHTS).agg(F.sum("n").alias("n")).where("n <> 0") \
        .select(*TOUCHED).distinct()


def same(a: str, b: str, columns: list[str]) -> list[Column]:
    """Equality of ``columns`` between two aliased tables, nulls equal."""
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]


def placed_load(load: DataFrame, releases: DataFrame) -> DataFrame:
    """Load rows at every place that any release maps them to, with the ``weights`` of each release.

    The rows are spread by roll-up group, so one shuffle serves the sums of all releases.
    """
    places = releases.groupBy("destination_bgrp", "charger_type", *PLACE) \
        .agg(F.collect_list(F.struct("release", "weight")).alias("weights"))
    return crosswalk_join(load.select(*LOAD_REQUIRED), places) \
        .select(*KEYS, "ports", *HOURS, "weights").repartition(*KEYS)


def weighted_by(placed: DataFrame, release: int | None) -> DataFrame:
    """``placed`` rows joined to one release: a row for each of its crosswalk rows."""
    own = F.filter("weights", lambda w: w["release"] == F.lit(release))
    return placed.select(*KEYS, "ports", *HOURS, F.explode(own).alias("own")) \
        .withColumns({"weight": F.col("own.weight"), "charger_type": F.col("charge_category")})


def bring_forward(spark: SparkSession, joined: DataFrame, old: DataFrame | None, new: DataFrame,
                  state_dir: str) -> None:
    """Bring the roll-up stored in ``state_dir`` from crosswalk ``old`` to ``new``.

    ``joined`` is the load joined to ``new``; only its rows in touched groups are summed.
    Without ``old`` the roll-up is built in full. Readers see the earlier roll-up
    until the new one is complete.
    """
    if old is None:
        make_current(spark, state_dir, write_aside(weighted_rollup(joined, PLACE, sort=False), state_dir))
        return
    changed = changed_places(old, new).persist()
    touched = sized_broadcast(changed).alias("t")
    kept = read_current(spark, state_dir).withColumn("charger_type", F.col("charge_category")).alias("k") \
        .join(touched, same("k", "t", TOUCHED), "left_anti").drop("charger_type")
    again = joined.alias("j").join(touched, same("j", "t", TOUCHED), "left_semi")
    make_current(spark, state_dir, write_aside(kept.unionByName(weighted_rollup(again, PLACE, sort=False)), state_dir))
    changed.unpersist()


def carry_over(spark: SparkSession, load: DataFrame, old: DataFrame | None, new: DataFrame, state_dir: str) -> None:
    """``bring_forward`` for a single new release, whose crosswalk is joined to the load here."""
    joined = crosswalk_join(load.select(*LOAD_REQUIRED), sized_broadcast(new.select(*WEIGHTS)))
    bring_forward(spark, joined, old, new, state_dir)


def crosswalk_release_update(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Energy and ports of every roll-up group under each crosswalk release, next to the release before.

    The roll-up in ``state_dir`` (by default a new folder in the shared scratch
    folder) goes through the releases in ascending order and ends as the newest
    one's. Groups that only one of two neighbouring releases has are null in the other.
    """
    state_dir = state_dir or scratch_path(spark, "place-rollup-by-release")
    load = read_evolved_load(spark, tables_dir)
    releases = read_table(spark, tables_dir, "place_crosswalk_releases")
    numbers = [r.release for r in releases.select("release").distinct().orderBy("release").collect()] or [None]
    placed = placed_load(load, releases).persist()
    crosswalk, before, steps = None, None, []
    for number in numbers:
        old, crosswalk = crosswalk, releases.where(F.col("release") == number)
        bring_forward(spark, weighted_by(placed, number), old, crosswalk, state_dir)
        now = read_current(spark, state_dir).select(*KEYS, daily_energy().alias("daily_kwh"), "ports")
        previous = now.limit(0) if before is None else before
        steps.append(now.alias("n").join(previous.alias("p"), same("n", "p", KEYS), "full").select(
            F.lit(number).cast("long").alias("release"),
            *[F.coalesce(F.col(f"n.{k}"), F.col(f"p.{k}")).alias(k) for k in KEYS],
            F.col("p.daily_kwh").alias("previous_daily_kwh"), F.col("n.daily_kwh").alias("daily_kwh"),
            F.col("p.ports").alias("previous_ports"), F.col("n.ports").alias("ports")))
        before = now
    placed.unpersist()
    return reduce(DataFrame.unionByName, steps)
