"""Block-group demographics: one wide estimate table per state.

Keeps ACS block-group rows of covered states, drops every margin-of-error
column, gives the 23 estimates readable names and writes one output per
state. A rerun replaces only the states it writes.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy
from loadatlas.operators.census import covered_states
from loadatlas.schema import ACS_NAMES, ACS_VARIABLES, INCOME_NAMES
from loadatlas.session import scratch_path
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table, require_columns


def estimates_by_state(block_groups: DataFrame, states: DataFrame) -> DataFrame:
    """Block groups of covered states: GEOID, NAME, named estimates, ``state_abbr``.

    Margin columns (codes ending in M) are dropped; values are kept as stored.
    """
    require_columns(block_groups, ["GEOID", "NAME"] + [c for c, _ in ACS_VARIABLES],
                    "acs_block_groups")
    s = covered_states(states)
    joined = block_groups.join(s, F.substring(block_groups["GEOID"], 1, 2) == s["FIPS"], "inner")
    estimates = [F.col(code).cast("double").alias(name) for code, name in ACS_VARIABLES]
    return joined.select("GEOID", "NAME", *estimates, F.col("Abbreviation").alias("state_abbr"))


def block_group_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named block-group estimates of covered states, with their state abbreviation."""
    return estimates_by_state(read_table(spark, tables_dir, "acs_block_groups"),
                              read_table(spark, tables_dir, "states"))


def write_by_state(df: DataFrame, output_path: str) -> None:
    """One Parquet output per state, ``<ABBR>_BGs``, replacing those of the states in ``df`` only.

    The rows are staged by state once; each state's output is then written
    from its own files, a large state by several tasks.
    """
    spark = df.sparkSession
    staged = scratch_path(spark, "block-groups")
    df.write.partitionBy("state_abbr").parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    for state in rows.select("state_abbr").distinct().collect():  # at most one row per state
        abbreviation = state["state_abbr"]
        rows.where(F.col("state_abbr") == abbreviation).write.mode("overwrite") \
            .parquet(f"{output_path.rstrip('/')}/{abbreviation}_BGs")


def run_block_group_demographics(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Build the per-state block-group tables under ``output_path``."""
    write_by_state(block_group_demographics(spark, tables_dir), output_path)


def demographics_by_place_via_crosswalk(spark: SparkSession, tables_dir: str,
                                        charger_type: str = "L2") -> DataFrame:
    """Block-group estimates apportioned to places with the load crosswalk's weights.

    Each measure is ``sum(weight x estimate)`` over the crosswalk rows of one
    charger type, skipping null weights and null or negative estimates.
    """
    bgs = block_group_demographics(spark, tables_dir).dropDuplicates(["GEOID"])
    xw = read_table(spark, tables_dir, "place_crosswalk") \
        .where(F.col("charger_type") == charger_type) \
        .select(F.col("destination_bgrp").alias("GEOID"), "place_name", "place_state", "weight")
    pairs = xw.join(bgs, "GEOID", "inner")
    w = F.col("weight")
    aggs = [F.sum(F.when(w.isNotNull() & (F.col(n) >= 0), w * F.col(n))).alias(n)
            for n in ACS_NAMES]
    return pairs.groupBy("place_name", "place_state").agg(*aggs)


def median_bracket(brackets: list[str] = INCOME_NAMES) -> Column:
    """Name of the first count column at which the running sum reaches half of all counts."""
    total = reduce(add, map(F.col, brackets))
    reached = [reduce(add, map(F.col, brackets[: i + 1])) for i in range(len(brackets))]
    return F.coalesce(*[F.when(2 * sums >= total, F.lit(name)) for sums, name in zip(reached, brackets)])


def charging_by_income_bracket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports and daily energy per resident by the block groups' median income bracket, scenario and year.

    Block groups with a missing or negative count, or without any household,
    are left out. ``residents`` are those of all block groups of a bracket,
    with or without load.
    """
    counts = [F.col(c) for c in ["total_pop", *INCOME_NAMES]]
    known = reduce(and_, [c.isNotNull() & (c >= 0) for c in counts]) & (F.greatest(*counts[1:]) > 0)
    groups = (block_group_demographics(spark, tables_dir).dropDuplicates(["GEOID"]).where(known)
              .select(F.col("GEOID").alias("geoid"), "total_pop", median_bracket().alias("income_bracket")))
    residents = groups.groupBy("income_bracket").agg(F.sum("total_pop").alias("residents"))
    load = read_evolved_load(spark, tables_dir).select("geoid", "scenario", "year", "ports", daily_energy().alias("kwh"))
    # Added up per block group before the join, so one with very many rows is spread over tasks.
    load = load.groupBy("geoid", "scenario", "year").agg(F.sum("ports").alias("ports"), F.sum("kwh").alias("kwh"))
    sums = load.join(groups, "geoid").groupBy("income_bracket", "scenario", "year").agg(
        F.sum("ports").alias("ports"), F.sum("kwh").alias("daily_kwh"))
    per_head = [(F.lit(factor) * F.col(c) / F.nullif(F.col("residents"), F.lit(0.0))).alias(name)
                for factor, c, name in ((1000.0, "ports", "ports_per_1000"), (1.0, "daily_kwh", "kwh_per_resident"))]
    return sums.join(F.broadcast(residents), "income_bracket").select(  # at most one row per bracket
        "income_bracket", "scenario", "year", "residents", "ports", "daily_kwh", *per_head)
