"""Roll-ups whose weights come from more than one crosswalk row.

Both jobs settle the weights first, on the small crosswalk side, so that load
rows are multiplied no more often than in a plain roll-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.operators.apportion import ceiling_as_double, crosswalk_join, rollup
from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import CROSSWALK_REQUIRED, HOURS, LOAD_REQUIRED, ROLLUP_KEYS
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table, require_columns

BLOCK_GROUP = ["destination_bgrp", "charger_type"]


def combined_crosswalk(places: DataFrame, utilities: DataFrame) -> DataFrame:
    """Shares of a block group's load by place and utility: the products of both crosswalks' weights.

    Each pair of rows for a block group and charger type counts; pairs that
    name the same place and utility are added up. A pair with a null weight
    adds nothing.
    """
    places = require_columns(places, CROSSWALK_REQUIRED + ["place_name", "place_state"], "place crosswalk")
    utilities = require_columns(utilities, CROSSWALK_REQUIRED + ["utility_name"], "utility crosswalk")
    pairs = places.withColumnRenamed("weight", "place_weight").join(
        utilities.select(*BLOCK_GROUP, "utility_name", F.col("weight").alias("utility_weight")), BLOCK_GROUP)
    return pairs.groupBy(*BLOCK_GROUP, "place_name", "place_state", "utility_name").agg(
        F.sum(F.col("place_weight") * F.col("utility_weight")).alias("weight"))


def place_utility_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each place's hourly load and ports divide among the utilities that serve it.

    Rows come in no particular order. The load is shuffled once, to meet the
    weights: few of its rows share all their keys, so adding them up first would
    move nearly as much again.
    """
    weights = combined_crosswalk(read_table(spark, tables_dir, "place_crosswalk"),
                                 read_table(spark, tables_dir, "utility_crosswalk"))
    return rollup(read_evolved_load(spark, tables_dir), weights, ["place_name", "place_state", "utility_name"], sort=False)


def scaled_weights(crosswalk: DataFrame) -> DataFrame:
    """Add ``scaled``: each weight as a share of all weights of its block group and charger type.

    Null where the weight is null or the weights don't add up to more than zero.
    """
    totals = crosswalk.groupBy(*BLOCK_GROUP).agg(F.sum("weight").alias("total"))
    return crosswalk.join(totals, BLOCK_GROUP, "left").withColumn(
        "scaled", F.when(F.col("total") > 0, F.col("weight") / F.col("total"))).drop("total")


def crosswalk_weight_normalised_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place roll-up with stored weights next to one with weights scaled to add up to 1."""
    crosswalk = scaled_weights(read_table(spark, tables_dir, "place_crosswalk"))
    slim = crosswalk.select(*CROSSWALK_REQUIRED, "scaled", "place_name")
    pairs = crosswalk_join(read_evolved_load(spark, tables_dir).select(*LOAD_REQUIRED), sized_broadcast(slim))

    def sums(weight: str, prefix: str) -> list:
        hours = [F.sum(F.col(weight) * F.col(h)).alias(prefix + h) for h in HOURS]
        return hours + [ceiling_as_double(F.sum(F.col(weight) * F.col("ports"))).alias(prefix + "ports")]

    return pairs.groupBy("place_name", *ROLLUP_KEYS).agg(*sums("weight", ""), *sums("scaled", "norm_"))


def _hour_sums(weight: str, prefix: str = "") -> str:
    hours = ", ".join(f"sum({weight} * l.{h}) AS {prefix}{h}" for h in HOURS)
    return f"{hours}, ceil(sum({weight} * l.ports))::DOUBLE AS {prefix}ports"


_LOAD_SQL = ("(SELECT * FROM load_curves WHERE regexp_matches(source_file, "
             "'^evolved_[^/]*/[^/]*\\.parquet$')) l")

# Reference SQL (DuckDB, tables registered as views under their names).
PLACE_UTILITY_LOAD_SQL = (
    "SELECT p.place_name, p.place_state, u.utility_name, l.charge_category, l.scenario, l.year, "
    f"{_hour_sums('p.weight * u.weight')} FROM {_LOAD_SQL} "
    "JOIN place_crosswalk p ON l.geoid = p.destination_bgrp AND l.charge_category = p.charger_type "
    "JOIN utility_crosswalk u ON l.geoid = u.destination_bgrp AND l.charge_category = u.charger_type "
    "GROUP BY ALL")
NORMALISED_ROLLUP_SQL = (
    "WITH x AS (SELECT *, sum(weight) OVER (PARTITION BY destination_bgrp, charger_type) AS total "
    "FROM place_crosswalk), s AS (SELECT *, CASE WHEN total > 0 THEN weight / total END AS scaled FROM x) "
    f"SELECT s.place_name, l.charge_category, l.scenario, l.year, {_hour_sums('s.weight')}, "
    f"{_hour_sums('s.scaled', 'norm_')} FROM {_LOAD_SQL} "
    "JOIN s ON l.geoid = s.destination_bgrp AND l.charge_category = s.charger_type GROUP BY ALL")
