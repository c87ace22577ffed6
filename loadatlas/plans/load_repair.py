"""Load rows repaired before a roll-up.

A roll-up matches keys exactly, so a block group without its leading zero or a
category in other letters loses its load, and content delivered twice counts
twice. This job mends such keys, merges repeated content over all files and sets
aside what it can't mend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions.text import is_block_group_id
from loadatlas.operators.joins import sized_broadcast
from loadatlas.plans.input_audits import LOAD_CONTENT
from loadatlas.session import scratch_path
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table


def mend_keys(load: DataFrame, charger_types: DataFrame) -> DataFrame:
    """Add ``mended`` (geoid, charge_category, scenario) and ``reason``, null where the row can be used.

    Outer spaces go, 11-digit block groups get their leading zero, scenarios
    become lower case, and a category equal to no ``charger_type`` takes the one
    that differs only in case (the smallest, if several).
    """
    geoid, category = F.trim("geoid"), F.trim("charge_category")
    geoid = F.when(geoid.rlike(r"^[0-9]{11}\z"), F.concat(F.lit("0"), geoid)).otherwise(geoid)
    spellings = charger_types.where(F.col("charger_type").isNotNull()) \
        .groupBy(F.lower("charger_type").alias("_folded")) \
        .agg(F.sort_array(F.collect_set("charger_type")).alias("_spellings"))
    joined = load.join(sized_broadcast(spellings), F.lower(category) == F.col("_folded"), "left")
    known = F.when(F.array_contains("_spellings", category), category).otherwise(F.col("_spellings")[0])
    reason = F.when(geoid.isNull(), "null_geoid").when(~is_block_group_id(geoid), "bad_geoid") \
        .when(known.isNull(), "unknown_category")
    return joined.select(*load.columns, reason.alias("reason"), F.struct(
        geoid.alias("geoid"), known.alias("charge_category"),
        F.lower(F.trim("scenario")).alias("scenario")).alias("mended"))


def merge_repeats(load: DataFrame) -> DataFrame:
    """One row per content with its number of ``copies`` and its earliest delivery.

    Copies are folded before the shuffle, so even one content that fills a third
    of the table reaches its task as a few rows.
    """
    first = F.min(F.struct("file_modified_at", "source_file")).alias("first")
    return load.groupBy(*LOAD_CONTENT).agg(first, F.count("*").alias("copies")) \
        .select(*LOAD_CONTENT, "first.source_file", "first.file_modified_at", "copies")


def repaired_load_curves(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Evolved load rows with mended keys, each content once.

    Rows that can't be mended are written as delivered, with the ``reason``, to
    ``quarantine_path``, by default a new folder in the shared scratch folder.
    The copies and those rows add up to all evolved load rows.
    """
    mended = mend_keys(read_evolved_load(spark, tables_dir),
                       read_table(spark, tables_dir, "place_crosswalk").select("charger_type"))
    mended.where(F.col("reason").isNotNull()).drop("mended") \
        .write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "load-quarantine"))
    usable = mended.where(F.col("reason").isNull())
    return merge_repeats(usable.withColumns({k: F.col(f"mended.{k}") for k in
                                             ("geoid", "charge_category", "scenario")}))
