"""Audits of the delivered inputs: load files, crosswalks, identifiers, ACS replies.

The roll-up trusts its inputs (exact key matching, weights as stored), so
these jobs show what it would silently drop or double count. The load
validation job also writes flagged rows to a quarantine table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadatlas.functions.text import is_block_group_id, is_unparsable, parse_number
from loadatlas.operators import quality
from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import ACS_CODES, ACS_SENTINEL_BELOW, HOURS
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
LOAD_CONTENT = ["geoid", "charge_category", "scenario", "year", "ports"] + HOURS


def load_curve_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivered file and issue, over every load row of every folder."""
    load = read_table(spark, tables_dir, "load_curves")
    types = read_table(spark, tables_dir, "place_crosswalk").select("charger_type")
    return quality.issue_counts(quality.flag_load_rows(load, types))


def run_load_validation(spark: SparkSession, tables_dir: str, quarantine_path: str,
                        clean_path: str) -> DataFrame:
    """Write flagged rows with their issues to ``quarantine_path`` and the rest,
    unchanged, to ``clean_path``; return the per-file issue counts."""
    load = read_table(spark, tables_dir, "load_curves")
    types = read_table(spark, tables_dir, "place_crosswalk").select("charger_type")
    flagged = quality.flag_load_rows(load, types).persist()
    flagged.where(F.size("issues") > 0).write.mode("overwrite").parquet(quarantine_path)
    flagged.where(F.size("issues") == 0).drop("issues").write.mode("overwrite").parquet(clean_path)
    counts = spark.read.parquet(quarantine_path)
    flagged.unpersist()
    return quality.issue_counts(counts)


def load_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per delivered load file (all folders)."""
    return quality.repeated_row_counts(read_table(spark, tables_dir, "load_curves"), "source_file")


def late_load_files(spark: SparkSession, tables_dir: str,
                    cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Evolved files delivered at or after ``cutoff`` and how much of them repeats
    content delivered earlier.

    Rows are first counted per content and file, which folds exact copies
    map-side, so even a content repeated across a third of all rows becomes
    one row per file. A window over equal content (nulls equal) then finds
    each content's earliest delivery among those few rows.
    """
    load = read_evolved_load(spark, tables_dir)
    per_file = load.groupBy(*LOAD_CONTENT, "source_file", "file_modified_at") \
        .agg(F.count("*").alias("n"))
    first = F.min("file_modified_at").over(Window.partitionBy(*LOAD_CONTENT))
    marked = per_file.select("source_file", "file_modified_at", "n",
                             (first < F.col("file_modified_at")).alias("seen_before"))
    late = marked.where(F.col("file_modified_at") >= F.lit(cutoff))
    return late.groupBy("source_file", "file_modified_at").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("seen_before"), F.col("n"))), F.lit(0)).alias("repeated_rows"))


def crosswalk_weight_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How place crosswalk weights add up per block group and charger type."""
    xw = read_table(spark, tables_dir, "place_crosswalk")
    named = F.col("place_name").isNotNull()
    return xw.groupBy("destination_bgrp", "charger_type").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("null_weights"),
        F.sum("weight").alias("weight_sum"),
        F.sum(F.when(named, F.col("weight"))).alias("named_weight_sum"),
        F.count_distinct(F.when(named, F.struct("place_name", "place_state"))).alias("places"))


def crosswalk_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of both crosswalks, with their number of copies."""
    place = quality.repeated_rows(read_table(spark, tables_dir, "place_crosswalk").select(
        "destination_bgrp", "charger_type", F.col("place_name").alias("target"), "place_state",
        "weight"))
    utility = quality.repeated_rows(read_table(spark, tables_dir, "utility_crosswalk").select(
        "destination_bgrp", "charger_type", F.col("utility_name").alias("target"),
        F.lit(None).cast("string").alias("place_state"), "weight"))
    cols = ["destination_bgrp", "charger_type", "target", "place_state", "weight", "copies"]
    return place.select(F.lit("place_crosswalk").alias("crosswalk"), *cols).unionByName(
        utility.select(F.lit("utility_crosswalk").alias("crosswalk"), *cols))


def geoid_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and malformed block-group identifiers in every table that carries them."""
    def tagged(table: str, column: str) -> DataFrame:
        return read_table(spark, tables_dir, table).select(
            F.lit(table).alias("table"), F.lit(column).alias("column"),
            F.col(column).cast("string").alias("value"))

    ids = tagged("load_curves", "geoid").unionByName(tagged("place_crosswalk", "destination_bgrp")) \
        .unionByName(tagged("utility_crosswalk", "destination_bgrp")) \
        .unionByName(tagged("acs_block_groups", "GEOID"))
    return quality.column_profile(ids, ["table", "column"], "value",
                                  lambda v: ~is_block_group_id(v))


def acs_sentinel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unparsable and sentinel values per ACS measure column of both tables.

    One aggregation per table computes every column's counts in a single pass;
    the wide row is then turned into one row per column.
    """
    def report(df: DataFrame, table: str, columns: list[str], text: bool) -> DataFrame:
        aggs = []
        for c in columns:
            v = F.col(c)
            num = parse_number(v) if text else v
            bad = is_unparsable(v) if text else F.lit(False)
            aggs += [F.count(F.when(v.isNull(), 1)).alias(f"{c}|null"),
                     F.count(F.when(bad, 1)).alias(f"{c}|bad"),
                     F.count(F.when(num < ACS_SENTINEL_BELOW, 1)).alias(f"{c}|sentinel")]
        wide = df.agg(F.count("*").alias("rows"), *aggs)
        per_col = F.array(*[F.struct(F.lit(c).alias("column"),
                                     F.col(f"`{c}|null`").alias("null_values"),
                                     F.col(f"`{c}|bad`").alias("unparsable"),
                                     F.col(f"`{c}|sentinel`").alias("sentinels"))
                            for c in columns])
        return wide.select(F.lit(table).alias("table"), "rows", F.inline(per_col)).select(
            "table", "column", "rows", "null_values", "unparsable", "sentinels")

    places = read_table(spark, tables_dir, "acs_places")
    bgs = read_table(spark, tables_dir, "acs_block_groups")
    bg_cols = [c for code in ACS_CODES for c in (code, code[:-1] + "M")]
    return report(places, "acs_places", ACS_CODES, True).unionByName(
        report(bgs, "acs_block_groups", bg_cols, False))


def acs_state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per state code in each census table, and whether the code is covered.

    The codes of all four tables are stacked and counted in one aggregation.
    """
    def codes(table: str, code) -> DataFrame:
        return read_table(spark, tables_dir, table).select(code.alias("fips"),
                                                          F.lit(table).alias("src"))

    stacked = codes("states", F.col("FIPS")).unionByName(codes("acs_places", F.col("state"))) \
        .unionByName(codes("acs_block_groups", F.substring("GEOID", 1, 2))) \
        .unionByName(codes("place_boundaries", F.col("STATEFP")))
    src = F.col("src")
    return stacked.where(F.col("fips").isNotNull()).groupBy("fips").agg(
        F.max(src == "states").alias("in_state_list"),
        F.count(F.when(src == "acs_places", 1)).alias("acs_place_rows"),
        F.count(F.when(src == "acs_block_groups", 1)).alias("block_group_rows"),
        F.count(F.when(src == "place_boundaries", 1)).alias("boundary_rows"))


def utility_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utility names of the crosswalk and the territories, and near misses by case."""
    xw = read_table(spark, tables_dir, "utility_crosswalk").where(F.col("utility_name").isNotNull()) \
        .groupBy(F.col("utility_name").alias("name")).agg(F.count("*").alias("crosswalk_rows"))
    terr = read_table(spark, tables_dir, "service_territories").where(F.col("NAME").isNotNull()) \
        .groupBy(F.col("NAME").alias("name")).agg(F.count("*").alias("territory_rows"))
    both = xw.join(terr, "name", "full").select(
        "name", F.coalesce("crosswalk_rows", F.lit(0)).alias("crosswalk_rows"),
        F.coalesce("territory_rows", F.lit(0)).alias("territory_rows"))
    in_x = F.col("crosswalk_rows") > 0
    in_t = F.col("territory_rows") > 0
    same_lower = Window.partitionBy(F.lower("name"))
    other_has = F.when(in_x & ~in_t, F.max(in_t.cast("int")).over(same_lower) > 0) \
        .when(in_t & ~in_x, F.max(in_x.cast("int")).over(same_lower) > 0) \
        .otherwise(F.lit(False))
    return both.select("name", in_x.alias("in_crosswalk"), in_t.alias("in_territories"),
                       F.col("crosswalk_rows").cast("long"), F.col("territory_rows").cast("long"),
                       other_has.alias("case_variant"))


def approx_distinct_block_groups_by_place(spark: SparkSession, tables_dir: str,
                                          lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct block groups with positive weight feeding each place.

    Each task builds a HyperLogLog sketch per place and only the sketches are
    shuffled, so the cost does not grow with the distinct count. Small
    groups are counted exactly by the sketch's list mode.
    """
    xw = read_table(spark, tables_dir, "place_crosswalk")
    value = F.when(F.col("weight") > 0, F.col("destination_bgrp"))
    g = xw.groupBy("place_name", "place_state").agg(
        F.hll_sketch_agg(value, lg_config_k).alias("sketch"))
    return g.select("place_name", "place_state",
                    F.hll_sketch_estimate("sketch").cast("double").alias("block_groups"))


def evolved_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered evolved file brings: rows, block groups, scenarios, years."""
    load = read_evolved_load(spark, tables_dir)
    return load.groupBy("source_file", "file_modified_at").agg(
        F.count("*").alias("rows"), F.count_distinct("geoid").alias("block_groups"),
        F.count_distinct("scenario").alias("scenarios"), F.count_distinct("year").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


# Reference SQL (DuckDB, tables registered as views under their names) for the inventory.
EVOLVED_FILE_INVENTORY_SQL = (
    "SELECT source_file, file_modified_at, count(*), count(DISTINCT geoid), "
    "count(DISTINCT scenario), count(DISTINCT year), min(year), max(year) FROM load_curves "
    "WHERE regexp_matches(source_file, '^evolved_[^/]*/[^/]*\\.parquet$') GROUP BY 1, 2"
)


# Reference SQL (DuckDB, tables registered as views under their names) for the audits.
_EVOLVED = "regexp_matches(source_file, '^evolved_[^/]*/[^/]*\\.parquet$')"
LOAD_DUPLICATE_ROWS_SQL = (
    "SELECT source_file, count(*) AS rows, count(DISTINCT l) AS distinct_rows, "
    "count(*) - count(DISTINCT l) AS repeated_rows FROM load_curves l GROUP BY 1"
)
CROSSWALK_WEIGHT_AUDIT_SQL = (
    "SELECT destination_bgrp, charger_type, count(*), count(*) - count(weight), sum(weight), "
    "sum(weight) FILTER (WHERE place_name IS NOT NULL), "
    "count(DISTINCT CASE WHEN place_name IS NOT NULL THEN "
    "coalesce(place_name, '') || chr(1) || coalesce(place_state, chr(2)) END) "
    "FROM place_crosswalk GROUP BY 1, 2"
)
GEOID_FORMAT_AUDIT_SQL = """
    SELECT t, c, count(*), count(*) - count(v),
           count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_matches(v, '^[0-9]{12}$')),
           count(DISTINCT v)
    FROM (SELECT 'load_curves' t, 'geoid' c, geoid v FROM load_curves
          UNION ALL SELECT 'place_crosswalk', 'destination_bgrp', destination_bgrp FROM place_crosswalk
          UNION ALL SELECT 'utility_crosswalk', 'destination_bgrp', destination_bgrp FROM utility_crosswalk
          UNION ALL SELECT 'acs_block_groups', 'GEOID', GEOID FROM acs_block_groups) GROUP BY 1, 2"""
_CONTENT = "geoid, charge_category, scenario, year, ports, " + ", ".join(HOURS)
LATE_LOAD_FILES_SQL = f"""
    WITH e AS (SELECT * FROM load_curves WHERE {_EVOLVED}),
    f AS (SELECT ({_CONTENT}) AS c, min(file_modified_at) AS first FROM e GROUP BY 1)
    SELECT source_file, file_modified_at, count(*),
           count(*) FILTER (WHERE f.first < e.file_modified_at)
    FROM e JOIN f ON f.c IS NOT DISTINCT FROM ({_CONTENT})
    WHERE file_modified_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2"""
