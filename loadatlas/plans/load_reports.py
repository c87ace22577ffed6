"""Planning reports over the apportioned load and the raw evolved load.

Each function takes a tables folder and returns a lazy DataFrame. Reports
that start from a roll-up reuse the roll-up plan without its final sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy
from loadatlas.operators import profiles
from loadatlas.operators.apportion import ceiling_as_double, crosswalk_join, rollup
from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import HOURS
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table, require_columns

DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
PLACE = ["place_name", "charge_category", "scenario", "year"]


def table_rollup(spark: SparkSession, tables_dir: str, crosswalk: str, target) -> DataFrame:
    return rollup(read_evolved_load(spark, tables_dir), read_table(spark, tables_dir, crosswalk),
                  target, sort=False)


def place_rollup(spark, tables_dir):
    return table_rollup(spark, tables_dir, "place_crosswalk", "place_name")


def hourly_load_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place roll-up with one row per hour, for charting and time joins."""
    return profiles.hourly_long(place_rollup(spark, tables_dir), PLACE)


def utility_hourly_load_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The utility roll-up with one row per hour, for joining to system load curves."""
    return profiles.hourly_long(table_rollup(spark, tables_dir, "utility_crosswalk", "utility_name"),
                                ["utility_name", *PLACE[1:]])


def peak_hour_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy, peak load, peak hour and load factor per place roll-up row."""
    return profiles.peak_profile(place_rollup(spark, tables_dir), PLACE)


def utility_peak_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coincident peak across charge categories per utility, scenario and year."""
    util = table_rollup(spark, tables_dir, "utility_crosswalk", "utility_name")
    return profiles.coincident_peak(util, ["utility_name", "scenario", "year"])


def state_coincident_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statewide coincident peak across places and categories per scenario and year."""
    state = table_rollup(spark, tables_dir, "place_crosswalk", "place_state")
    return profiles.coincident_peak(state, ["place_state", "scenario", "year"])


def top_places_by_peak(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` places with the highest coincident peak per state, scenario and year."""
    places = table_rollup(spark, tables_dir, "place_crosswalk", ["place_name", "place_state"])
    peaks = profiles.coincident_peak(places, ["place_name", "place_state", "scenario", "year"])
    return profiles.top_by_peak(peaks, ["place_state", "scenario", "year"], "place_name", n)


def scenario_difference_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base, high and low daily energy side by side per place, category and year."""
    return profiles.scenario_comparison(place_rollup(spark, tables_dir),
                                        ["place_name", "charge_category", "year"])


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of daily energy between consecutive modelled years."""
    return profiles.year_over_year(place_rollup(spark, tables_dir),
                                   ["place_name", "charge_category", "scenario"])


def category_mix_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each charge category in a place's daily energy per scenario and year."""
    return profiles.category_shares(place_rollup(spark, tables_dir),
                                    ["place_name", "scenario", "year"])


def scenario_sensitivity_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of daily energy across sensitivity runs per place, category and year."""
    return profiles.sensitivity_spread(place_rollup(spark, tables_dir),
                                       ["place_name", "charge_category", "year"])


def late_file_rollup_delta(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How much load files delivered at or after ``cutoff`` change the place roll-up.

    One join and one aggregate: every pair is summed into the full totals and,
    when its file came before the cutoff, into the early totals as well.
    """
    load = read_evolved_load(spark, tables_dir)
    xw = sized_broadcast(read_table(spark, tables_dir, "place_crosswalk")
                         .select("destination_bgrp", "charger_type", "weight", "place_name"))
    cols = ["geoid", "charge_category", "scenario", "year", "ports", "file_modified_at"] + HOURS
    pairs = crosswalk_join(load.select(*cols), xw)
    late = F.col("file_modified_at") >= F.lit(cutoff)
    early = ~late | F.col("file_modified_at").isNull()
    w = F.col("weight")
    aggs = [F.sum(w * F.col(h)).alias(f"full_{h}") for h in HOURS]
    aggs += [F.sum(F.when(early, w * F.col(h))).alias(f"early_{h}") for h in HOURS]
    aggs += [
        F.sum(F.col("ports") * w).alias("full_port_sum"),
        F.sum(F.when(early, F.col("ports") * w)).alias("early_port_sum"),
        F.count(F.when(early, 1)).alias("early_pairs"),
        F.max(late).alias("has_late"),
    ]
    g = pairs.groupBy(*PLACE).agg(*aggs).where(F.col("has_late"))
    full_kwh = daily_energy([f"full_{h}" for h in HOURS])
    early_kwh = F.when(F.col("early_pairs") > 0, daily_energy([f"early_{h}" for h in HOURS]))
    out = g.select(*PLACE, full_kwh.alias("full_kwh"), early_kwh.alias("early_kwh"),
                   ceiling_as_double(F.col("full_port_sum")).alias("full_ports"),
                   F.when(F.col("early_pairs") > 0, ceiling_as_double(F.col("early_port_sum")))
                   .alias("early_ports"))
    delta = F.coalesce(F.col("full_kwh"), F.lit(0.0)) - F.coalesce(F.col("early_kwh"), F.lit(0.0))
    return out.select(*PLACE, "full_kwh", "early_kwh", delta.alias("delta_kwh"), "full_ports",
                      "early_ports")


def block_group_load_with_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy and ports per block group, scenario and year, per resident.

    The load is aggregated first (map-side partial aggregation absorbs a hot
    block group), then joined once to one population value per block group.
    """
    load = read_evolved_load(spark, tables_dir).where(F.col("geoid").isNotNull())
    per_bg = load.groupBy("geoid", "scenario", "year").agg(
        F.sum(daily_energy()).alias("daily_kwh"), F.sum("ports").alias("ports"))
    acs = read_table(spark, tables_dir, "acs_block_groups")
    require_columns(acs, ["GEOID", "B01003_001E"], "acs_block_groups")
    pop = acs.groupBy("GEOID").agg(F.max("B01003_001E").alias("pop"))
    pop = pop.select(F.col("GEOID").alias("geoid"),
                     F.when(F.col("pop") >= 0, F.col("pop")).alias("total_pop"))
    out = per_bg.join(sized_broadcast(pop), "geoid", "left")
    per_capita = F.when(F.col("total_pop") > 0, F.col("daily_kwh") / F.col("total_pop"))
    return out.select("geoid", "scenario", "year", "daily_kwh", "ports", "total_pop",
                      per_capita.alias("kwh_per_capita"))


def _utility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    util = table_rollup(spark, tables_dir, "utility_crosswalk", "utility_name")
    return util.select("utility_name", "scenario", "year", daily_energy().alias("daily_kwh"))


def load_per_customer_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily charging energy per utility customer, per utility, scenario and year."""
    daily = _utility_daily(spark, tables_dir).groupBy("utility_name", "scenario", "year") \
        .agg(F.sum("daily_kwh").alias("daily_kwh"))
    terr = read_table(spark, tables_dir, "service_territories")
    customers = terr.groupBy(F.col("NAME").alias("utility_name")).agg(
        F.max(F.when(F.col("CUSTOMERS") >= 0, F.col("CUSTOMERS"))).alias("customers"))
    out = daily.join(customers, "utility_name", "left")
    per = F.when(F.col("customers") != 0, F.col("daily_kwh") / F.col("customers"))
    return out.select("utility_name", "scenario", "year", "daily_kwh", "customers",
                      per.alias("kwh_per_customer"))


def load_by_utility_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily charging energy by kind of utility, scenario and year."""
    daily = _utility_daily(spark, tables_dir)
    terr = read_table(spark, tables_dir, "service_territories")
    types = terr.select(F.col("NAME").alias("utility_name"), "TYPE").distinct() \
        .where(F.col("utility_name").isNotNull())
    typed = daily.join(types, "utility_name", "left")
    utilities = F.count_distinct("utility_name") + \
        F.max(F.when(F.col("utility_name").isNull(), 1).otherwise(0))
    return typed.groupBy("TYPE", "scenario", "year").agg(
        utilities.cast("long").alias("utilities"), F.sum("daily_kwh").alias("daily_kwh"))


def approx_daily_energy_quantiles(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of block-group daily energy.

    ``percentile_approx`` keeps a bounded sketch per group, merged after the
    shuffle; its rank error is at most ``n / accuracy``.
    """
    load = read_evolved_load(spark, tables_dir).select(
        "charge_category", "scenario", "year", daily_energy().alias("daily_kwh"))
    q = F.percentile_approx("daily_kwh", [0.5, 0.9, 0.99], accuracy)
    g = load.where(F.col("daily_kwh").isNotNull()).groupBy("charge_category", "scenario", "year") \
        .agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("charge_category", "scenario", "year", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def hot_block_group_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The block groups carrying the most evolved load rows and their share of all rows."""
    load = read_evolved_load(spark, tables_dir)
    total = load.select(F.count("*")).scalar()
    counts = load.where(F.col("geoid").isNotNull()).groupBy("geoid").agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("geoid").asc()).limit(n)
    w = Window.orderBy(F.col("rows").desc(), F.col("geoid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "geoid", "rows",
                      (F.col("rows") / total).alias("share"))


def unmatched_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evolved load with no place crosswalk row, which the roll-up drops."""
    load = read_evolved_load(spark, tables_dir)
    keys = sized_broadcast(read_table(spark, tables_dir, "place_crosswalk")
                           .select(F.col("destination_bgrp").alias("geoid"),
                                   F.col("charger_type").alias("charge_category")).distinct())
    unmatched = load.join(keys, ["geoid", "charge_category"], "left_anti")
    return unmatched.groupBy("charge_category", "scenario", "year").agg(
        F.count("*").alias("rows"), F.count_distinct("geoid").alias("block_groups"),
        F.sum(daily_energy()).alias("daily_kwh"))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw evolved load against what the place and utility roll-ups distribute.

    Since the roll-ups are linear in the weights, each crosswalk is first
    reduced to one summed weight per block group and charger type. The load
    is then scanned once and joined to at most one weight row per load row.
    """
    def weight_sums(name: str, alias: str) -> DataFrame:
        return read_table(spark, tables_dir, name).groupBy(
            F.col("destination_bgrp").alias("geoid"),
            F.col("charger_type").alias("charge_category")).agg(F.sum("weight").alias(alias))

    weights = weight_sums("place_crosswalk", "place_w").join(
        weight_sums("utility_crosswalk", "utility_w"), ["geoid", "charge_category"], "full")
    load = read_evolved_load(spark, tables_dir).select(
        "geoid", "charge_category", "scenario", "year", daily_energy().alias("daily_kwh"))
    both = load.join(sized_broadcast(weights), ["geoid", "charge_category"], "left")
    return both.groupBy("charge_category", "scenario", "year").agg(
        F.sum("daily_kwh").alias("load_kwh"),
        F.coalesce(F.sum(F.col("daily_kwh") * F.col("place_w")), F.lit(0.0)).alias("place_kwh"),
        F.coalesce(F.sum(F.col("daily_kwh") * F.col("utility_w")), F.lit(0.0)).alias("utility_kwh"))


def load_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eight typical daily shapes of evolved block-group load curves (k-means)."""
    from loadatlas.operators.clustering import profile_clusters

    return profile_clusters(spark, read_evolved_load(spark, tables_dir), k)


# Reference SQL (DuckDB, tables registered as views under their names) for two reports.
_EVOLVED = "regexp_matches(source_file, '^evolved_[^/]*/[^/]*\\.parquet$')"
_DAILY = "CASE WHEN coalesce(" + ", ".join(HOURS) + ") IS NULL THEN NULL ELSE " + \
    " + ".join(f"coalesce({h}, 0)" for h in HOURS) + " END"
UNMATCHED_LOAD_SQL = f"""
    SELECT charge_category, scenario, year, count(*), count(DISTINCT geoid), sum({_DAILY})
    FROM load_curves l WHERE {_EVOLVED} AND NOT EXISTS (
        SELECT 1 FROM place_crosswalk x
        WHERE x.destination_bgrp = l.geoid AND x.charger_type = l.charge_category)
    GROUP BY 1, 2, 3"""
ROLLUP_RECONCILIATION_SQL = f"""
    WITH l AS (SELECT *, {_DAILY} AS d FROM load_curves WHERE {_EVOLVED}),
    p AS (SELECT charge_category, scenario, year, sum(weight * d) AS s FROM l JOIN place_crosswalk x
          ON x.destination_bgrp = l.geoid AND x.charger_type = l.charge_category GROUP BY ALL),
    u AS (SELECT charge_category, scenario, year, sum(weight * d) AS s FROM l JOIN utility_crosswalk x
          ON x.destination_bgrp = l.geoid AND x.charger_type = l.charge_category GROUP BY ALL),
    a AS (SELECT charge_category, scenario, year, sum(d) AS s FROM l GROUP BY ALL)
    SELECT a.charge_category, a.scenario, a.year, a.s, coalesce(p.s, 0), coalesce(u.s, 0)
    FROM a LEFT JOIN p ON a.charge_category IS NOT DISTINCT FROM p.charge_category
        AND a.scenario IS NOT DISTINCT FROM p.scenario AND a.year IS NOT DISTINCT FROM p.year
    LEFT JOIN u ON a.charge_category IS NOT DISTINCT FROM u.charge_category
        AND a.scenario IS NOT DISTINCT FROM u.scenario AND a.year IS NOT DISTINCT FROM u.year"""
