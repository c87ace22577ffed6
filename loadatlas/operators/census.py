"""Census demographics: typing ACS replies, selecting places, auditing names.

The state list is the national coverage: 51 rows, bounded by definition, so
it is broadcast wherever it filters or labels a larger table. Everything
else is joined by key and left to the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.functions.text import clean_place_name, parse_number
from loadatlas.schema import ACS_NAMES, ACS_VARIABLES, PLACE_LSAD_CODES, POPULATION_THRESHOLD
from loadatlas.schema import AREA_THRESHOLD_M2
from loadatlas.sources.tables import require_columns


def covered_states(states: DataFrame) -> DataFrame:
    """The coverage list as (FIPS, Abbreviation), marked for broadcast (51 rows)."""
    require_columns(states, ["FIPS", "Abbreviation"], "states")
    return F.broadcast(states.select("FIPS", "Abbreviation"))


def typed_acs_places(acs: DataFrame, states: DataFrame) -> DataFrame:
    """ACS place replies of covered states with readable, numeric measures.

    ``state`` becomes ``state_fips``; text that is not a decimal number
    becomes null. Repeated rows are kept.
    """
    require_columns(acs, ["NAME", "state", "place"] + [c for c, _ in ACS_VARIABLES], "acs_places")
    kept = acs.join(covered_states(states), acs["state"] == F.col("FIPS"), "left_semi")
    measures = [parse_number(F.col(code)).alias(name) for code, name in ACS_VARIABLES]
    return kept.select("NAME", *measures, F.col("state").alias("state_fips"), "place")


def populous_places(typed: DataFrame, threshold: int = POPULATION_THRESHOLD) -> DataFrame:
    """Places with more than ``threshold`` residents, cleaned names and a place GEOID."""
    kept = typed.where(F.col("total_pop") > threshold)
    return kept.select(F.concat("state_fips", "place").alias("GEOID"),
                       clean_place_name(F.col("NAME")).alias("NAME"),
                       *ACS_NAMES, "state_fips", "place")


def place_name_map(acs: DataFrame) -> DataFrame:
    """Every distinct raw place name with its cleaned form."""
    names = acs.select("NAME").where(F.col("NAME").isNotNull()).distinct()
    return names.select("NAME", clean_place_name(F.col("NAME")).alias("clean_name"))


def duplicate_name_audit(populous: DataFrame, states: DataFrame) -> DataFrame:
    """Per covered state: populous places and how many cleaned names repeat."""
    per_name = populous.groupBy("state_fips", "NAME").agg(F.count("*").alias("n"))
    per_state = per_name.groupBy("state_fips").agg(
        F.sum("n").alias("places"), F.count(F.when(F.col("n") >= 2, 1)).alias("duplicate_names"))
    out = covered_states(states).join(per_state, F.col("FIPS") == F.col("state_fips"), "left")
    places = F.coalesce(F.col("places"), F.lit(0)).cast("long")
    dups = F.coalesce(F.col("duplicate_names"), F.lit(0)).cast("long")
    return out.select(F.col("FIPS").alias("state_fips"), F.col("Abbreviation").alias("abbreviation"),
                      places.alias("places"), dups.alias("duplicate_names"),
                      (dups > 0).alias("has_duplicate_names"))


def attach_demographics(boundaries: DataFrame, populous: DataFrame) -> DataFrame:
    """Inner join of place boundaries and populous ACS places on GEOID."""
    b = boundaries.select("GEOID", "STUSPS", "LSAD", "ALAND", "geometry")
    return b.join(populous, "GEOID", "inner")


def filter_place_type_and_area(places: DataFrame, codes=PLACE_LSAD_CODES,
                               min_land_m2: int = AREA_THRESHOLD_M2) -> DataFrame:
    """Keep places of the listed legal types with stored land area above the minimum."""
    return places.where(F.col("LSAD").isin(*codes) & (F.col("ALAND") > min_land_m2))


def demographic_rates(places: DataFrame) -> DataFrame:
    """Unemployment, degree and high-income shares per place.

    A rate is null when an input is null or negative or the denominator is 0.
    """
    def ratio(num_cols, den_cols):
        cols = list(dict.fromkeys(num_cols + den_cols))
        ok = F.lit(True)
        for c in cols:
            ok = ok & F.col(c).isNotNull() & (F.col(c) >= 0)
        num = sum((F.col(c) for c in num_cols[1:]), F.col(num_cols[0]))
        den = sum((F.col(c) for c in den_cols[1:]), F.col(den_cols[0]))
        return F.when(ok & (den != 0), num / den)

    incomes = [n for n in ACS_NAMES if n.startswith("income_")]
    rich = ["income_100k_125k", "income_125k_150k", "income_150k_200k", "income_more_200k"]
    return places.select(
        "GEOID", "NAME", "STATE",
        ratio(["unemployed"], ["civilian_labor"]).alias("unemployment_rate"),
        ratio(["bachelors", "masters", "doctorate"], ["pop_above_25"]).alias("degree_share"),
        ratio(rich, incomes).alias("income_100k_plus_share"))


def drop_margin_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name ends in 'm' or 'M' (ACS margins of error)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not c.lower().endswith("m")])
