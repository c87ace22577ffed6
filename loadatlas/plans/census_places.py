"""Census places: populous, sizeable, valid places with demographics and WKT.

The census job types the ACS place replies of the covered states, keeps
places above the population threshold, cleans their names, joins them to
the place boundaries by GEOID, keeps the relevant legal types above the
land-area minimum, and validates each boundary as a whole geometry. A
state with any invalid remaining boundary is dropped entirely. All states
are processed in one pass; the state is a key, not a loop variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions import geometry as G
from loadatlas.functions.hours import daily_energy
from loadatlas.operators import boundaries as B
from loadatlas.operators import census as C
from loadatlas.operators.joins import sized_broadcast
from loadatlas.plans.load_reports import table_rollup
from loadatlas.schema import ACS_NAMES, NAD83, WGS84
from loadatlas.session import scratch_path
from loadatlas.sources.geoparquet import stored_srid, write_geoparquet
from loadatlas.sources.tables import read_table, require_columns, table_path

OUTPUT_NAME = "filtered_census_places.parquet"
FILTERED_COLUMNS = ["GEOID", "STUSPS", "LSAD", "ALAND", "geometry", "NAME", *ACS_NAMES,
                    "state_fips", "place"]


def typed_acs_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACS place replies of covered states, typed, with readable measure names."""
    return C.typed_acs_places(read_table(spark, tables_dir, "acs_places"),
                              read_table(spark, tables_dir, "states"))


def populous_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places above the population threshold, with cleaned names and a GEOID."""
    return C.populous_places(typed_acs_places(spark, tables_dir))


def clean_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw ACS place name and its cleaned form."""
    return C.place_name_map(read_table(spark, tables_dir, "acs_places"))


def duplicate_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per covered state, whether cleaned names of populous places repeat."""
    return C.duplicate_name_audit(populous_places(spark, tables_dir),
                                  read_table(spark, tables_dir, "states"))


def place_boundaries_wgs84(spark: SparkSession, tables_dir: str,
                           source_srid: int | None = None) -> DataFrame:
    """Place boundaries relabelled to WGS84, reduced to the columns the job uses.

    The source system comes from ``source_srid``, else from the files'
    GeoParquet footers, else NAD83 (EPSG:4269), the system the census
    publishes boundaries in.
    """
    if source_srid is None:
        source_srid = stored_srid(spark, table_path(tables_dir, "place_boundaries")) or NAD83
    b = read_table(spark, tables_dir, "place_boundaries")
    require_columns(b, ["GEOID", "STUSPS", "LSAD", "ALAND", "geometry"], "place_boundaries")
    return B.to_wgs84(b.select("GEOID", "STUSPS", "LSAD", "ALAND", "geometry"), source_srid)


def attach_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundaries joined to populous ACS places on GEOID."""
    return C.attach_demographics(place_boundaries_wgs84(spark, tables_dir),
                                 populous_places(spark, tables_dir))


def filter_place_type_and_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached places of the relevant legal types above the land-area minimum."""
    return C.filter_place_type_and_area(attach_demographics(spark, tables_dir))


def validate_place_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-geometry validity of every place boundary (null geometry is invalid)."""
    d = B.decode(read_table(spark, tables_dir, "place_boundaries").select("GEOID", "geometry"))
    valid = B.whole_validity(d, ["GEOID"])
    return d.select("GEOID", "geom_type").join(valid, "GEOID")


def place_boundary_wkt_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKT of every place boundary in WGS84 with six-decimal coordinates."""
    d = B.decode(read_table(spark, tables_dir, "place_boundaries").select("GEOID", "geometry"))
    return d.select("GEOID", G.geometry_wkt(F.col("geom_type"), F.col("polygons"))
                    .alias("boundary_wkt"))


def _checked_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered places with ``boundary_wkt`` and whole-geometry ``is_valid``.

    Only boundaries of filtered places are decoded and validated (their keys
    are broadcast after a size check, so boundary bytes are not shuffled);
    the per-GEOID results (no geometry) are materialised and joined back.
    """
    filtered = filter_place_type_and_area(spark, tables_dir)
    keys = sized_broadcast(filtered.select("GEOID").distinct())
    bounds = read_table(spark, tables_dir, "place_boundaries").select("GEOID", "geometry") \
        .join(keys, "GEOID", "left_semi")
    d = B.decode(bounds)
    valid = B.whole_validity(d, ["GEOID"])
    checks = d.select("GEOID", G.geometry_wkt(F.col("geom_type"), F.col("polygons"))
                      .alias("boundary_wkt")).join(valid, "GEOID")
    checks = B.materialize(checks)
    out = filtered.join(checks, "GEOID", "left")
    return out.select("GEOID", F.col("STUSPS").alias("STATE"), *FILTERED_COLUMNS[2:],
                      "boundary_wkt", F.coalesce(F.col("is_valid"), F.lit(False)).alias("is_valid"))


def _gate(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surviving rows and the states skipped for holding an invalid boundary."""
    bad_states = B.materialize(checked.where(~F.col("is_valid")).select("state_fips").distinct())
    return checked.join(bad_states, "state_fips", "left_anti"), bad_states


def census_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populous, sizeable, valid places; states with any invalid boundary dropped."""
    checked = _checked_places(spark, tables_dir)
    kept, _ = _gate(checked)
    return kept.select(checked.columns)


def census_place_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered places whose boundary is invalid or missing; each condemns its state."""
    checked = _checked_places(spark, tables_dir)
    return checked.where(~F.col("is_valid")).select("GEOID", "STATE", "state_fips", "NAME")


def invalid_place_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of the filtered places: rows, invalid rows and whether it is skipped."""
    checked = _checked_places(spark, tables_dir)
    return checked.groupBy("state_fips").agg(
        F.count("*").alias("rows"), F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_rows")) \
        .withColumn("skipped", F.col("invalid_rows") > 0)


def run_census_places(spark: SparkSession, tables_dir: str, output_dir: str) -> dict:
    """Write filtered_census_places as GeoParquet (with srid 4326 as a column too), replacing earlier output.

    Returns the reject report (skipped states with their invalid places) and
    the duplicate-name audit as side tables.
    """
    checked = _checked_places(spark, tables_dir)
    kept, _ = _gate(checked)
    out = f"{output_dir.rstrip('/')}/{OUTPUT_NAME}"
    write_geoparquet(kept.withColumn("srid", F.lit(WGS84).cast("int")), out)
    rejects = checked.where(~F.col("is_valid")).select("GEOID", "STATE", "state_fips", "NAME")
    return {"result": spark.read.parquet(out), "rejects": rejects,
            "duplicate_names": duplicate_name_audit(spark, tables_dir)}


def census_places_geoparquet(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the final census places as GeoParquet and list per state what the files hold.

    The dataset goes to ``output_dir``, by default a new folder in the shared
    scratch folder. Extremes are taken over all vertices, as stored.
    """
    out = f"{(output_dir or scratch_path(spark, 'census-places')).rstrip('/')}/{OUTPUT_NAME}"
    write_geoparquet(census_places(spark, tables_dir), out)
    points = F.flatten(F.flatten("polygons"))
    return B.decode(spark.read.parquet(out)).groupBy("STATE").agg(
        F.count("*").alias("places"), F.sort_array(F.collect_set("geom_type")).alias("geometry_types"),
        F.min(F.array_min(points["x"])).alias("min_lon"), F.min(F.array_min(points["y"])).alias("min_lat"),
        F.max(F.array_max(points["x"])).alias("max_lon"), F.max(F.array_max(points["y"])).alias("max_lat"))


def place_demographic_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment, degree and high-income shares of each final census place."""
    places = census_places(spark, tables_dir).dropDuplicates(["GEOID"])
    return C.demographic_rates(places)


def _place_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rollup(spark, tables_dir, "place_crosswalk", ["place_name", "place_state"])


def ports_per_capita_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging ports per thousand residents of places in both the roll-up and the census."""
    keys = ["place_name", "place_state", "scenario", "year"]
    ports = _place_state_rollup(spark, tables_dir).groupBy(*keys).agg(
        F.sum("ports").alias("ports_total"))
    pop = census_places(spark, tables_dir).groupBy(
        F.col("NAME").alias("place_name"), F.col("STATE").alias("place_state")).agg(
        F.sum("total_pop").alias("total_pop"))
    j = ports.join(pop, ["place_name", "place_state"]).where(F.col("total_pop") > 0)
    return j.select(*keys, "ports_total", "total_pop",
                    (F.lit(1000.0) * F.col("ports_total") / F.col("total_pop")).alias("ports_per_1000"))


def load_density_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily charging energy per km² of land for places in the roll-up and the census."""
    keys = ["place_name", "place_state", "scenario", "year"]
    rolled = _place_state_rollup(spark, tables_dir)
    daily = rolled.select(*keys, daily_energy().alias("d")).groupBy(*keys) \
        .agg(F.sum("d").alias("daily_kwh"))
    land = census_places(spark, tables_dir).select("GEOID", "NAME", "STATE", "ALAND") \
        .dropDuplicates(["GEOID"]).groupBy(F.col("NAME").alias("place_name"),
                                           F.col("STATE").alias("place_state")) \
        .agg((F.sum("ALAND") / 1e6).alias("land_km2"))
    j = daily.join(land, ["place_name", "place_state"]).where(F.col("land_km2") > 0)
    return j.select(*keys, "daily_kwh", "land_km2",
                    (F.col("daily_kwh") / F.col("land_km2")).alias("kwh_per_km2"))


def place_load_per_resident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily charging energy per resident of places in both the roll-up and the census.

    Same-named places of a state are taken together; a repeated place counts once.
    """
    keys = ["place_name", "place_state", "scenario", "year"]
    daily = _place_state_rollup(spark, tables_dir).select(*keys, daily_energy().alias("d")) \
        .groupBy(*keys).agg(F.sum("d").alias("daily_kwh"))
    residents = census_places(spark, tables_dir).dropDuplicates(["GEOID"]).groupBy(
        F.col("NAME").alias("place_name"), F.col("STATE").alias("place_state")).agg(
        F.sum("total_pop").alias("total_pop"))
    return daily.join(residents, ["place_name", "place_state"]).select(
        *keys, "daily_kwh", "total_pop", (F.col("daily_kwh") / F.col("total_pop")).alias("kwh_per_resident"))


def _typed_places_sql() -> str:
    from loadatlas.functions.text import NUMBER_PATTERN
    from loadatlas.schema import ACS_VARIABLES

    casts = ", ".join(
        f"CASE WHEN regexp_matches(trim({code}), '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trim({code}) AS DOUBLE) END AS {name}" for code, name in ACS_VARIABLES)
    return (f"SELECT NAME, {casts}, state AS state_fips, place FROM acs_places "
            f"WHERE state IN (SELECT FIPS FROM states)")


# Reference SQL (DuckDB, tables registered as views under their names): typed ACS places.
TYPED_ACS_PLACES_SQL = _typed_places_sql()
