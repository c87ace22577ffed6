"""Utility service territories: large, wholly valid territories as WKT polygons.

The boundary job keeps territory rows whose own equal-area size exceeds
2.22 km² (tested per row, before splitting), splits them into polygon
parts, validates each part on its own and drops every row of a utility
that has any invalid part. Survivors are written one WKT row per part; the
skipped utilities come back as a reject report. All utilities are handled
in one pass; a utility is a join key, never a loop variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions import geometry as G
from loadatlas.operators import boundaries as B
from loadatlas.schema import AREA_THRESHOLD_M2, WGS84
from loadatlas.sources.geoparquet import stored_srid
from loadatlas.sources.tables import read_table, require_columns, table_path

ATTRIBUTES = ["OBJECTID", "ID", "NAME", "STATE", "TYPE", "CUSTOMERS"]
OUTPUT_NAME = "utility_service_territories_polygons.parquet"


def read_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service territories (WGS84) without the LABEL column, geometry as stored.

    Files labelled with another coordinate system are an error.
    """
    terr = read_table(spark, tables_dir, "service_territories")
    require_columns(terr, ["OBJECTID", "NAME", "geometry"], "service_territories")
    srid = stored_srid(spark, table_path(tables_dir, "service_territories"))
    if srid not in (None, WGS84):
        raise ValueError(f"service_territories is labelled EPSG:{srid}, not EPSG:{WGS84}")
    return terr.drop("LABEL")


def decode_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure of every territory geometry: type, parts, rings and vertices."""
    d = B.decode(read_territories(spark, tables_dir))
    polys = F.col("polygons")
    rings = F.aggregate(F.transform(polys, lambda p: F.size(p)), F.lit(0), lambda a, b: a + b)
    verts = F.aggregate(F.transform(polys, lambda p: F.aggregate(
        F.transform(p, lambda r: F.size(r).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)),
        F.lit(0).cast("long"), lambda a, b: a + b)
    return d.select("OBJECTID", "NAME", "geom_type",
                    F.when(polys.isNotNull(), F.size(polys)).cast("int").alias("parts"),
                    F.when(polys.isNotNull(), rings).cast("int").alias("rings"),
                    F.when(polys.isNotNull(), verts).alias("vertices"),
                    F.lit(WGS84).cast("int").alias("srid"))


def territory_projected_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-area size (EPSG:2163) of every territory row in square metres."""
    d = B.decode(read_territories(spark, tables_dir))
    return d.select("OBJECTID", G.equal_area_m2(F.col("polygons")).alias("area_m2"))


def large_territories(terr: DataFrame, min_area_m2: float = AREA_THRESHOLD_M2) -> DataFrame:
    """Decoded rows whose own equal-area size exceeds the threshold."""
    return B.keep_larger_than(B.decode(terr), min_area_m2)


def filter_territories_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory rows above 2.22 km², unprojected, without an area column."""
    terr = read_territories(spark, tables_dir)
    return large_territories(terr).select(*terr.columns)


def distinct_large_utilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilities owning at least one territory row above the area threshold."""
    return filter_territories_by_area(spark, tables_dir).where(F.col("NAME").isNotNull()) \
        .select("NAME").distinct()


def explode_territory_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per polygon part, as little-endian 2D WKB with holes kept."""
    parts = B.explode_parts(B.decode(read_territories(spark, tables_dir)))
    return parts.select("OBJECTID", "NAME", "part_index",
                        G.encode_polygon_wkb(F.col("part")).alias("geometry"))


def validate_territory_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every polygon part of every territory row, each part alone."""
    parts = B.explode_parts(B.decode(read_territories(spark, tables_dir)))
    return B.part_validity(parts, ["OBJECTID", "part_index"])


def _large_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of the named territory rows above the area threshold."""
    large = large_territories(read_territories(spark, tables_dir)).where(F.col("NAME").isNotNull())
    return B.explode_parts(large)


def _gated(spark: SparkSession, tables_dir: str):
    """Large parts, their validity (keys and flag only) and the skipped utilities.

    The skipped-utility list is materialised once; its measured size lets
    Spark broadcast it to the part rows, so geometries are not shuffled.
    """
    parts = _large_parts(spark, tables_dir)
    keys = parts.select("OBJECTID", "part_index", "NAME")
    valid = B.part_validity(parts, ["OBJECTID", "part_index"]).join(keys, ["OBJECTID", "part_index"])
    valid = B.materialize(valid)
    skipped = B.materialize(valid.where(~F.col("is_valid")).select("NAME").distinct())
    return parts, valid, skipped


def utility_gate(valid: DataFrame) -> DataFrame:
    """Per utility: rows, parts, invalid parts and whether the job skips it."""
    return valid.groupBy("NAME").agg(
        F.count_distinct("OBJECTID").alias("rows"), F.count("*").alias("parts"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_parts")) \
        .withColumn("skipped", F.col("invalid_parts") > 0)


def invalid_utility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per large utility: how many parts are invalid and whether it is skipped."""
    _, valid, _ = _gated(spark, tables_dir)
    return utility_gate(valid)


def utility_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part of every skipped utility, valid parts included."""
    _, valid, skipped = _gated(spark, tables_dir)
    return valid.join(skipped, "NAME", "left_semi") \
        .select("OBJECTID", "NAME", "part_index", "is_valid")


def territory_wkt_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKT (WGS84, six decimals) of every territory polygon part."""
    parts = B.explode_parts(B.decode(read_territories(spark, tables_dir)))
    return parts.select("OBJECTID", "part_index", G.polygon_wkt(F.col("part")).alias("boundary_wkt"))


def surviving_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of large, wholly valid utilities with attributes, WKT and part area."""
    parts, _, skipped = _gated(spark, tables_dir)
    kept = parts.join(skipped, "NAME", "left_anti")
    part_area = G.polygon_area(F.transform(F.col("part"), lambda r: F.transform(r, G.laea_point)))
    return kept.select(
        *[c for c in ATTRIBUTES if c != "STATE"],
        F.coalesce(F.col("STATE"), F.lit("No_State")).alias("STATE"),
        F.lit(True).alias("is_valid"), G.polygon_wkt(F.col("part")).alias("boundary_wkt"),
        part_area.alias("part_area_m2"))


def utility_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon parts of large, wholly valid utilities, one WKT row per part."""
    return surviving_parts(spark, tables_dir).select(*ATTRIBUTES, "is_valid", "boundary_wkt")


def territory_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: surviving utilities, polygons and equal-area km² covered."""
    parts = surviving_parts(spark, tables_dir)
    return parts.groupBy("STATE").agg(
        F.count_distinct("NAME").alias("utilities"), F.count("*").alias("polygons"),
        (F.sum("part_area_m2") / 1e6).alias("area_km2"))


def select_territories(terr: DataFrame, names: DataFrame) -> DataFrame:
    """Rows whose NAME equals one of ``names.NAME`` exactly (each row once)."""
    return terr.join(names.select("NAME").distinct(), "NAME", "left_semi")


def select_territories_by_utility(spark: SparkSession, tables_dir: str,
                                  names: Sequence[str] | None = None) -> DataFrame:
    """Territory rows of chosen utilities, for reruns and checks of single utilities.

    Without ``names``, the utilities the boundary job skips are selected,
    which is the usual rerun after fixing their geometries.
    """
    terr = read_territories(spark, tables_dir)
    if names is None:
        chosen = invalid_utility_report(spark, tables_dir).where("skipped").select("NAME")
    else:
        if not names:
            raise ValueError("names must list at least one utility")
        chosen = spark.createDataFrame([(n,) for n in names], "NAME string")
    return select_territories(terr, chosen).select(*terr.columns)


def run_utility_territories(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the polygon table, replacing earlier output; return the reject report."""
    out = f"{output_dir.rstrip('/')}/{OUTPUT_NAME}"
    utility_territories(spark, tables_dir).write.mode("overwrite").parquet(out)
    return invalid_utility_report(spark, tables_dir).where("skipped")
