"""How much of each place every utility's territory covers.

Places and territory parts with an invalid boundary have no reliable area;
they are left out and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.functions import geometry as G
from loadatlas.operators import boundaries as B
from loadatlas.operators.overlay import covered_cells, overlap_areas
from loadatlas.plans.census_places import place_boundaries_wgs84
from loadatlas.plans.utility_territories import read_territories
from loadatlas.session import scratch_path

# Smaller overlaps (m²) come from borders drawn slightly differently.
MIN_OVERLAP_M2 = 1.0


def overlay_places(places: DataFrame, territories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overlaps of places (GEOID, geometry) with territories (OBJECTID, NAME, geometry), and what was left out.

    Territory parts of one NAME form one territory. A place that none covers has
    one row without a utility. The second table lists invalid places and named
    territory parts by ``boundary``, ``id`` and ``part_index`` (null for places).
    """
    part_keys = ["OBJECTID", "part_index"]
    places = B.decode(places.select("GEOID", "geometry"))
    parts = B.explode_parts(B.decode(territories.where(F.col("NAME").isNotNull())
                                     .select("OBJECTID", "NAME", "geometry")))
    place_ok = B.materialize(B.whole_validity(places, ["GEOID"]))
    part_ok = B.materialize(B.part_validity(parts, part_keys))
    places = places.join(place_ok.where("is_valid"), "GEOID", "left_semi")
    parts = parts.join(part_ok.where("is_valid"), part_keys, "left_semi")

    overlaps = overlap_areas(covered_cells(B.explode_parts(places), F.col("GEOID"), "GEOID"),
                             covered_cells(parts, F.col("NAME"), "utility_name")) \
        .where(F.col("overlap_m2") > MIN_OVERLAP_M2)
    areas = places.select("GEOID", G.equal_area_m2(F.col("polygons")).alias("place_m2"))
    covered = F.coalesce("overlap_m2", F.lit(0.0))
    share = F.when(covered > 0, F.least(covered / F.col("place_m2"), F.lit(1.0))).otherwise(0.0)
    result = areas.join(overlaps, "GEOID", "left").select(
        "GEOID", "utility_name", covered.alias("overlap_m2"), share.alias("place_share"))
    left_out = place_ok.where("NOT is_valid").select(
        F.lit("place").alias("boundary"), F.col("GEOID").alias("id"), F.lit(None).cast("int").alias("part_index")) \
        .unionByName(part_ok.where("NOT is_valid").select(
            F.lit("territory").alias("boundary"), F.col("OBJECTID").cast("string").alias("id"), "part_index"))
    return result, left_out


def place_utility_overlap(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Area and share of each valid place that each utility's territory covers.

    Utilities may cover the same ground, so a place's shares can add up to more
    than 1. The boundaries left out as invalid are written to ``report_path``, by
    default a new folder in the shared scratch folder.
    """
    result, left_out = overlay_places(place_boundaries_wgs84(spark, tables_dir), read_territories(spark, tables_dir))
    left_out.write.mode("overwrite").parquet(report_path or scratch_path(spark, "invalid-boundaries"))
    return result
