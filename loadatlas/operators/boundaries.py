"""Boundary tables: decoding, coordinate systems, areas, parts, validity gates.

Geometry bytes stay in the row they came with; decoded arrays are only
built where a job needs coordinates, and validity flags are joined back on
the row's own key, so geometries never travel through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.functions import geometry as G
from loadatlas.operators.validity import geometry_validity
from loadatlas.schema import AREA_THRESHOLD_M2, NAD83, WGS84


def decode(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Add ``geom_type`` and ``polygons`` decoded from WKB ``column``."""
    return df.withColumn("_g", G.decode_wkb(F.col(column))) \
        .withColumn("geom_type", F.col("_g.geom_type")) \
        .withColumn("polygons", F.col("_g.polygons")).drop("_g")


def to_wgs84(df: DataFrame, source_srid: int) -> DataFrame:
    """Relabel NAD83 or WGS84 boundaries as WGS84 (EPSG:4326).

    The NAD83 to WGS84 shift is at most a metre or two and is taken as zero,
    so coordinates and geometry bytes are unchanged. Other systems are
    rejected.
    """
    if source_srid not in (NAD83, WGS84):
        raise ValueError(f"unsupported coordinate system EPSG:{source_srid}")
    return df.withColumn("srid", F.lit(WGS84).cast("int"))


def with_equal_area(decoded: DataFrame, name: str = "area_m2") -> DataFrame:
    """Add the equal-area size (EPSG:2163) in square metres; null geometry gives null."""
    return decoded.withColumn(name, G.equal_area_m2(F.col("polygons")))


def keep_larger_than(decoded: DataFrame, min_area_m2: float = AREA_THRESHOLD_M2) -> DataFrame:
    """Rows whose own equal-area size exceeds the threshold (no pooling of rows)."""
    return decoded.where(G.equal_area_m2(F.col("polygons")) > min_area_m2)


def explode_parts(decoded: DataFrame) -> DataFrame:
    """One row per polygon part (``part_index``, ``part``), attributes copied, holes kept."""
    return decoded.select("*", F.posexplode("polygons").alias("part_index", "part")) \
        .withColumn("part_index", F.col("part_index").cast("int"))


def part_validity(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validity of each part on its own; overlap with other parts does not matter."""
    single = parts.select(*keys, F.array("part").alias("polygons"))
    return geometry_validity(single, keys)


def whole_validity(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validity of each row's whole geometry (parts must not overlap)."""
    return geometry_validity(decoded.select(*keys, "polygons"), keys)


def drop_groups_with_invalid(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep only groups none of whose rows has ``is_valid`` false (all or nothing)."""
    bad = rows.where(~F.col("is_valid")).select(*group).distinct()
    return rows.join(bad, list(group), "left_anti")


def materialize(df: DataFrame) -> DataFrame:
    """Cache ``df`` and compute it once, so later joins see its measured size.

    Spark then broadcasts it only if that size is under the broadcast
    threshold, and otherwise shuffles as usual.
    """
    df = df.persist()
    df.count()
    return df
