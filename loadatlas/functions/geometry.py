"""Boundary geometry as Spark columns.

A polygon geometry is held as ``geom_type`` ('Polygon' or 'MultiPolygon')
and ``polygons``: ``array<array<array<struct<x,y>>>>`` (parts, rings,
vertices; the first ring of a part is its shell, the others its holes;
x is longitude, y latitude). Only the edges of the job touch Python: the
WKB decoder and encoder are Arrow UDFs working a batch at a time. Area,
projection and WKT text are built-in array expressions.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, StringType, StructField,
                               StructType)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RING = ArrayType(POINT)
POLYGON = ArrayType(RING)
POLYGONS = ArrayType(POLYGON)
DECODED = StructType([StructField("geom_type", StringType()), StructField("polygons", POLYGONS)])

_POINT_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64())])

# WKB geometry type codes this module reads (ISO and extended WKB flavours).
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


def _wkb_header(buf: bytes, pos: int) -> tuple[str, int, int, int]:
    """Byte order, base type, coordinate dimension and the offset after the header."""
    endian = "<" if buf[pos] == 1 else ">"
    code = struct.unpack_from(endian + "I", buf, pos + 1)[0]
    pos += 5
    dims = 2
    if code & 0x20000000:  # extended WKB: an SRID follows the type
        pos += 4
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    code &= 0x0FFFFFFF
    if code > 1000:  # ISO WKB: Z = 1000s, M = 2000s, ZM = 3000s
        dims += {1: 1, 2: 1, 3: 2}[code // 1000]
        code %= 1000
    return endian, code, dims, pos


def _read_polygon(buf: bytes, pos: int, endian: str, dims: int, rings: list) -> int:
    nrings = struct.unpack_from(endian + "I", buf, pos)[0]
    pos += 4
    dt = np.dtype(np.float64).newbyteorder(endian)
    for _ in range(nrings):
        npts = struct.unpack_from(endian + "I", buf, pos)[0]
        pos += 4
        coords = np.frombuffer(buf, dtype=dt, count=npts * dims, offset=pos).reshape(npts, dims)
        rings.append(coords[:, :2].astype(np.float64))
        pos += npts * dims * 8
    return pos


def parse_wkb(buf: bytes) -> tuple[str, list[list[np.ndarray]]]:
    """Geometry type name and parts -> rings -> (n, 2) coordinate arrays."""
    endian, code, dims, pos = _wkb_header(buf, 0)
    if code == WKB_POLYGON:
        rings: list = []
        _read_polygon(buf, pos, endian, dims, rings)
        return "Polygon", [rings]
    if code == WKB_MULTIPOLYGON:
        nparts = struct.unpack_from(endian + "I", buf, pos)[0]
        pos += 4
        parts = []
        for _ in range(nparts):
            e2, _code, d2, pos = _wkb_header(buf, pos)
            rings = []
            pos = _read_polygon(buf, pos, e2, d2, rings)
            parts.append(rings)
        return "MultiPolygon", parts
    raise ValueError(f"unsupported WKB geometry type {code}")


def geometry_kind(buf: bytes) -> str:
    """Type name of a WKB geometry, with " Z" if its points have heights."""
    _, code, dims, _ = _wkb_header(buf, 0)
    return {WKB_POLYGON: "Polygon", WKB_MULTIPOLYGON: "MultiPolygon"}[code] + (" Z" if dims > 2 else "")


def _list(offsets: list[int], values: pa.Array, mask=None) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


@arrow_udf(DECODED)
def decode_wkb(wkb: pa.Array) -> pa.Array:
    """WKB Polygon / MultiPolygon to (geom_type, polygons); null stays null."""
    xs: list[np.ndarray] = []
    ys: list[np.ndarray] = []
    ring_off, poly_off, geom_off = [0], [0], [0]
    types, nulls = [], []
    npts = nrings = nparts = 0
    for value in wkb.to_pylist():
        if value is None:
            types.append(None)
            nulls.append(True)
            geom_off.append(nparts)
            continue
        name, parts = parse_wkb(value)
        types.append(name)
        nulls.append(False)
        for rings in parts:
            for coords in rings:
                xs.append(coords[:, 0])
                ys.append(coords[:, 1])
                npts += len(coords)
                ring_off.append(npts)
            nrings += len(rings)
            poly_off.append(nrings)
        nparts += len(parts)
        geom_off.append(nparts)
    x = np.concatenate(xs) if xs else np.empty(0)
    y = np.concatenate(ys) if ys else np.empty(0)
    points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], fields=list(_POINT_ARROW))
    mask = pa.array(nulls, pa.bool_())
    polygons = _list(geom_off, _list(poly_off, _list(ring_off, points)), mask=mask)
    return pa.StructArray.from_arrays([pa.array(types, pa.string()), polygons],
                                      names=["geom_type", "polygons"], mask=mask)


def polygon_wkb(rings: list[np.ndarray]) -> bytes:
    """Little-endian 2D WKB Polygon from (n, 2) ring arrays."""
    out = [struct.pack("<BII", 1, WKB_POLYGON, len(rings))]
    for coords in rings:
        out.append(struct.pack("<I", len(coords)))
        out.append(np.ascontiguousarray(coords, dtype="<f8").tobytes())
    return b"".join(out)


@arrow_udf(BinaryType())
def encode_polygon_wkb(polygon: pa.Array) -> pa.Array:
    """One polygon (rings of points) to little-endian 2D WKB; null stays null."""
    rings = polygon.values
    points = rings.values
    x = points.field("x").to_numpy(zero_copy_only=False)
    y = points.field("y").to_numpy(zero_copy_only=False)
    poly_off = polygon.offsets.to_numpy()
    ring_off = rings.offsets.to_numpy()
    valid = polygon.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in range(len(polygon)):
        if not valid[i]:
            out.append(None)
            continue
        parts = []
        for r in range(poly_off[i], poly_off[i + 1]):
            a, b = ring_off[r], ring_off[r + 1]
            parts.append(np.column_stack([x[a:b], y[a:b]]))
        out.append(polygon_wkb(parts))
    return pa.array(out, pa.binary())


# ---------------------------------------------------------------- WKT text

def wkt_number(v: Column) -> Column:
    """A coordinate rounded to 6 decimals, trailing zeros and point dropped."""
    text = F.regexp_replace(v.try_cast("decimal(18,6)").cast("string"), r"\.?0+$", "")
    return F.when(F.isnan(v), F.lit("NaN")).otherwise(text)


def _ring_text(ring: Column) -> Column:
    pts = F.transform(ring, lambda p: F.concat(wkt_number(p["x"]), F.lit(" "), wkt_number(p["y"])))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _polygon_text(polygon: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(polygon, _ring_text), ", "), F.lit(")"))


def polygon_wkt(polygon: Column) -> Column:
    """WKT of one polygon: 'POLYGON ((x y, ...), (...))'."""
    return F.concat(F.lit("POLYGON "), _polygon_text(polygon))


def geometry_wkt(geom_type: Column, polygons: Column) -> Column:
    """WKT of a decoded geometry, keeping its stored type and part order."""
    multi = F.concat(F.lit("MULTIPOLYGON ("),
                     F.array_join(F.transform(polygons, _polygon_text), ", "), F.lit(")"))
    return F.when(geom_type == "Polygon", polygon_wkt(polygons[0])) \
        .when(geom_type == "MultiPolygon", multi)


# ------------------------------------------------------ equal-area projection

# US National Atlas equal-area plane (EPSG:2163): spherical Lambert azimuthal
# equal-area projection, sphere radius 6370997 m, centre 45 N, 100 W.
LAEA_RADIUS = 6370997.0
LAEA_LAT0 = math.radians(45.0)
LAEA_LON0 = math.radians(-100.0)


def laea_point(p: Column) -> Column:
    """Project a (lon, lat) point in degrees to the equal-area plane in metres."""
    phi = F.radians(p["y"])
    dl = F.radians(p["x"]) - F.lit(LAEA_LON0)
    sin0, cos0 = math.sin(LAEA_LAT0), math.cos(LAEA_LAT0)
    k = F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(sin0) * F.sin(phi)
                             + F.lit(cos0) * F.cos(phi) * F.cos(dl)))
    x = F.lit(LAEA_RADIUS) * k * F.cos(phi) * F.sin(dl)
    y = F.lit(LAEA_RADIUS) * k * (F.lit(cos0) * F.sin(phi) - F.lit(sin0) * F.cos(phi) * F.cos(dl))
    return F.struct(x.alias("x"), y.alias("y"))


def ring_shoelace(ring: Column) -> Column:
    """Absolute planar area of a ring of projected points.

    Vertices are shifted to the first one before the shoelace sum, which
    keeps precision for small rings far from the origin and makes the
    closing edge contribute nothing.
    """
    init = F.struct(F.lit(None).cast("double").alias("x0"), F.lit(None).cast("double").alias("y0"),
                    F.lit(0.0).alias("px"), F.lit(0.0).alias("py"), F.lit(0.0).alias("acc"))

    def step(s, q):
        first = s["x0"].isNull()
        x0 = F.coalesce(s["x0"], q["x"])
        y0 = F.coalesce(s["y0"], q["y"])
        dx, dy = q["x"] - x0, q["y"] - y0
        term = F.when(first, F.lit(0.0)).otherwise(s["px"] * dy - dx * s["py"])
        return F.struct(x0.alias("x0"), y0.alias("y0"), dx.alias("px"), dy.alias("py"),
                        (s["acc"] + term).alias("acc"))

    return F.abs(F.aggregate(ring, init, step, lambda s: s["acc"])) / 2.0


def polygon_area(polygon: Column) -> Column:
    """Area of one projected polygon: shell less holes."""
    signed = F.transform(polygon, lambda r, i: F.when(i == 0, ring_shoelace(r))
                         .otherwise(-ring_shoelace(r)))
    return F.aggregate(signed, F.lit(0.0), lambda a, b: a + b)


def project_polygons(polygons: Column) -> Column:
    """Project every vertex of a decoded geometry to the equal-area plane."""
    return F.transform(polygons, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, laea_point)))


def equal_area_m2(polygons: Column) -> Column:
    """Equal-area size in square metres of a decoded WGS84 geometry (parts summed)."""
    areas = F.transform(project_polygons(polygons), polygon_area)
    return F.aggregate(areas, F.lit(0.0), lambda a, b: a + b)
