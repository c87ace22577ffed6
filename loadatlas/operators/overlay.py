"""Area that two sets of polygons share, found cell by cell.

Each polygon is cut along a square grid in the projected plane, so that a
territory as large as a state becomes many small pieces and only pieces of the
same cell meet. A piece is its directed edges: shells run anticlockwise and
holes clockwise, so on a line through the cell the edges passed so far, counted
with their directions, tell how many polygons cover a point. Pieces are
combined by putting their edges together, and ground covered several times
still counts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from loadatlas.functions import geometry as G
from loadatlas.operators.joins import by_key

# Side of a grid cell in metres: about the size of a town.
CELL_M = 8192.0
# Edges that swap sides by less than this (metres) are taken as touching.
TOUCH_M = 1e-9
# Edge and strip pairs held in memory at a time.
BLOCK_PAIRS = 1_000_000

PIECES = ArrayType(StructType([StructField("cell_x", IntegerType()), StructField("cell_y", IntegerType()),
                               StructField("edges", BinaryType())]))


def _half(ring: np.ndarray, axis: int, bound: float, below: bool) -> np.ndarray:
    """The part of an unclosed ring on one side of a grid line.

    Where the ring runs along the line it keeps only the ends of that stretch.
    """
    side = bound - ring[:, axis] if below else ring[:, axis] - bound
    after, ahead = np.roll(side, -1), np.roll(ring, -1, axis=0)
    keep, cross = side >= 0, (side > 0) & (after < 0) | (side < 0) & (after > 0)
    share = np.divide(side, side - after, out=np.zeros_like(side), where=cross)
    cut = ring + share[:, None] * (ahead - ring)
    cut[:, axis] = bound
    points = np.stack([ring, cut], axis=1).reshape(-1, 2)[np.stack([keep, cross], axis=1).ravel()]
    on = points[:, axis] == bound
    return points[~(on & np.roll(on, 1) & np.roll(on, -1))]


def _oriented(ring: np.ndarray, hole: bool) -> np.ndarray:
    """The ring without its closing vertex, anticlockwise for shells, clockwise for holes."""
    ring = ring[:-1]
    x, y = (ring - ring[0]).T if len(ring) else (np.empty(0), np.empty(0))
    clockwise = np.dot(x, np.roll(y, -1)) < np.dot(y, np.roll(x, -1))
    return ring if clockwise == hole else ring[::-1]


def cut_polygon(rings: list[np.ndarray], cell: float) -> list[tuple[int, int, bytes]]:
    """One projected polygon as (cell_x, cell_y, edges) per grid cell that it reaches.

    Edges are float64 (x1, y1, x2, y2) from the cell's corner, without level ones.
    """
    rings = [_oriented(r, i > 0) for i, r in enumerate(rings)]
    rings = [r for r in rings if len(r) > 2]
    if not rings:
        return []
    low = np.floor(np.min([r.min(axis=0) for r in rings], axis=0) / cell).astype(int)
    high = np.floor(np.max([r.max(axis=0) for r in rings], axis=0) / cell).astype(int)
    out, waiting = [], [(rings, low, high)]
    while waiting:
        rings, low, high = waiting.pop()
        axis = int(np.argmax(high - low))
        if high[axis] == low[axis]:
            edges = np.concatenate([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings]) \
                - np.tile(low * cell, 2)
            edges = edges[edges[:, 1] != edges[:, 3]]
            if len(edges):
                out.append((int(low[0]), int(low[1]), edges.tobytes()))
            continue
        middle = (low[axis] + high[axis] + 1) // 2
        for below in (True, False):
            part = [h for r in rings if len(h := _half(r, axis, middle * cell, below)) > 2]
            if part:
                first, last = low.copy(), high.copy()
                (last if below else first)[axis] = middle - below
                waiting.append((part, first, last))
    return out


def _strips_area(x1, y1, x2, y2, turn, first_set, cuts) -> float:
    """Shared area between the lowest and highest of ``cuts``, which hold every edge end between them.

    Inside a strip no edge starts or ends. Where two swap sides the strip is
    cut once more, until every piece between neighbouring edges is a trapezoid.
    """
    slope = (x2 - x1) / (y2 - y1)
    while True:
        start = np.searchsorted(cuts, y1)
        count = np.maximum(np.minimum(np.searchsorted(cuts, y2), len(cuts) - 1) - start, 0)
        edge = np.repeat(np.arange(len(x1)), count)
        strip = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + start[edge]
        bottom = x1[edge] + (cuts[strip] - y1[edge]) * slope[edge]
        top = x1[edge] + (cuts[strip + 1] - y1[edge]) * slope[edge]
        order = np.lexsort((bottom + top, strip))
        edge, strip, bottom, top = edge[order], strip[order], bottom[order], top[order]
        together = strip[1:] == strip[:-1]
        # Neighbours halfway up that lie the other way round below or above.
        before, beyond = np.diff(bottom), np.diff(top)
        swap = np.flatnonzero(together & (np.minimum(before, beyond) < -TOUCH_M))
        before, beyond = np.abs(before[swap]), np.abs(beyond[swap])
        low, high = cuts[strip[swap]], cuts[strip[swap] + 1]
        finer = np.union1d(cuts, low + (high - low) * before / (before + beyond))
        if len(finer) == len(cuts):
            break
        cuts = finer
    covered = (np.cumsum(np.where(first_set[edge], turn[edge], 0)) > 0) \
        & (np.cumsum(np.where(first_set[edge], 0, turn[edge])) > 0)
    width = np.diff(bottom + top) / 2
    return float(np.sum((width * np.diff(cuts)[strip[:-1]])[covered[:-1] & together]))


def shared_area(a: bytes, b: bytes) -> float:
    """Area inside any polygon of ``a`` and any of ``b``, both edges of one cell."""
    sets = [np.frombuffer(s).reshape(-1, 4) for s in (a, b)]
    if not all(map(len, sets)):
        return 0.0
    low = max(s[:, [1, 3]].min() for s in sets)
    high = min(s[:, [1, 3]].max() for s in sets)
    if low >= high:
        return 0.0
    edges = np.concatenate(sets)
    first_set = np.arange(len(edges)) < len(sets[0])
    turn = np.where(edges[:, 3] < edges[:, 1], 1, -1)
    edges = np.where((turn > 0)[:, None], edges[:, [2, 3, 0, 1]], edges)
    near = (edges[:, 1] < high) & (edges[:, 3] > low)
    edges, first_set, turn = edges[near], first_set[near], turn[near]
    x1, y1, x2, y2 = edges.T
    cuts = np.unique(np.clip(np.concatenate([y1, y2]), low, high))
    # Strips are taken in blocks, so that long edges in a crowded cell don't fill the memory.
    change = np.bincount(np.searchsorted(cuts, np.maximum(y1, low)), minlength=len(cuts)) \
        - np.bincount(np.searchsorted(cuts, np.minimum(y2, high)), minlength=len(cuts))
    block = np.cumsum(np.cumsum(change)[:-1]) // BLOCK_PAIRS
    ends = np.append(np.flatnonzero(np.diff(block)) + 1, len(cuts) - 1)
    total, start = 0.0, 0
    for end in ends:
        here = (y1 < cuts[end]) & (y2 > cuts[start])
        total += _strips_area(x1[here], y1[here], x2[here], y2[here], turn[here], first_set[here],
                              cuts[start:end + 1])
        start = end
    return total


def _cutter(cell: float):
    @arrow_udf(PIECES)
    def cut(wkb: pa.Array) -> pa.Array:
        pieces = [None if value is None else
                  [dict(zip(("cell_x", "cell_y", "edges"), piece))
                   for rings in G.parse_wkb(value)[1] for piece in cut_polygon(rings, cell)]
                  for value in wkb.to_pylist()]
        kind = pa.struct([("cell_x", pa.int32()), ("cell_y", pa.int32()), ("edges", pa.binary())])
        return pa.array(pieces, pa.list_(kind))
    return cut


@arrow_udf(DoubleType())
def _shared_m2(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([shared_area(b"".join(x), b"".join(y))
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def covered_cells(parts: DataFrame, key: Column, name: str, cell: float = CELL_M) -> DataFrame:
    """Per ``key`` and grid cell, the edges of its valid polygon parts (column ``part``, in degrees).

    Pieces that repeat exactly are kept once, already before the shuffle.
    """
    plane = F.transform("part", lambda ring: F.transform(ring, G.laea_point))
    pieces = parts.select(key.alias(name), F.inline(_cutter(cell)(G.encode_polygon_wkb(plane))))
    return pieces.groupBy(name, "cell_x", "cell_y").agg(F.collect_set("edges").alias(f"{name}_edges"))


def overlap_areas(a: DataFrame, b: DataFrame) -> DataFrame:
    """Shared area (``overlap_m2``) of every key of ``a`` with every key of ``b`` that it meets.

    Both come from ``covered_cells``, with keys of different names and one cell size.
    """
    keys = [a.columns[0], b.columns[0]]
    met = a.join(by_key(b), ["cell_x", "cell_y"])
    return met.select(*keys, _shared_m2(*[f"{k}_edges" for k in keys]).alias("m2")) \
        .groupBy(*keys).agg(F.sum("m2").alias("overlap_m2"))
