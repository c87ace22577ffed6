"""OGC validity of polygon geometries as distributed Spark jobs.

A geometry is valid when its coordinates are finite; every ring is closed,
has at least four points once consecutive repeats are removed and does not
cross or touch itself; the rings of a polygon meet at most at single
points and never along a segment; holes lie inside their shell and not
inside each other; the touches between rings do not cut the interior
apart; and, for a multipolygon, parts do not overlap and touch only at
points.

Nothing here loops over geometries or sends one geometry to one task:

1. Ring checks and a per-geometry grid (origin; square cells with sides of
   twice the median segment extent) are array expressions on each row.
2. Rings are exploded to segments and every segment is listed in the grid
   cells its line passes through. A self-join on (geometry, cell) yields
   the candidate segment pairs, so a 40,000-vertex coastline costs about
   linear work spread over many tasks, not a quadratic test in one. Crowded
   cells are cut into strips first.
3. Pairs are classified by orientation signs: proper crossings, collinear
   overlaps and point touches.
4. Hole and part containment uses ray crossing counts: test vertices are
   joined to the segments in the same horizontal band of the grid. Only
   geometries with holes or several parts take this step.
5. Touches between rings form a small graph per polygon; label propagation
   finds its components and a component with as many edges as nodes holds a
   cycle, which means the touches enclose part of the interior. Only
   polygons with two or more touch points can hold a cycle, so usually no
   round runs at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadatlas.operators.joins import by_key
from loadatlas.session import scratch_root

# Relative padding of cell ranges, so rounding never drops a cell a segment touches.
_PAD = 1e-9
# Cells with more segments than this are cut into strips that hold about so many on average.
CROWDED, STRIP_SEGMENTS = 32, 8
STRIP_PAD = 1e-6
SEG_COLS = ("part", "ring", "seg", "nseg", "x1", "y1", "x2", "y2")


def _finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _between(v, a, b) -> Column:
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def _ring_steps(r: Column) -> Column:
    """Per segment of a ring: max(|dx|, |dy|)."""
    last = F.greatest(F.size(r) - 1, F.lit(1))
    return F.zip_with(F.slice(r, 1, last), F.slice(r, 2, last),
                      lambda a, b: F.greatest(F.abs(b["x"] - a["x"]), F.abs(b["y"] - a["y"])))


def _median_step(rings: Column) -> Column:
    steps = F.array_sort(F.filter(F.flatten(F.transform(rings, _ring_steps)),
                                  lambda v: v.isNotNull() & (v > 0)))
    return F.when(F.size(steps) > 0, F.element_at(steps, (F.size(steps) / 2).cast("int") + 1))


def with_grid(geoms: DataFrame) -> DataFrame:
    """Add per-geometry grid origin ``gx, gy``, cell sizes ``csx, csy`` and shape flags.

    Cells are squares with sides of twice the median segment extent
    (max of |dx|, |dy|), so a cell holds a few segments even when a few long
    segments would inflate a mean.
    """
    polys = F.col("polygons")
    rings = F.flatten(polys)
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    g = geoms.select("*", F.array_min(xs).alias("gx"), F.array_min(ys).alias("gy"),
                     F.array_max(xs).alias("_mx"), F.array_max(ys).alias("_my"),
                     _median_step(rings).alias("_step"),
                     F.size(polys).alias("nparts"),
                     F.exists(polys, lambda p: F.size(p) > 1).alias("has_holes"))
    extent = F.greatest(F.col("_mx") - F.col("gx"), F.col("_my") - F.col("gy"), F.lit(1e-9))

    def side(step):
        cell = F.greatest(F.lit(2.0) * F.coalesce(step, extent), extent / F.lit(1e6))
        return F.when(_finite(cell), cell).otherwise(F.lit(1.0))

    cell = side(F.col("_step"))
    return g.withColumn("csx", cell).withColumn("csy", cell).drop("_mx", "_my", "_step") \
        .withColumn("complex", (F.col("nparts") > 1) | F.col("has_holes"))


def rings_of(geoms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ring: keys, grid, part, ring, cleaned vertices and ring checks."""
    carry = list(keys) + ["gx", "gy", "csx", "csy", "nparts", "complex"]
    parts = geoms.select(*carry, F.posexplode("polygons").alias("part", "poly"))
    rings = parts.select(*carry, "part", F.posexplode("poly").alias("ring", "pts"))
    clean = F.filter(F.col("pts"), lambda p, i: (i == 0) | (p != F.col("pts")[i - 1]))
    rings = rings.withColumn("pts", clean)
    n = F.size("pts")
    closed = F.col("pts")[0] == F.col("pts")[n - 1]
    finite = F.forall("pts", lambda p: _finite(p["x"]) & _finite(p["y"]))
    return rings.withColumn("ring_ok", (n >= 4) & closed & finite)


def segments_of(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ring segment with its end points and the ring's segment count."""
    pts = F.col("pts")
    pairs = F.zip_with(F.slice(pts, 1, F.size(pts) - 1), F.slice(pts, 2, F.size(pts)),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    carry = list(keys) + ["gx", "gy", "csx", "csy", "complex"]
    segs = rings.where(F.size(pts) >= 2).select(
        *carry, "part", "ring", (F.size(pts) - 1).alias("nseg"),
        F.posexplode(pairs).alias("seg", "s"))
    return segs.select(*carry, "part", "ring", "nseg", "seg",
                       F.col("s.a.x").alias("x1"), F.col("s.a.y").alias("y1"),
                       F.col("s.b.x").alias("x2"), F.col("s.b.y").alias("y2"))


def _cells(seg: DataFrame) -> DataFrame:
    """List each segment in every grid cell its line passes through.

    Columns are enumerated along x; within a column the segment's y range
    there gives the rows. Work is proportional to the segment's length in
    cells, also for long diagonal segments. A cell is ``cell`` = (column, row).
    """
    csx, csy, gx, gy = F.col("csx"), F.col("csy"), F.col("gx"), F.col("gy")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    lo_x, hi_x = F.least(x1, x2), F.greatest(x1, x2)
    c0 = F.floor((lo_x - gx - csx * _PAD) / csx)
    c1 = F.floor((hi_x - gx + csx * _PAD) / csx)
    dx = x2 - x1

    def rows_in(cx):
        xa = F.greatest(lo_x, gx + cx * csx)
        xb = F.least(hi_x, gx + (cx + 1) * csx)
        ya = F.when(dx == 0, y1).otherwise(y1 + (xa - x1) * (y2 - y1) / dx)
        yb = F.when(dx == 0, y2).otherwise(y1 + (xb - x1) * (y2 - y1) / dx)
        r0 = F.floor((F.least(ya, yb) - gy - csy * _PAD) / csy)
        r1 = F.floor((F.greatest(ya, yb) - gy + csy * _PAD) / csy)
        return F.transform(F.sequence(r0, r1), lambda cy: F.struct(cx.alias("col"), cy.alias("row")))

    cells = F.flatten(F.transform(F.sequence(c0, c1), rows_in))
    return seg.select(*seg.columns, F.explode(cells).alias("cell"))


def _strips(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut crowded cells into strips: adds ``strip``, with a row for each one that a segment reaches.

    Strips run along the axis in which the cell's segments are longer, so many
    narrow parallel segments, such as the teeth of a comb, fall apart into
    strips of a few. Elsewhere ``strip`` is 0.
    """
    around = Window.partitionBy(*keys, "cell")
    long_x, long_y = (F.avg(F.least(F.abs(F.col(f"{c}2") - F.col(f"{c}1")), F.col(f"cs{c}"))).over(around) for c in "xy")
    counted = cells.select("*", F.count("*").over(around).alias("held"), (long_x <= long_y).alias("cut_x"))
    number = F.when(F.col("held") > CROWDED, F.ceil(F.col("held") / STRIP_SEGMENTS)).otherwise(F.lit(1))

    def reach(c: str, place: str) -> list[Column]:
        """First and last strip along one axis, counted from the cell's edge."""
        side = F.col(f"cs{c}")
        edge = F.col(f"g{c}") + F.col(f"cell.{place}") * side
        return [F.greatest(F.lit(0), F.least(number - 1, F.floor((end - edge) / side * number + pad))).cast("int")
                for end, pad in ((F.least(f"{c}1", f"{c}2"), -STRIP_PAD), (F.greatest(f"{c}1", f"{c}2"), STRIP_PAD))]

    first, last = (F.when(F.col("cut_x"), x).otherwise(y) for x, y in zip(reach("x", "col"), reach("y", "row")))
    return counted.select(*cells.columns, F.explode(F.sequence(first, last)).alias("strip"))


def _contacts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidate segment pairs sharing a strip of a cell, classified.

    Returns ``bad`` (a crossing, an overlap, or a self-touch of one ring),
    ``meets`` (point touches between different rings) with the touch flags
    ``t1``-``t4`` of the four end points, and ``ring_touch`` for those between
    rings of one part.
    """
    place = ["cell", "strip"]
    a = cells.select(*keys, *place, "gy", "csy", *[F.col(c).alias(f"a_{c}") for c in SEG_COLS])
    b = cells.select(*keys, *place, *[F.col(c).alias(f"b_{c}") for c in SEG_COLS if c != "nseg"])
    first = (F.col("a_part") < F.col("b_part")) | (
        (F.col("a_part") == F.col("b_part")) & ((F.col("a_ring") < F.col("b_ring")) | (
            (F.col("a_ring") == F.col("b_ring")) & (F.col("a_seg") < F.col("b_seg")))))
    ax1, ay1, ax2, ay2 = (F.col(f"a_{c}") for c in ("x1", "y1", "x2", "y2"))
    bx1, by1, bx2, by2 = (F.col(f"b_{c}") for c in ("x1", "y1", "x2", "y2"))
    boxes = (F.least(ax1, ax2) <= F.greatest(bx1, bx2)) & (F.least(bx1, bx2) <= F.greatest(ax1, ax2)) \
        & (F.least(ay1, ay2) <= F.greatest(by1, by2)) & (F.least(by1, by2) <= F.greatest(ay1, ay2))
    pairs = a.join(by_key(b), list(keys) + place).where(first & boxes)
    ids = list(keys) + ["gy", "csy", "a_part", "a_ring", "a_seg", "a_nseg", "b_part", "b_ring", "b_seg"]
    coords = ["a_x1", "a_y1", "a_x2", "a_y2", "b_x1", "b_y1", "b_x2", "b_y2"]
    staged = pairs.select(*ids, *coords,
                          _orient(ax1, ay1, ax2, ay2, bx1, by1).alias("d1"),
                          _orient(ax1, ay1, ax2, ay2, bx2, by2).alias("d2"),
                          _orient(bx1, by1, bx2, by2, ax1, ay1).alias("d3"),
                          _orient(bx1, by1, bx2, by2, ax2, ay2).alias("d4"))
    d1, d2, d3, d4 = (F.col(c) for c in ("d1", "d2", "d3", "d4"))
    proper = (F.signum(d1) * F.signum(d2) < 0) & (F.signum(d3) * F.signum(d4) < 0)
    collinear = (d1 == 0) & (d2 == 0)
    vertical = ax1 == ax2
    alo = F.when(vertical, F.least(ay1, ay2)).otherwise(F.least(ax1, ax2))
    ahi = F.when(vertical, F.greatest(ay1, ay2)).otherwise(F.greatest(ax1, ax2))
    blo = F.when(vertical, F.least(by1, by2)).otherwise(F.least(bx1, bx2))
    bhi = F.when(vertical, F.greatest(by1, by2)).otherwise(F.greatest(bx1, bx2))
    overlap = collinear & (F.least(ahi, bhi) > F.greatest(alo, blo))
    t1 = (d1 == 0) & _between(bx1, ax1, ax2) & _between(by1, ay1, ay2)
    t2 = (d2 == 0) & _between(bx2, ax1, ax2) & _between(by2, ay1, ay2)
    t3 = (d3 == 0) & _between(ax1, bx1, bx2) & _between(ay1, by1, by2)
    t4 = (d4 == 0) & _between(ax2, bx1, bx2) & _between(ay2, by1, by2)
    flags = staged.select(*ids, *coords, proper.alias("proper"), overlap.alias("overlap"),
                          t1.alias("t1"), t2.alias("t2"), t3.alias("t3"), t4.alias("t4"))
    same_ring = (F.col("a_part") == F.col("b_part")) & (F.col("a_ring") == F.col("b_ring"))
    adjacent = same_ring & ((F.col("b_seg") == F.col("a_seg") + 1) | (
        (F.col("a_seg") == 0) & (F.col("b_seg") == F.col("a_nseg") - 1)))
    touches = F.col("t1") | F.col("t2") | F.col("t3") | F.col("t4")
    bad = F.when(adjacent, F.col("overlap")) \
        .when(same_ring, F.col("proper") | F.col("overlap") | touches) \
        .otherwise(F.col("proper") | F.col("overlap"))
    meets = ~same_ring & ~F.col("proper") & ~F.col("overlap") & touches
    return flags.select(*keys, *coords, "gy", "csy", "a_part", "a_ring", "a_seg", "b_part", "b_ring", "b_seg",
                        "t1", "t2", "t3", "t4", bad.alias("bad"), meets.alias("meets"),
                        (meets & (F.col("a_part") == F.col("b_part"))).alias("ring_touch"))


def _piece_middles(contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, part, ring, gy, csy, x, y): a point on each piece of the segments that other rings touch.

    Rings that neither cross nor overlap can only change sides where they
    touch. So each piece of a segment between two contact points lies wholly
    inside or wholly outside another ring, and its middle tells which.
    """
    sides = []
    for own, other, flags in (("a", "b", ("t1", "t2")), ("b", "a", ("t3", "t4"))):
        touched = F.array(*[F.when(F.col(t), F.struct(F.col(f"{other}_x{i}").alias("x"), F.col(f"{other}_y{i}").alias("y")))
                            for i, t in enumerate(flags, 1)])
        sides.append(contacts.where("meets").select(
            *keys, "gy", "csy", *[F.col(f"{own}_{c}").alias(c) for c in ("part", "ring", "seg", "x1", "y1", "x2", "y2")],
            F.explode(F.filter(touched, lambda p: p.isNotNull())).alias("p")))
    segment = [*keys, "gy", "csy", "part", "ring", "seg", "x1", "y1", "x2", "y2"]
    cut = sides[0].unionByName(sides[1]).groupBy(*segment).agg(F.collect_set("p").alias("touched"))
    ends = [F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y")) for i in (1, 2)]
    along = F.array_sort(F.array_union("touched", F.array(*ends)), lambda a, b: F.when(
        F.abs(F.col("x2") - F.col("x1")) >= F.abs(F.col("y2") - F.col("y1")), F.signum(a["x"] - b["x"]))
        .otherwise(F.signum(a["y"] - b["y"])).cast("int"))
    cut = cut.withColumn("along", along).where(F.size("along") > 2)
    middles = F.zip_with(F.slice("along", 1, F.size("along") - 1), F.slice("along", 2, F.size("along") - 1),
                         lambda a, b: F.struct(((a["x"] + b["x"]) / 2).alias("x"), ((a["y"] + b["y"]) / 2).alias("y")))
    return cut.select(*keys, "part", "ring", "gy", "csy", F.explode(middles).alias("p"))


def _touch_points(contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, part, ring, x, y): each point where a ring touches another ring of its part."""
    t = contacts.where("ring_touch")
    pts = F.filter(F.array(
        F.when(F.col("t1"), F.struct(F.col("b_x1").alias("x"), F.col("b_y1").alias("y"))),
        F.when(F.col("t2"), F.struct(F.col("b_x2").alias("x"), F.col("b_y2").alias("y"))),
        F.when(F.col("t3"), F.struct(F.col("a_x1").alias("x"), F.col("a_y1").alias("y"))),
        F.when(F.col("t4"), F.struct(F.col("a_x2").alias("x"), F.col("a_y2").alias("y")))),
        lambda p: p.isNotNull())
    t = t.select(*keys, F.col("a_part").alias("part"), "a_ring", "b_ring", F.explode(pts).alias("p"))
    return t.select(*keys, "part", F.col("a_ring").alias("ring"), "p.x", "p.y").unionByName(
        t.select(*keys, "part", F.col("b_ring").alias("ring"), "p.x", "p.y")).distinct()


def _containment(rings: DataFrame, seg: DataFrame, contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Geometries with a hole outside its shell, nested holes, or overlapping parts.

    Test vertices are the vertices and segment middles of every hole, and of
    every shell of multipolygons with two or more parts; segments that other
    rings touch are tested piece by piece. Each test vertex is joined to the
    segments of its horizontal grid band and counts crossings of a ray
    towards +x.
    """
    tested = rings.where(F.col("complex") & ((F.col("ring") > 0) | (F.col("nparts") > 1)))
    last = F.greatest(F.size("pts") - 1, F.lit(1))
    vertices = F.slice("pts", 1, last)
    # A ring inscribed in another has all its vertices on it; the middles of its segments tell.
    middles = F.zip_with(vertices, F.slice("pts", 2, last), lambda a, b: F.struct(
        ((a["x"] + b["x"]) / 2).alias("x"), ((a["y"] + b["y"]) / 2).alias("y")))
    pts = tested.select(*keys, "part", "ring", "gy", "csy",
                        F.posexplode(F.concat(vertices, middles)).alias("vid", "p"))
    pieces = _piece_middles(contacts, keys)
    pts = pts.withColumn("vid", F.col("vid").cast("long")).unionByName(
        pieces.withColumn("vid", F.xxhash64("p.x", "p.y")))
    pts = pts.select(*keys, F.col("part").alias("p_part"), F.col("ring").alias("p_ring"), "vid",
                     F.col("p.x").alias("px"), F.col("p.y").alias("py"),
                     F.floor((F.col("p.y") - F.col("gy")) / F.col("csy")).alias("band"))

    pad = F.col("csy") * _PAD
    b0 = F.floor((F.least("y1", "y2") - F.col("gy") - pad) / F.col("csy"))
    b1 = F.floor((F.greatest("y1", "y2") - F.col("gy") + pad) / F.col("csy"))
    band_seg = seg.where("complex").select(*keys, "part", "ring", "x1", "y1", "x2", "y2",
                                           F.explode(F.sequence(b0, b1)).alias("band"))
    j = pts.join(by_key(band_seg), list(keys) + ["band"])
    hole_pt = F.col("p_ring") > 0
    target = F.when(hole_pt, (F.col("part") == F.col("p_part")) & (F.col("ring") != F.col("p_ring"))) \
        .otherwise(F.col("part") != F.col("p_part"))
    px, py = F.col("px"), F.col("py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    in_band = (F.least(y1, y2) <= py) & (py <= F.greatest(y1, y2))
    j = j.where(target & in_band)
    crosses = F.when(y1 != y2, ((y1 > py) != (y2 > py))
                     & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))).otherwise(F.lit(False))
    on_seg = (_orient(x1, y1, x2, y2, px, py) == 0) & _between(px, x1, x2) & _between(py, y1, y2)
    per_ring = j.groupBy(*keys, "p_part", "p_ring", "vid", "part", "ring").agg(
        F.sum(crosses.cast("int")).alias("cross"), F.max(on_seg).alias("on"))

    vertex = list(keys) + ["p_part", "p_ring", "vid"]
    # A hole vertex inside or on its shell; a vertex with no row for the shell is outside.
    inside_shell = per_ring.where((F.col("p_ring") > 0) & (F.col("ring") == 0)) \
        .where((F.col("cross") % 2 == 1) | F.col("on")).select(*vertex)
    hole_pts = pts.where(F.col("p_ring") > 0).select(*vertex)
    hole_out = hole_pts.join(inside_shell, vertex, "left_anti").select(*keys)
    # A hole vertex strictly inside another hole.
    nested = per_ring.where((F.col("p_ring") > 0) & (F.col("ring") > 0)) \
        .where((F.col("cross") % 2 == 1) & ~F.col("on")).select(*keys)
    # A shell vertex strictly inside another part (shell less holes).
    per_part = per_ring.where(F.col("p_ring") == 0).groupBy(*keys, "p_part", "vid", "part").agg(
        F.sum("cross").alias("cross"), F.max("on").alias("on"))
    overlapping = per_part.where((F.col("cross") % 2 == 1) & ~F.col("on")).select(*keys)
    return hole_out.unionByName(nested).unionByName(overlapping)


def _touch_cycles(touches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Polygons whose ring touches enclose part of the interior.

    Nodes are rings and touch points; an edge joins a ring to each point
    where it touches another ring of the same polygon. Minimum-label
    propagation finds components; every round also takes over the label of
    the node a label names, so rounds grow with the logarithm of a chain's
    length. A component with at least as many edges as nodes contains a cycle.
    """
    grp = list(keys) + ["part"]
    scratch_root(touches.sparkSession)  # checkpoints go to the shared checkpoint folder
    # A cycle needs two distinct touch points in one polygon part.
    multi = touches.groupBy(*grp).agg(F.count_distinct("x", "y").alias("n")) \
        .where(F.col("n") >= 2).select(*grp)
    edges = touches.join(multi, grp, "left_semi").select(
        *grp, F.concat(F.lit("r"), F.col("ring").cast("string")).alias("u"),
        F.concat(F.lit("p"), F.col("x").cast("string"), F.lit(","),
                 F.col("y").cast("string")).alias("v")).distinct().persist()
    if edges.limit(1).count() == 0:
        return edges.select(*keys).limit(0)
    nodes = edges.select(*grp, F.col("u").alias("n")).unionByName(
        edges.select(*grp, F.col("v").alias("n"))).distinct()
    labels = nodes.withColumn("label", F.col("n")).persist()
    while True:
        lu = labels.select(*grp, F.col("n").alias("u"), F.col("label").alias("lu"))
        lv = labels.select(*grp, F.col("n").alias("v"), F.col("label").alias("lv"))
        e = edges.join(lu, grp + ["u"]).join(lv, grp + ["v"])
        m = F.least("lu", "lv")
        proposals = e.select(*grp, F.col("u").alias("n"), m.alias("label")).unionByName(
            e.select(*grp, F.col("v").alias("n"), m.alias("label"))).unionByName(labels)
        # Checkpointing each round keeps the plan from growing with the rounds.
        new = proposals.groupBy(*grp, "n").agg(F.min("label").alias("label"))
        named = new.select(*grp, F.col("n").alias("label"), F.col("label").alias("further"))
        new = new.join(named, grp + ["label"]).select(*grp, "n", F.col("further").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), grp + ["n"]) \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    comp_nodes = labels.groupBy(*grp, "label").agg(F.count("*").alias("nv"))
    comp_edges = edges.join(labels.select(*grp, F.col("n").alias("u"), "label"), grp + ["u"]) \
        .groupBy(*grp, "label").agg(F.count("*").alias("ne"))
    cyc = comp_nodes.join(comp_edges, grp + ["label"]).where(F.col("ne") >= F.col("nv"))
    return cyc.select(*keys)


def geometry_validity(geoms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``is_valid`` for each row of ``geoms`` (a ``polygons`` column).

    Each row is tested as one geometry: all its parts together. To test
    polygon parts on their own, pass one part per row. A null geometry is
    invalid. Only keys and flags leave this function; geometries are never
    shuffled by it except as segments.
    """
    keys = list(keys)
    present = geoms.where(F.col("polygons").isNotNull()).select(*keys, "polygons")
    # No grid fits a geometry that reaches to infinity; it is settled here.
    finite = F.forall(F.flatten(F.flatten("polygons")), lambda p: _finite(p["x"]) & _finite(p["y"]))
    rings = rings_of(with_grid(present.where(finite)), keys)
    bad_rings = rings.where(~F.col("ring_ok")).select(*keys).unionByName(present.where(~finite).select(*keys))

    # Flat segment rows are cached (cheap to store); nested vertex arrays are not.
    seg = segments_of(rings.where(F.col("ring_ok")), keys).persist()
    contacts = _contacts(_strips(_cells(seg), keys), keys).persist()
    bad_pairs = contacts.where(F.col("bad")).select(*keys)
    invalid = bad_rings.unionByName(bad_pairs)
    # Rings rarely touch and most geometries have neither holes nor several
    # parts; the cached flags show whether those steps have anything to do.
    if contacts.where("ring_touch").limit(1).count() > 0:
        invalid = invalid.unionByName(_touch_cycles(_touch_points(contacts, keys), keys))
    if rings.where("complex").limit(1).count() > 0:
        invalid = invalid.unionByName(_containment(rings.where(F.col("ring_ok")), seg, contacts, keys))
    # Keys of invalid geometries only: computed once, then joined back by their
    # measured size (a broadcast when small), so the rows are not shuffled.
    invalid = invalid.distinct().withColumn("_bad", F.lit(True)).persist()
    invalid.count()
    out = geoms.select(*keys, F.col("polygons").isNotNull().alias("_present")) \
        .join(invalid, keys, "left")
    return out.select(*keys, (F.col("_present") & F.col("_bad").isNull()).alias("is_valid"))
