"""Connected components of a graph held in a DataFrame of edges.

Large-star and small-star steps (Kiveris et al., 2014) hang every node on the
smallest node it can reach. A node's neighbours are never gathered: each step
aggregates minima and joins them back, so a node with very many edges is
spread over tasks. Steps go on until every node hangs on the smallest one directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Written and read back: the next step neither repeats this one nor loses it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _settled(tree: DataFrame) -> bool:
    """Whether each node of ``tree`` (a, b; b is smaller) hangs on one other that hangs on none."""
    ends = tree.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Rows with a null end are left out.
    """
    nodes = (edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct())
    tree = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tree = stored(tree, "edges")
    while not _settled(tree):
        # Large star: larger neighbours of a node move to the smallest node around it.
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tree = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .where("a <> b").distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = tree.groupBy("a").agg(F.min("b").alias("m"))
        tree = (tree.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        tree = stored(tree, "edges")
    return (nodes.join(tree.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def joined_components(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) with further ``links`` (a, b) between their nodes, or to new ones.

    Links inside a component are dropped and the others connect whole
    components, so what was connected before isn't gone through again.
    """
    if groups is None:
        return connected_components(links)
    side = [groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in ("a", "b")]
    between = (links.join(side[0], "a", "left").join(side[1], "b", "left")
               .select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))
    moved = stored(connected_components(stored(between.distinct(), "links")), "moved")
    new = moved.join(groups.select("node"), "node", "left_anti")
    return (groups.join(moved.select(F.col("node").alias("component"), F.col("component").alias("further")), "component", "left")
            .select("node", F.coalesce("further", "component").alias("component")).unionByName(new))
