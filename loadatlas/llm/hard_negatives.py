"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

All vectors are packed into trees by sort-tile-recursive packing: sorted into
tiles along one coordinate after another, until a tile is a small leaf with a
minimum bounding box. For an anchor, a box gives an interval for the inner
products of everything in it: each coordinate adds its own interval. A queue
opens the boxes with the highest possible score first. Boxes outside the window
of wanted scores are never opened, and the search ends at the first box that
lies strictly below the last of the answers found.

Every task holds one share of the anchors and one of the trees, so no task
grows with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadatlas.llm.components import stored
from loadatlas.llm.topk import exact_type

POSITIVES, NEGATIVES = 5, 3
# Percent of the positive's score that a hard negative's must reach and not exceed.
LOW_PERCENT, HIGH_PERCENT = 50, 95
LEAF_ROWS = 32
TREE_ROWS = 16_384
ANCHOR_ROWS = 16_384

_FOUND = "anchor long, goal int, vec_id long, score long"


def str_order(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Order of the rows in which every ``leaf_rows`` in a row form a tile."""
    width = vectors.shape[1]

    def tile(rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1 or axis == width:
            yield rows
            return
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
        slabs = max(2, round(leaves ** (1 / (width - axis))))
        step = -(-leaves // slabs) * leaf_rows  # whole leaves only
        for at in range(0, len(rows), step):
            yield from tile(rows[at: at + step], axis + 1)

    return np.concatenate([np.zeros(0, np.int64), *tile(np.arange(len(vectors)), 0)])


class BoxTree:
    """Vectors in packed order with the bounding boxes of their leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = str_order(vectors, leaf_rows)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.arange(0, len(ids), leaf_rows)
        self.leaf_rows = leaf_rows
        self.low = np.minimum.reduceat(self.vectors, self.starts).astype(np.float64)
        self.high = np.maximum.reduceat(self.vectors, self.starts).astype(np.float64)
        self.typed: dict[type, np.ndarray] = {}

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every anchor with every leaf, rounding allowed for."""
        up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
        least, most = up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T
        slack = 1e-12 * (np.abs(least) + np.abs(most)) + 1e-12 * np.abs(anchors).sum(axis=1, keepdims=True)
        return least - slack, most + slack

    def best(self, anchor: np.ndarray, own: int, label: int, same: bool, least: np.ndarray, most: np.ndarray,
             window: tuple[float, float], k: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scores in the window, ties to smaller ids.

        Only vectors with the same label count, or only those with another.
        """
        queue = np.flatnonzero((most >= window[0]) & (least <= window[1]))
        queue = queue[np.argsort(-most[queue], kind="stable")]
        vectors = self.typed.setdefault(kind, self.vectors.astype(kind))
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, opened = 0, 1
        while at < len(queue) and (len(scores) < k or most[queue[at]] >= scores[-1]):
            # Boxes are opened a few at a time, twice as many each time.
            rows = (self.starts[queue[at: at + opened], None] + np.arange(self.leaf_rows)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own)]
            new = (vectors[rows] @ anchor.astype(kind)).astype(np.int64)
            fits = (new >= window[0]) & (new <= window[1])
            ids, scores = np.append(ids, self.ids[rows[fits]]), np.append(scores, new[fits])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            at, opened = at + opened, 2 * opened
        return ids, scores


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A list column as rows of equal length; shorter lists are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, lengths.max(initial=0), 1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, vectors: DataFrame, tasks: tuple[int, int], k: int, same: bool) -> DataFrame:
    """For every anchor and each of its ``windows`` (goal, low, high), the ``k`` best of each tree."""

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if left.num_rows and right.num_rows:
            found = _matrix(right["v"])
            wanted = _matrix(left["v"], found.shape[1])
            found = np.pad(found, ((0, 0), (0, wanted.shape[1] - found.shape[1])))
            tree = BoxTree(right["vec_id"].to_numpy(), right["label"].to_numpy(), found)
            kind = exact_type(wanted, found)
            least, most = tree.intervals(wanted)
            rows = zip(left["anchor"].to_pylist(), left["vec_id"].to_pylist(), left["label"].to_pylist(),
                       left["windows"].to_pylist())
            for i, (anchor, own, label, windows) in enumerate(rows):
                for w in windows:
                    ids, scores = tree.best(wanted[i], own, label, same, least[i], most[i], (w["low"], w["high"]), k, kind)
                    for column, values in zip(columns, [np.full(len(ids), anchor), np.full(len(ids), w["goal"]), ids, scores]):
                        column.append(values)
        anchor, goal, ids, scores = map(np.concatenate, columns)
        return pa.table({"anchor": anchor, "goal": goal.astype(np.int32), "vec_id": ids, "score": scores})

    shares, trees = tasks
    left = (anchors.withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)))
            .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long")))))
    right = vectors.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    found = left.groupBy("share", "tree").cogroup(right.groupBy("share", "tree")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, tree_rows: int = TREE_ROWS
                   ) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs have the columns ``vec_id``, ``label`` (integers) and ``v``
    (array<long>). An anchor's positives are the ``positives`` rows of its
    label with the highest inner products; for each, its ``negatives`` best
    rows of other labels score between ``low_percent`` and ``high_percent`` of
    it. Ties go to smaller ids; fewer rows are all returned, so a positive
    without a negative in that range has no row. Rows with a null take no
    part, and no row is a partner of an anchor with its own id. Other rows that
    repeat an id each count. Vectors of unequal length are compared as if
    filled up with zeros.
    """
    whole = "vec_id is not null and label is not null and v is not null"
    fields = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "v"]
    vectors = vectors.where(whole).select(*fields)
    anchors = stored(anchors.where(whole).select(F.monotonically_increasing_id().alias("anchor"), *fields), "anchors")
    # The trees are the first tiles: slabs along the first coordinate.
    slabs = max(1, -(-vectors.count() // tree_rows))
    sliced = vectors.repartitionByRange(slabs, F.try_element_at("v", F.lit(1)), F.xxhash64("vec_id"))
    vectors = stored(sliced.withColumn("tree", F.spark_partition_id().cast("long")), "slabs")
    tasks = max(1, -(-anchors.count() // ANCHOR_ROWS)), (vectors.agg(F.max("tree")).first()[0] or 0) + 1

    def window(goal: Column, low: Column, high: Column) -> Column:
        return F.struct(goal.cast("int").alias("goal"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_search(anchors.withColumn("windows", everything), vectors, tasks, positives, same=True), "positives")
    score = F.col("score")
    wanted = near.groupBy("anchor").agg(F.collect_list(window(
        F.col("rank"), F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100))).alias("windows"))
    found = _search(anchors.join(wanted, "anchor"), vectors, tasks, negatives, same=False)
    goals = near.select("anchor", F.col("rank").alias("goal"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return (found.join(goals, ["anchor", "goal"]).join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
