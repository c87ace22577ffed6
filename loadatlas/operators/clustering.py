"""Typical daily load shapes by k-means over normalised profiles.

Profiles are load rows divided by their daily total (24 shares summing to
1). Spark ML's k-means (k-means|| start, distributed Lloyd steps) comes close to
the centroids. Exact-distance Lloyd steps then go on to a fixed point: every
profile sits with its nearest centroid (ties to the lower index) and every
centroid is the mean of its members. Each step is one pass over the profiles,
cached as matrices; the k centroids (k x 24 numbers) are the only values
brought to the driver, and they go back to the tasks with the step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy
from loadatlas.schema import HOURS

SHARES = [f"s{h:02d}" for h in range(24)]


def daily_shares(load: DataFrame) -> DataFrame:
    """Rows with all 24 hours present and a positive daily total, as 24 shares."""
    complete = F.lit(True)
    for h in HOURS:
        complete = complete & F.col(h).isNotNull()
    total = daily_energy()
    rows = load.where(complete).withColumn("_total", total).where(F.col("_total") > 0)
    return rows.select(*[(F.col(h) / F.col("_total")).alias(s) for h, s in zip(HOURS, SHARES)])


def distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Squared Euclidean distance of each profile to every centroid, as an array."""
    dists = []
    for c in centroids:
        d = F.lit(0.0)
        for s, v in zip(SHARES, c):
            diff = F.col(s) - F.lit(float(v))
            d = d + diff * diff
        dists.append(d)
    return F.array(*dists)


def nearest(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid of each profile (one per row), ties to the lower index."""
    # Squared distances less the profile's own square: one matrix product.
    gaps = (centroids ** 2).sum(axis=1) - 2 * (profiles @ centroids.T)
    best = gaps.argmin(axis=1)
    # Where rounding could decide, the differences themselves are squared.
    close = np.flatnonzero((gaps <= gaps[np.arange(len(gaps)), best][:, None] + 1e-12).sum(axis=1) > 1)
    best[close] = ((profiles[close, None, :] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return best


def _matrix(block: bytes) -> np.ndarray:
    return np.frombuffer(block).reshape(-1, len(SHARES))


def in_blocks(profiles: DataFrame) -> DataFrame:
    """The profiles as matrices (column ``block``), one for each batch, which a step reads without unpacking rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    return profiles.select(*SHARES).mapInArrow(pack, "block binary")


def _some_distinct(blocks: DataFrame, k: int) -> int:
    """Number of distinct profiles, counted up to ``k``; a block hands on no more than ``k``."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                rows = np.unique(_matrix(block.as_py()), axis=0)[:k]
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["profile"])

    return blocks.mapInArrow(first, "profile binary").distinct().limit(k).count()


def _step(blocks: DataFrame, centroids: Sequence[Sequence[float]], before: Sequence[Sequence[float]] | None
          ) -> tuple[dict[int, tuple[int, list[float]]], int]:
    """Members and mean profile per cluster, and how many profiles had another cluster under ``before``.

    Each task adds up its own profiles, so only a row per task and cluster is shuffled.
    """
    now, earlier = np.array(centroids), None if before is None else np.array(before)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, moved = np.zeros(len(now), np.int64), np.zeros(len(now), np.int64)
        sums = np.zeros((len(now), len(SHARES)))
        for rows in (_matrix(block.as_py()) for batch in batches for block in batch.column(0)):
            cluster = nearest(rows, now)
            members += np.bincount(cluster, minlength=len(now))
            if earlier is not None:
                moved += np.bincount(cluster[cluster != nearest(rows, earlier)], minlength=len(now))
            sums += (np.arange(len(now))[:, None] == cluster).astype(float) @ rows
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(len(now)), members, moved, *sums.T)],
                                         ["cluster", "members", "moved", *SHARES])

    schema = "cluster long, members long, moved long, " + ", ".join(f"{s} double" for s in SHARES)
    totals = blocks.mapInArrow(add_up, schema).groupBy("cluster").agg(
        *[F.sum(c).alias(c) for c in ["members", "moved", *SHARES]]).collect()
    return ({r["cluster"]: (r["members"], [r[s] / r["members"] for s in SHARES]) for r in totals if r["members"]},
            sum(r["moved"] for r in totals))


def kmeans_profiles(profiles: DataFrame, k: int = 8, seed: int = 7,
                    tolerance: float = 1e-6) -> tuple[list[int], list[list[float]]]:
    """Member counts and centroids of a k-means fixed point over the shares.

    Spark ML comes close to it (``tolerance``); exact-distance steps follow
    until no profile changes its cluster. Fewer than ``k`` distinct profiles
    are an error.
    """
    blocks = in_blocks(profiles).persist()
    distinct = _some_distinct(blocks, k)
    if distinct < k:
        raise ValueError(f"{k} clusters need as many distinct profiles; there are {distinct}")
    vec = VectorAssembler(inputCols=SHARES, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=500, tol=tolerance, initMode="k-means||").fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    while True:
        clusters, moved = _step(blocks, centroids, before)
        counts = [clusters[i][0] if i in clusters else 0 for i in range(k)]
        if before is not None and not moved and 0 not in counts:
            blocks.unpersist()
            return counts, centroids
        new = [clusters[i][1] for i in range(k) if i in clusters]
        before = centroids
        if 0 in counts:
            # An empty cluster restarts at the profile farthest from its centroid.
            row = profiles.orderBy(F.array_min(distances(new)).desc(), *SHARES).select(*SHARES).first()
            new.append([float(row[s]) for s in SHARES])
            before = None
        centroids = new


def profile_clusters(spark, load: DataFrame, k: int = 8) -> DataFrame:
    """One row per cluster: number (by members descending, ties by c0), members, c0-c23."""
    counts, centroids = kmeans_profiles(daily_shares(load), k)
    order = sorted(range(len(counts)), key=lambda i: (-counts[i], centroids[i][0]))
    rows = [(n, counts[i], *centroids[i]) for n, i in enumerate(order)]
    schema = "cluster int, members long, " + ", ".join(f"c{h} double" for h in range(24))
    return spark.createDataFrame(rows, schema)
