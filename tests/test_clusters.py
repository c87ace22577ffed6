"""Load profile clusters: the result is a k-means fixed point."""

from __future__ import annotations

import numpy as np

from loadatlas.operators import clustering
from loadatlas.operators.clustering import SHARES, daily_shares
from loadatlas.plans import load_reports
from loadatlas.sources.load_curves import read_evolved_load


def test_fixed_point(spark, sf_dir):
    clusters = load_reports.load_profile_clusters(spark, sf_dir).toPandas()
    assert list(clusters["cluster"]) == list(range(8))
    assert (clusters["members"] > 0).all()
    assert clusters["members"].is_monotonic_decreasing
    shares = daily_shares(read_evolved_load(spark, sf_dir)).toPandas()[SHARES].to_numpy()
    centroids = clusters[[f"c{h}" for h in range(24)]].to_numpy()
    d = ((shares[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert list(np.bincount(nearest, minlength=8)) == list(clusters["members"])
    for k in range(8):
        assert np.allclose(shares[nearest == k].mean(axis=0), centroids[k], atol=1e-6)


def test_a_step_over_blocks_equals_plain_distances(spark):
    rng = np.random.default_rng(3)
    rows, centroids, before = rng.random((500, 24)), rng.random((3, 24)), rng.random((3, 24))
    rows[0] = (centroids[0] + centroids[1]) / 2  # as near to one as to the other, but for rounding
    blocks = clustering.in_blocks(spark.createDataFrame(rows.tolist(), SHARES))
    clusters, moved = clustering._step(blocks, centroids.tolist(), before.tolist())
    now, earlier = (((rows[:, None] - c) ** 2).sum(axis=2).argmin(axis=1) for c in (centroids, before))
    assert moved == (now != earlier).sum()
    assert {i: n for i, (n, _) in clusters.items()} == {i: (now == i).sum() for i in set(now)}
    for i, (_, mean) in clusters.items():
        assert np.allclose(mean, rows[now == i].mean(axis=0), atol=1e-12)
