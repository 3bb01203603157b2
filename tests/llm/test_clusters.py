from hashlib import sha256

import numpy as np
import pytest

from spendlens.llm import clusters
from tests.llm.helpers import table


def plain(rows, k, rounds, dims):
    """The same clustering over all vectors at once, component by component."""
    grid = {i: np.floor(1024 * np.array(v, np.float64)).astype(int) for i, v in rows if v and len(v) == dims and all(
        c is not None and np.isfinite(c) for c in v)}
    centres = [grid[i] for i in sorted(grid, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]
    near = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in grid.items()}
        for n in range(len(centres)):
            if members := [grid[i] for i in own if own[i] == n]:
                centres[n] = np.array([int(s) // len(members) for s in np.sum(members, axis=0)])
    return {i: near(v) for i, v in grid.items()}, centres


@pytest.mark.parametrize("dims, k", [(8, 5), (5, 3)])
def test_matches_plain_clustering(spark, dims, k):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(150, dims)), np.repeat(rng.normal(size=(3, dims)), 40, axis=0)]).astype(np.float32)
    rows = list(enumerate(x.tolist()))
    rows += list(enumerate([None, [], [1.0] * (dims + 1), [float("nan")] * dims, [None] + [1.0] * (dims - 1), [0.0] * dims], 1000))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "vec_id as cluster", "1 as words")
    got = table(clusters.cluster_vectors(frame, k, 4, dims, group=50), "vec_id")
    want, centres = plain(rows, k, 4, dims)
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == want
    for r in got.values():
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_few_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = clusters.cluster_vectors(spark.createDataFrame([(1, [1e300, -1e300]), (1, [1e300, -1e300]), (2, [0.0, 0.5])], schema), 8, 3, 2)
    assert sorted((r.vec_id, r.distance) for r in few.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
