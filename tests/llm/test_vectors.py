import numpy as np
import pytest

from spendlens.llm import vectors
from tests.llm.helpers import table


@pytest.mark.parametrize("block", [2_000, 9])
def test_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 32))
    x = np.concatenate([rng.normal(size=(150, 32)), *(c + 0.05 * rng.normal(size=(12, 32)) for c in centres)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000 + i, x[200].tolist()) for i in range(5)]  # copies
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    table_in = spark.createDataFrame(rows + [(2000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    found = table(vectors.similar_vectors(table_in.selectExpr("*", "vec_id as code"), block=block), "vec_id")
    ids, y = [r[0] for r in rows], np.array([r[1] for r in rows], np.float64)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    linked = y @ y.T >= 0.95
    exact = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in ids])
    assert (got <= exact).all() and got.sum() >= 0.97 * exact.sum()
    own = np.arange(len(ids))
    for _ in ids:
        own = np.array([own[k].min() for k in linked])
    same = [found[i].component_id == ids[own[k]] for k, i in enumerate(ids)]
    assert np.mean(same) >= 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[2000 + i][1:] == (0, 2000 + i, True) for i in range(len(odd)))


def test_links_near_the_threshold(spark):
    rng = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x = unit(rng.normal(size=(3_000, 64)))
    aside = rng.normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    cosine = rng.uniform(0.951, 0.98, size=(len(x), 1))
    y = cosine * x + np.sqrt(1 - cosine**2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))]
    found = table(vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vec_id")
    assert all(r.n_links <= 1 for r in found.values())
    pairs = [(found[i], found[i + len(x)]) for i in range(len(x))]
    assert np.mean([a.n_links == b.n_links == 1 and a.component_id == b.component_id == a.vec_id for a, b in pairs]) >= 0.998


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size, n in ((16, 40), (24, 10)):
        x = rng.normal(size=(n, size))
        rows += [v.tolist() for v in np.concatenate([x, x + 0.01 * rng.normal(size=x.shape)])]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = table(vectors.similar_vectors(frame), "vec_id")
    assert all(found[i].component_id == found[i + 40].component_id and found[i].n_links for i in range(40))
    assert all(found[i].component_id == found[i + 10].component_id and found[i].n_links for i in range(80, 90))


def test_empty_table(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
