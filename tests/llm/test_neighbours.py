import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def neighbours_of(frame, k=20, every=5):
    found = {}
    for r in neighbours.nearest_vectors(frame, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score, r.rank))
    return found


def exact(rows, query, k):
    x = np.array(rows[query], np.float64)
    others = [(-(np.array(v, np.float64) * x).sum(), i) for i, v in rows.items() if i != query and len(v) == len(x)]
    return [(i, -s) for s, i in sorted(others)[:k]]


def check(rows, found, k, every=5):
    assert sorted(found) == [i for i in sorted(rows) if i % every == 0 and exact(rows, i, 1)]
    hits = total = 0
    for query, got in found.items():
        want = exact(rows, query, k)
        assert [r for *_, r in got] == list(range(1, len(want) + 1))
        assert [(-s, i) for i, s, _ in got] == sorted((-s, i) for i, s, _ in got)
        for i, s, _ in got:
            assert abs(s - (np.array(rows[i], np.float64) * np.array(rows[query], np.float64)).sum()) < 1e-12
        hits += len({i for i, *_ in got} & {i for i, _ in want})
        total += len(want)
    return hits / total


def test_finds_most_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3_000, 64)) * rng.uniform(0.7, 1.3, size=(3_000, 1))
    x[:1_000] = x[0] + 0.05 * rng.normal(size=(1_000, 64))  # a third of all rows are near copies
    rows = dict(enumerate(x.astype(np.float32).tolist()))
    frame = spark.createDataFrame(list(rows.items()), SCHEMA).selectExpr("*", "1 as block", "2 as score", "3 as query_id")
    assert check(rows, neighbours_of(frame), 20) >= 0.95


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(30)}
    rows |= {i: rows[i - 30] for i in range(30, 60)}  # copies: ties
    rows |= {100: [1.0, 2.0], 101: [2.0, 1.0], 105: [1.0, 1.0], 110: [1.0, 2.0, 3.0]}  # other lengths
    odd = list(enumerate([None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7], 200))
    frame = spark.createDataFrame([*rows.items(), *odd, (None, [1.0] * 8), (0, rows[0])], SCHEMA)
    found = neighbours_of(frame, 12)
    assert check(rows, found, 12) == 1
    assert found[0][0][0] == 30 and 110 not in found
    assert neighbours_of(frame.limit(0)) == {}


def test_parts_find_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 500, np.uint64) & rng.integers(0, 1 << 63, 500, np.uint64)
    index = neighbours.Index(np.arange(500), codes, np.zeros((500, 1)))
    for radius in range(0, 40):
        apart = np.bitwise_count(codes ^ codes[radius])
        assert np.array_equal(index.within(codes[radius], radius), np.flatnonzero(apart <= radius))
