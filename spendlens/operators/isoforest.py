"""Isolation forest (Liu, Ting and Zhou, 2008) per series, grown and applied in parallel.

Each tree is grown from ``sample_size`` random rows of one series, with random split features
and split points and a depth limit of ceil(log2(sample_size)).  The trees of a series are dealt
out in blocks.  A task grows the trees of a block together, level by level, and sends only the
summed path lengths of the series' rows on, not the trees.  s(x) = 2 ** (-E[h(x)] / c(sample_size)).
The top ``contamination`` share of each series' scores is flagged.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649015329
#: Trees that one task grows together.
TREES_AT_ONCE = 100
#: Rows that are followed through the trees together.
ROWS_AT_ONCE = 200


def average_path(n: int | np.ndarray) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_trees(x: np.ndarray, trees: int, sample_size: int, max_depth: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Grow isolation trees on samples of ``x``: feature, threshold, left child and path length of all nodes.

    The first ``trees`` nodes are the roots.  A right child follows its left one; a leaf is its own left child.
    """
    m = min(sample_size, len(x))
    rows = np.concatenate([x[rng.choice(len(x), m, replace=False, shuffle=False)] for _ in range(trees)])
    sizes, first, levels = np.full(trees, m), 0, []
    for depth in range(max_depth + 1):
        nodes = np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        lo, hi = np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)
        chance = np.where(hi > lo, rng.random(lo.shape), -1.0)
        feature = chance.argmax(axis=1)
        inner = (chance.max(axis=1) >= 0) & (depth < max_depth)
        lo, hi = lo[nodes, feature], hi[nodes, feature]
        threshold = rng.uniform(lo, hi)
        threshold = np.where(threshold > lo, threshold, hi)  # neither side is empty
        place = np.cumsum(inner) - 1
        left = first + np.where(inner, len(nodes) + 2 * place, nodes)
        levels.append((feature, np.where(inner, threshold, np.inf), left, depth + average_path(sizes)))
        first += len(nodes)
        node = np.repeat(nodes, sizes)
        rows, node = rows[inner[node]], node[inner[node]]
        if not len(rows):
            break
        child = 2 * place[node] + (rows[np.arange(len(rows)), feature[node]] >= threshold[node])
        rows, sizes = rows[np.argsort(child, kind="stable")], np.bincount(child)
    return tuple(map(np.concatenate, zip(*levels)))


def path_lengths(x: np.ndarray, forest: tuple[np.ndarray, ...], trees: int, max_depth: int) -> np.ndarray:
    """Sum of h(x) over the trees for every row: edges to the leaf plus c(leaf size)."""
    feature, threshold, left, length = forest
    out = []
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = x[start:start + ROWS_AT_ONCE]
        values, row = part.ravel(), np.repeat(np.arange(len(part)) * part.shape[1], trees)
        at = np.tile(np.arange(trees), len(part))
        for _ in range(max_depth):
            at = left.take(at) + (values.take(row + feature.take(at)) >= threshold.take(at))
        out.append(length.take(at).reshape(-1, trees).sum(axis=1))
    return np.concatenate(out)


def isolation_forest(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ("series_id",),
                     trees: int = 100, sample_size: int = 256, contamination: float = 0.05, seed: int = 42,
                     time_col: str = "time_bucket") -> DataFrame:
    """Adds ``anomaly_score`` and ``is_anomaly`` to every row with all ``features`` finite."""
    # Ship this module's tree code with the tasks, so Python workers need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ks = list(keys)
    if ks != ["series_id"]:
        df = df.withColumn("series_id", F.concat_ws("|", *[F.col(k).cast("string") for k in ks]))
    cols = list(features)
    finite = F.lit(True)
    for c in cols:
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
    rows = df.filter(finite)
    rows = rows.select("series_id", time_col, *cols)
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))
    blocks = F.explode(F.sequence(F.lit(0), F.lit((trees - 1) // TREES_AT_ONCE)))
    # The rows lie by series here, which would also do for the next step: deal the blocks out, or one task grows a series' whole forest.
    dealt = rows.withColumn("tree_block", blocks).repartition("series_id", "tree_block")

    def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values([time_col, *cols], ignore_index=True)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        sid, block = pdf["series_id"].iloc[0], int(pdf["tree_block"].iloc[0])
        rng = np.random.default_rng([seed, block, zlib.crc32(str(sid).encode("utf-8"))])
        x = ordered(pdf)[cols].to_numpy(dtype="float64")
        mine = min(TREES_AT_ONCE, trees - block * TREES_AT_ONCE)
        forest = grow_trees(x, mine, sample_size, max_depth, rng)
        return pd.DataFrame({"series_id": [sid], "tree_block": [block], "lengths": [path_lengths(x, forest, mine, max_depth)]})

    paths = dealt.groupBy("series_id", "tree_block").applyInPandas(grow, "series_id string, tree_block int, lengths array<double>")

    def score(rows_pdf: pd.DataFrame, paths_pdf: pd.DataFrame) -> pd.DataFrame:
        rows_pdf = ordered(rows_pdf)  # as the path lengths are
        mean_depth = np.sum(paths_pdf.sort_values("tree_block")["lengths"].to_list(), axis=0) / trees
        psi = min(sample_size, len(rows_pdf))
        s = np.power(2.0, -mean_depth / max(float(average_path(np.array([psi]))[0]), 1e-12))
        threshold = np.quantile(s, 1.0 - contamination)
        return rows_pdf.assign(anomaly_score=s, is_anomaly=s > threshold)

    schema = rows.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema},anomaly_score double,is_anomaly boolean"
    return rows.groupBy("series_id").cogroup(paths.groupBy("series_id")).applyInPandas(score, out_schema)
