"""Cluster embeddings around centroids, exactly, in whole numbers.

Components become integers, and blocks of neighbouring dimensions are encoded by dictionaries: each
block of a vector is the number of its subvector among the distinct ones.  A round measures every
distinct subvector against the centroids once; a vector's distance is the sum of what its codes
name.  Sums for the new centroids come from how often each code occurs, so no vector is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import saved

#: Steps of a component's grid in one unit.
SCALE = 1024
#: Largest size of an integer component; larger ones are set to it, so that distances fit 64 bits.
LARGEST = 1 << 27
#: Dimensions in a block, and vectors that share their dictionaries.
WIDTH = 2
GROUP = 1 << 16


def encode(ids: np.ndarray, grid: np.ndarray, width: int = WIDTH) -> dict[str, list]:
    """A group of vectors (rows of ``grid``) as one row: ids, and per block its dictionary and codes."""
    words, codes = [], []
    for block in np.split(grid, range(width, grid.shape[1], width), axis=1):
        block = np.ascontiguousarray(block, np.int32)
        _, first, code = np.unique(block.view(f"V{block.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
        words.append(block[first].tobytes())
        codes.append(code.astype(np.int32).tobytes())
    return {"ids": [ids.astype(np.int64).tobytes()], "words": [words], "codes": [codes]}


def blocks_of(row: dict, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The blocks of an encoded group: their dimensions, distinct subvectors and codes."""
    for at, (words, codes) in enumerate(zip(row["words"], row["codes"])):
        codes = np.frombuffer(codes, np.int32)
        size = len(words) // 4 // (codes.max() + 1)
        yield slice(at * width, at * width + size), np.frombuffer(words, np.int32).reshape(-1, size).astype(np.int64), codes


def nearest(row: dict, centroids: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and its squared distance."""
    total = 0
    for dims, words, codes in blocks_of(row, width):
        apart = sum((words[:, [d]] - centroids[:, dims][:, d]) ** 2 for d in range(words.shape[1]))
        total = total + apart[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def sums(row: dict, centroids: np.ndarray, width: int = WIDTH) -> dict[str, np.ndarray]:
    """Per cluster and dimension of a group: how many vectors, and the sum of their components."""
    cluster, _ = nearest(row, centroids, width)
    k, dims = centroids.shape
    total = np.zeros((k, dims), np.int64)
    for at, words, codes in blocks_of(row, width):
        times = np.bincount(cluster * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
        total[:, at] = times @ words
    return {"cluster": np.repeat(np.arange(k), dims), "dim": np.tile(np.arange(dims), k),
            "n": np.repeat(np.bincount(cluster, minlength=k), dims), "total": total.ravel()}


def to_grid(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, within the largest size."""
    return np.clip(np.floor(np.clip(x, -LARGEST, LARGEST) * scale), -LARGEST, LARGEST).astype(np.int64)


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """vec_id and embedding of the rows that have an id and ``dims`` finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dims) & ~F.exists("embedding", bad))
    return kept.select(F.col("vec_id").cast("long"), "embedding")


def encoded_groups(vectors: DataFrame, dims: int, scale: int = SCALE, group: int = GROUP) -> DataFrame:
    """Whole vectors as encoded groups, one row each."""
    import pyarrow as pa
    schema = pa.schema({"ids": pa.binary(), "words": pa.list_(pa.binary()), "codes": pa.list_(pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                x = batch["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, dims)
                held.append((batch["vec_id"].to_numpy(), to_grid(x, scale)))
                n += len(x)
            if n >= group:
                yield pa.record_batch(encode(*map(np.concatenate, zip(*held))), schema=schema)
                held, n = [], 0
        if held:
            yield pa.record_batch(encode(*map(np.concatenate, zip(*held))), schema=schema)

    return vectors.mapInArrow(run, "ids binary, words array<binary>, codes array<binary>")


def per_group(groups: DataFrame, work, schema: str) -> DataFrame:
    """``work`` of every encoded group, a dict of NumPy columns, as rows."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.record_batch(work(batch.slice(i, 1).to_pylist()[0]))

    return groups.mapInArrow(run, schema)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = SCALE,
                    seed: str = "3:", group: int = GROUP) -> DataFrame:
    """Clusters of embeddings (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components are floor(``scale`` * x).  The first centroids are the ``k`` vectors whose ids, behind
    ``seed``, have the smallest SHA-256.  Each round assigns every vector to the nearest centroid by
    squared distance (the smaller number of equals), then moves each centroid to floor(sum / count) of its
    vectors; one without vectors stays.  ``centroid_sha256`` hashes the final components, joined by commas.

    Left out are rows without an id, and vectors that are null, have another number of components than
    ``dims``, or hold null or non-finite ones.  Repeated rows count each time.  Components of 2**27 / scale
    or more count as that, and sums of distances stop at the largest long.  Fewer than ``k`` vectors
    give fewer clusters, an empty table gives no rows, and other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dims)
    groups = saved(encoded_groups(kept, dims, scale, group), "vector-groups")
    first = (kept.select(F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256).alias("hash"), "embedding")
             .orderBy("hash", "embedding").limit(k).collect())
    centroids = to_grid(np.array([r["embedding"] for r in first], np.float64).reshape(-1, dims), scale)
    for _ in range(rounds if first else 0):
        found = per_group(groups, lambda row, c=centroids: sums(row, c), "cluster long, dim long, n long, total long")
        centroids = centroids.copy()
        for r in found.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
            centroids[r["cluster"], r["dim"]] = r["total"] // r["n"]

    def assigned(row: dict) -> dict[str, np.ndarray]:
        cluster, distance = nearest(row, centroids)
        return {"vec_id": np.frombuffer(row["ids"], np.int64), "cluster": cluster.astype(np.int32), "distance": distance}

    out = saved(per_group(groups, assigned, "vec_id long, cluster int, distance long"), "vector-clusters")
    totals = {r["cluster"]: int(r["d"]) for r in out.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    top = (1 << 63) - 1
    named = [(c, min(d, top), min(sum(totals.values()), top), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, d in totals.items()]
    table = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return out.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
