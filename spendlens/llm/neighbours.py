"""Nearest neighbours of embeddings by inner product, over a multi-index of binary codes.

A learned rotation turns every vector into a short code.  Codes are split into parts, and each part is an index
of its own: codes within a radius of each other agree in some part up to that part's share of the radius, so
looking up each part finds all of them.  What is found is ranked by its original numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import saved
from spendlens.llm.vectors import BITS, SAMPLE, Quantiser

#: Parts of a code.
PARTS = 4
#: Queries compared with every vector to measure the radius, and the share of their neighbours that it covers.
PROBES = 200
COVERED = 0.98
#: There are sqrt(rows) / SPREAD blocks, so that their number and their size grow alike.
SPREAD = 20


class Codes:
    """Codes that bring large inner products close together."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        self.model = Quantiser(self.lifted(sample))

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """One component more makes all vectors equally long, so that inner products rank as cosines do."""
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", x, x)))])

    def __call__(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        lifted = self.lifted(x)
        if query:
            lifted[:, -1] = 0
            lifted /= np.linalg.norm(lifted, axis=1, keepdims=True)
        return self.model.codes(lifted)


class Index:
    """The vectors of one block, findable by each part of their codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, vectors: np.ndarray, parts: int = PARTS):
        self.ids, self.codes, self.vectors, self.parts = ids, codes, vectors, []
        for low, high in ((BITS * p // parts, BITS * (p + 1) // parts) for p in range(parts)):
            shift, mask = np.uint64(low), np.uint64((1 << high - low) - 1)
            part = codes >> shift & mask
            rows = np.argsort(part, kind="stable")
            keys, size = np.unique(part[rows], return_counts=True)
            self.parts.append((shift, mask, keys, size, rows))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits.

        If every part differed in more bits than its share, all parts together would exceed the radius.
        """
        found = np.zeros(len(self.ids), bool)
        for p, (shift, mask, keys, size, rows) in enumerate(self.parts):
            share = (radius + 1 + p) // len(self.parts) - 1
            close = np.bitwise_count(keys ^ (code >> shift & mask)) <= share if share >= 0 else np.zeros(len(keys), bool)
            found[rows[np.repeat(close, size)]] = True
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code) <= radius]

    def best(self, query: int, code: np.uint64, vector: np.ndarray, k: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` nearest within the radius, the query's own id left out; ties by smaller id."""
        near = self.within(code, radius)
        near = near[self.ids[near] != query]
        score = (self.vectors[near].astype(np.float64) * vector).sum(axis=1)
        if len(near) > k:
            some = score >= np.partition(score, -k)[-k]
            near, score = near[some], score[some]
        order = np.lexsort((self.ids[near], -score))[:k]
        return near[order], score[order]


def columns(batch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch of rows (vec_id, embedding), the vectors as rows in their own precision."""
    return batch["vec_id"].to_numpy(), batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)


def measured_radius(rows: DataFrame, queries: DataFrame, codes: Codes, k: int) -> int:
    """The radius that holds most true neighbours of a few queries, which are compared with every row."""
    import pyarrow as pa
    probes = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    if probes.empty:
        return 0
    x = np.stack(probes["embedding"]).astype(np.float64)
    asked = list(zip(probes["vec_id"], codes(x, query=True), x))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors = columns(batch)
                index = Index(ids, codes(vectors.astype(np.float64)), vectors)
                for query, code, vector in asked:
                    near, score = index.best(query, code, vector, k, BITS)
                    yield pa.record_batch({"query_id": np.full(len(near), query), "vec_id": ids[near], "score": score,
                                           "bits": np.bitwise_count(index.codes[near] ^ code).astype(np.int32)})

    every = rows.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score double, bits int")
    bits = [r["bits"] for r in first(every, k).select("bits").collect()]
    return int(np.quantile(bits, COVERED, method="higher")) if bits else 0


def first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, queries: DataFrame, codes: Codes, k: int, radius: int, blocks: int) -> DataFrame:
    """The ``k`` nearest of every query within the radius: query_id, rank, vec_id, score.

    The rows are dealt to blocks.  A task indexes a block, then looks up the queries that stream past.
    """
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy()
            turns = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks) != 0)) + 1
            for low, high in zip([0, *turns], [*turns, len(block)]):
                if low == high:
                    continue
                if block[low] != current:
                    current, held, index = block[low], [], None
                ids, vectors = columns(batch.slice(low, high - low))
                if not asks[low]:
                    held.append((ids, vectors))
                elif held:
                    if index is None:
                        own, all_vectors = map(np.concatenate, zip(*held))
                        index = Index(own, codes(all_vectors.astype(np.float64)), all_vectors)
                    x = vectors.astype(np.float64)
                    found = [(i, *index.best(i, c, v, k, radius)) for i, c, v in zip(ids, codes(x, query=True), x)]
                    near = np.concatenate([n for _, n, _ in found])
                    yield pa.record_batch({"query_id": np.repeat(ids, [len(n) for _, n, _ in found]), "vec_id": index.ids[near],
                                           "score": np.concatenate([s for _, _, s in found])})

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = queries.select(every.alias("block"), F.lit(1).alias("asks"), "vec_id", "embedding")
    dealt = placed.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    return first(dealt.mapInArrow(run, "query_id long, vec_id long, score double"), k)


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``asks``: query_id, rank (from 1), vec_id, score.

    ``score`` is the inner product of the original vectors (vec_id, embedding) in double precision; ties go to the smaller id.
    All rows are indexed.  The codes' rotation is learned from SAMPLE vectors.  The radius is measured: it covers
    98 % of the true neighbours of 200 queries.  Queries with fewer than ``k`` rows within it are compared with all rows.

    Rows without an id and vectors that are null, empty, zero, or hold null or non-finite components take no part;
    of rows with one id, that with the smallest vector counts.  Vectors meet those of their own length.  A query with fewer
    than ``k`` others gets them all; an empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sound = vectors.select(F.col("vec_id").cast("long"), "embedding", asks.alias("asks"), squares.alias("squares")).where(
        "vec_id is not null and squares > 0 and squares < double('Infinity')")
    rows = saved(sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"),
                                             F.max("squares").alias("squares")), "searched-vectors")
    out = spark.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    # A table has few lengths of vectors; each has its own codes.
    for length in rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max("squares").alias("squares")).collect():
        mine = rows.where(F.size("embedding") == length["size"])
        queries = mine.where("asks")
        sample = mine.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
        codes = Codes(np.stack(sample).astype(np.float64), math.sqrt(length["squares"]))
        blocks = math.ceil(math.sqrt(length["n"]) / SPREAD)
        found = saved(search(mine, queries, codes, k, measured_radius(mine, queries, codes, k), blocks), "neighbours")
        full = found.groupBy("query_id").count().where(F.col("count") >= min(k, length["n"] - 1))
        short = queries.join(full, queries["vec_id"] == full["query_id"], "left_anti")
        if not short.isEmpty():
            found = found.join(full, "query_id", "left_semi").unionByName(search(mine, short, codes, k, BITS, blocks))
        out = out.unionByName(found)
    return out.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
