"""Near-duplicate embeddings: binary codes by iterative quantisation, Hamming tables, exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import by_partition, components, group_ids, roots_of, saved

BITS = 64
#: Parts of a code; each has a Hamming table.
TABLES = 4
#: Bits in which the same part of two codes may differ.
FLIPS = 2
#: Vectors that the rotation is learned from, at most: those with the smallest hashes of their ids.
SAMPLE = 20_000
#: Vectors of a bucket searched at once; larger buckets are split into pairs of blocks.
BLOCK = 20_000
#: Pairs whose cosines are computed at once.
PAIRS = 100_000


class Quantiser:
    """Balanced binary codes: signs of principal components after a learned rotation."""

    def __init__(self, sample: np.ndarray, bits: int = BITS, rounds: int = 50):
        self.dim = sample.shape[1]
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.mean = unit.mean(axis=0)
        centred = unit - self.mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
        flat = centred @ axes
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(rounds):  # the codes nearest to the rotated data, then the rotation nearest to the codes
            u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        self.turn = axes @ turn

    def codes(self, unit: np.ndarray) -> np.ndarray:
        signs = (unit - self.mean) @ self.turn > 0
        return np.packbits(np.pad(signs, ((0, 0), (0, BITS - signs.shape[1]))), axis=1, bitorder="little").view("<u8").ravel()


def matrix(vectors: np.ndarray) -> np.ndarray:
    """Vectors as rows of unit length, in double precision."""
    x = np.stack(vectors).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def edges(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    """The bits from ``low`` to ``high`` in equal parts: first bit and the bit after the last."""
    cuts = [low + (high - low) * t // parts for t in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def buckets(bits: int, tables: int) -> list[tuple[int, int, int]]:
    """Where codes meet: the part's first bit, the part's mask and the mask of the piece that is the key.

    A part has one piece more than bits may differ, so two parts that are close enough agree in a piece.
    """
    return [(low, mask(low, high), mask(*piece)) for low, high in edges(0, bits, tables) for piece in edges(low, high, FLIPS + 1)]


def close_pairs(key: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the sorted ``key`` whose last ``width`` bits differ in at most FLIPS bits, the others in none."""
    values, start, size = np.unique(key, return_index=True, return_counts=True)
    own = np.repeat(np.arange(len(values)), size)
    for n in range(FLIPS + 1):
        for flip in (sum(1 << b for b in c) for c in combinations(range(width), n)):
            other = values ^ flip
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            met = np.flatnonzero((values[at] == other)[own] & (other >= values)[own])
            first = start[at[own[met]]] if flip else met + 1
            count = start[at[own[met]]] + size[at[own[met]]] - first
            before = np.cumsum(count) - count
            for part in np.split(np.arange(len(met)), np.flatnonzero(np.diff(before // PAIRS)) + 1):
                if total := count[part].sum():
                    step = np.arange(total) - np.repeat(before[part] - before[part[0]], count[part])
                    yield np.repeat(met[part], count[part]), np.repeat(first[part], count[part]) + step


def compare(rows: dict[str, np.ndarray], least: float, places: list[tuple[int, int, int]]) -> dict[str, np.ndarray]:
    """Links inside each bucket: per vector how many, and one edge to the smallest vector of its class.

    A pair that shares several buckets is compared in the first of them.
    """
    code, table = rows["code"].view(np.uint64), rows["table"]
    low, part, piece = (np.array(c, np.uint64) for c in zip(*places))
    width = max(m.bit_count() for _, m, _ in places)
    group = group_ids(table, rows["key"], rows["low"], rows["high"])
    key = group << width | ((code & part[table]) >> low[table]).astype(np.int64)
    order = np.argsort(key, kind="stable")
    code, table, block, ids, copies = (x[order] for x in (code, table, rows["block"], rows["id"], rows["copies"]))
    whole, unit = (rows["low"] == rows["high"])[order], matrix(rows["embedding"][order])
    links, found = np.zeros(len(ids), np.int64), [(np.zeros(0, np.int64),) * 2]
    for i, j in close_pairs(key[order], width):
        differ, new = code[i] ^ code[j], whole[i] | (block[i] != block[j])
        for t in range(table[i].max()):
            new &= (table[i] <= t) | (differ & piece[t] != 0) | (np.bitwise_count(differ & part[t]) > FLIPS)
        i, j = i[new], j[new]
        linked = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
        i, j = i[linked], j[linked]
        if len(i):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            found.append(roots_of(ids[i], ids[j]))
    nodes, root = roots_of(*map(np.concatenate, zip(*found)))
    some = links > 0
    return {"a": np.concatenate([nodes, ids[some]]), "b": np.concatenate([root, ids[some]]),
            "links": np.concatenate([np.zeros(len(nodes), np.int64), links[some]])}


def links_among(distinct: DataFrame, least: float, sample: int, tables: int, block: int) -> DataFrame:
    """Links of distinct vectors of one length (id, copies, embedding), as ``compare`` gives them."""
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toPandas()["embedding"]
    model = Quantiser(np.stack(chosen).astype(np.float64))
    places = buckets(min(BITS, model.turn.shape[1]), tables)
    coded = saved(distinct.mapInArrow(by_partition(
        lambda r: {"id": r["id"], "copies": r["copies"], "embedding": list(r["embedding"]),
                   "code": model.codes(matrix(r["embedding"])).view(np.int64)}),
        f"id long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, code long"), "codes")

    signed = lambda m: F.lit(m - (1 << 64) if m >> 63 else m).cast("long")
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("code").bitwiseAND(signed(m)).alias("key")) for t, (_, _, m) in enumerate(places)])
    entries = coded.select(F.explode(keys).alias("k")).select("k.*")
    # A piece has at most six bits, so there are fewer than a thousand buckets.
    shared = entries.groupBy("table", "key").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    met = (coded.select("*", F.explode(keys).alias("k")).select("*", "k.*").drop("k").join(F.broadcast(shared), ["table", "key"])
           .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .drop("n", "blocks", "other"))
    return saved(met.repartition("table", "key", "low", "high").mapInArrow(
        by_partition(lambda r: compare(r, least, places)), "a long, b long, links long"), "links")


def similar_vectors(vectors: DataFrame, least: float = 0.95, sample: int = SAMPLE, tables: int = TABLES,
                    block: int = BLOCK) -> DataFrame:
    """Links and classes of embeddings (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors link at a cosine of ``least`` or more, computed in double precision.  Candidates differ
    in at most two bits in at least one of ``tables`` parts of their codes, which finds every pair
    whose codes differ in fewer than three bits a table and most others: with 64 evenly spread
    dimensions about 99.9 % at a cosine of 0.95, and more above.  Equal vectors are compared as one and
    counted as many.  Vectors that are null, empty, zero, or hold null or non-finite numbers link with
    nothing; those of different lengths don't link with each other; repeated rows count as copies;
    other columns are ignored; an empty table gives no rows.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = F.col("embedding").isNotNull() & ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
    every = vectors.select(F.col("vec_id").cast("long"), F.when(sound, F.col("embedding")).alias("embedding"))
    distinct = saved(every.where("embedding is not null and vec_id is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    # Each length of vector has its own rotation and its own buckets; a table has few lengths.
    lengths = distinct.groupBy(F.size("embedding").alias("length")).count().where("count > 1").collect()
    links = reduce(DataFrame.unionByName, [
        links_among(distinct.where(F.size("embedding") == r["length"]), least, sample, tables, block) for r in lengths],
        vectors.sparkSession.createDataFrame([], "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = components(links.select("a", "b"), "vector-links").withColumnRenamed("node", "id")
    named = distinct.join(counts, "id", "left").join(classes, "id", "left")
    out = every.join(named, "embedding", "left")
    return out.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
                      F.coalesce("component", "id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.95."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
