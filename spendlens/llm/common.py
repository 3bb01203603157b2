"""What the training-data operators share: the word pattern, saved tables and class merging."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import job_output

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: The one-character separators between words, for ``split``.
SPACE = r"[\x20\x09-\x0D]"
#: Partitions that share a file at most.
PACKED = 8


def words(text: Column) -> Column:
    """The words of a text as an array; null and empty texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def packed(df: DataFrame, per_core: int = 4) -> DataFrame:
    """The rows in fewer partitions, for tables that are written after a shuffle.

    Each partition becomes a file, and every file costs several calls and, on a local disk, several processes.  At most
    ``PACKED`` neighbours share one, and each core still gets ``per_core``: more for tables with texts, whose tasks take
    memory by their size.
    """
    spark = df.sparkSession
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(-(-shuffled // PACKED), per_core * spark.sparkContext.defaultParallelism))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several jobs reuse to the cluster's shared folder and read it back.

    The files cut the lineage, so a lost executor costs one read, not a recomputation.
    """
    spark = df.sparkSession
    path = job_output(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hand_back_memory() -> None:
    """Give the system the memory that this Python worker has freed but still holds."""
    import pyarrow as pa
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):  # the GNU C library keeps freed memory below live objects until it is told
        library.malloc_trim(0)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def slices(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters, so that what is made of them stays small; a longer text is alone."""
    held, total = [], 0
    for t in texts:
        if held and total + len(t) > size:
            yield held
            held, total = [], 0
        held.append(t)
        total += len(t)
    if held:
        yield held


def group_ids(*columns: np.ndarray) -> np.ndarray:
    """A number for each row, equal where all columns are equal."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), np.int64)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    ids = np.empty_like(new)
    ids[order] = np.cumsum(new)
    return ids


def roots_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges (a, b) with the smallest node that it reaches over them."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, (u, v) = np.arange(len(nodes)), flat.reshape(2, -1)
    while True:
        low = np.minimum(root[u], root[v])
        after = root.copy()
        np.minimum.at(after, root[u], low)
        np.minimum.at(after, root[v], low)
        after = after[after]
        if np.array_equal(after, root):
            return nodes, nodes[root]
        root = after


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The class of every node of an edge list ``(a, b)``: ``(node, component)``.

    ``component`` is the smallest node reachable.  Alternating star contraction: every node
    first links its larger neighbours to its smallest one, then its smaller neighbours; the
    edges become stars after a few rounds.  A node's neighbours are only ever reduced to their
    minimum, so a node with any number of links stays a sum of partial results.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.min("b").alias("low"))

    def checksum(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = saved(packed(edges), name), None
    while (now := checksum(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        stars = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = saved(packed(stars.select("e.a", "e.b").where("a > b").distinct()), name)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def by_partition(work: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]]):
    """A ``mapInArrow`` function that hands ``work`` all rows of a partition as NumPy columns."""
    import pyarrow as pa

    def run(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            out = work({c: table[c].to_numpy() for c in table.column_names})
            yield from pa.table(out).to_batches(max_chunksize=100_000)
    return run
