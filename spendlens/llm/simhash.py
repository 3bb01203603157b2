"""Near duplicates by SimHash: 64-bit fingerprints of word shingles, linked within a few bits.

Links come from a hierarchical index in Gray order.  Its roots are shared masked bit patterns:
two fingerprints that differ in at most 3 bits agree on at least one of four quarters, so each
fingerprint stands under four roots, and Spark deals the roots out to tasks.  Below a root,
fingerprints are sorted by Gray rank and every node keeps the bits that all its members share.
The search compares nodes before members and prunes a pair of nodes once the differences of their
shared bits pass the limit, or once both lie in one class already.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import by_partition, components, documents, group_ids, packed, roots_of, saved

FAN_OUT = 8          # children of a node
FRONTIER = 200_000   # node pairs compared at once
#: Fingerprints under one root before it is split by further shared bits.
ROOT_ROWS = 200_000
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's ``shingle``-word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (its bits as a long) of every whole text."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray sequence, where neighbours differ in one bit."""
    rank = bits.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


def linked(root: np.ndarray, bits: np.ndarray, most: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Edges (positions) that connect all fingerprints of a root within ``most`` bits.

    The edges span the classes; a pair whose ends are connected already may be left out.
    """
    order = np.lexsort((gray_rank(bits), root))
    root, bits = root[order], bits[order]
    # Levels of the index, leaves first: where each node's children start, and the bits they share.
    level = {"root": root, "mask": np.full(len(bits), ALL_BITS, np.uint64), "bits": bits, "first": np.arange(len(bits))}
    levels = [level]
    while len(level["root"]) > 1 and (level["root"][1:] == level["root"][:-1]).any():
        new = np.flatnonzero(np.r_[True, level["root"][1:] != level["root"][:-1]])
        place = np.arange(len(level["root"])) - np.repeat(new, np.diff(np.r_[new, len(level["root"])]))
        start = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(level["bits"] & level["mask"], start)
        zeros = np.bitwise_and.reduceat(~level["bits"] & level["mask"], start)
        level = {"root": level["root"][start], "mask": ones | zeros, "bits": ones, "child": start,
                 "children": np.diff(np.r_[start, len(level["root"])]), "first": level["first"][start]}
        levels.append(level)

    own = np.arange(len(bits))
    found_a, found_b = [], []

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal own
        if len(a):
            found_a.append(a)
            found_b.append(b)
            nodes, low = roots_of(own[a], own[b])
            to = np.arange(len(own))
            to[nodes] = low
            own = to[own]

    # Members of a node with few free bits are all linked: connect them without comparing.
    for up in levels[1:]:
        close = np.flatnonzero(np.bitwise_count(~up["mask"]) <= most)
        ends = np.r_[up["first"][1:], len(bits)]
        size = (ends - up["first"])[close]
        a = np.repeat(up["first"][close], size)
        connect(a, a + np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size))

    top = len(levels) - 1
    tops = np.arange(len(level["root"]))
    stack = [(top, tops, tops)]
    while stack:
        depth, i, j = stack.pop()
        if len(i) > FRONTIER:
            stack += [(depth, i[k:k + FRONTIER], j[k:k + FRONTIER]) for k in range(0, len(i), FRONTIER)]
            continue
        at = levels[depth]
        near = np.bitwise_count((at["bits"][i] ^ at["bits"][j]) & at["mask"][i] & at["mask"][j]) <= most
        if depth == 0:
            near &= own[i] != own[j]
            connect(i[near], j[near])
            continue
        low, high = np.minimum.reduceat(own, at["first"]), np.maximum.reduceat(own, at["first"])
        near &= ~((low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j]))
        i, j = i[near], j[near]
        m, n = at["children"][i], at["children"][j]
        each = m * n
        k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        wide = np.repeat(n, each)
        a, b = np.repeat(at["child"][i], each) + k // wide, np.repeat(at["child"][j], each) + k % wide
        once = a <= b if depth > 1 else a < b
        stack.append((depth - 1, a[once], b[once]))
    a = np.concatenate([np.zeros(0, np.int64), *found_a])
    b = np.concatenate([np.zeros(0, np.int64), *found_b])
    return order[a], order[b]


def quarters(mask: int, parts: int) -> list[int]:
    """The masks that add to ``mask`` one of ``parts`` equal shares of the bits it lacks."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << b for b in free[len(free) * i // parts:len(free) * (i + 1) // parts]) for i in range(parts)]


def under_roots(prints: DataFrame, most: int, root_rows: int) -> DataFrame:
    """(mask, pattern, fingerprint, doc_id): every fingerprint below each of its index roots.

    A root with over ``root_rows`` fingerprints is replaced by roots that share more bits: among
    the bits left, two members within ``most`` differences agree on one of ``most`` + 1 shares.
    """
    signed = {m: F.lit(m - (1 << 64) if m >> 63 else m) for m in [0]}
    masks, rows, ready = [0], prints.withColumn("mask", F.lit(0).cast("long")), []
    while True:
        below = {m: quarters(m, most + 1) for m in masks}
        masks = [m for children in below.values() for m in children]
        signed |= {m: F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks}
        split = F.create_map(*[x for m, c in below.items() for x in (signed[m].cast("long"), F.array(*map(signed.get, c)))])
        rows = (rows.select("fingerprint", "doc_id", F.explode(split[F.col("mask")]).alias("mask"))
                .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        large = saved(rows.groupBy("mask", "pattern").count().where(F.col("count") > root_rows).drop("count"), "large-roots")
        if masks[0].bit_count() > 44 or large.isEmpty():  # 20 bits tell a million fingerprints apart at most
            return reduce(DataFrame.unionByName, [*ready, rows])
        ready.append(rows.join(large, ["mask", "pattern"], "left_anti"))
        rows = rows.join(large, ["mask", "pattern"], "left_semi")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3, root_rows: int = ROOT_ROWS) -> DataFrame:
    """Classes of near-duplicate documents: doc_id, fingerprint, component_id.

    Fingerprints link at ``most`` or fewer differing bits; ``component_id`` is the smallest
    ``doc_id`` reachable.  Equal fingerprints are joined to one before the search, so exact copies
    cost nothing there.  Texts without words, null texts included, have fingerprint 0.  A row
    whose ``doc_id`` is null joins the class of its fingerprint.  Repeated rows give repeated
    results; other columns are ignored; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(packed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))), "distinct-fingerprints")

    def link(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        a, b = linked(group_ids(rows["mask"], rows["pattern"]), rows["fingerprint"].view(np.uint64), most)
        return {"a": rows["doc_id"][a], "b": rows["doc_id"][b]}

    rooted = under_roots(distinct.where("doc_id is not null"), most, root_rows)
    edges = rooted.repartition("mask", "pattern").mapInArrow(by_partition(link), "a long, b long")
    classes = components(edges, "simhash-links")
    named = (distinct.join(classes, distinct["doc_id"] == classes["node"], "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of every near-duplicate class."""
    found = near_duplicates(docs, **settings).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents by 3-word shingles and 3 bits."""
    return near_duplicates(documents(spark, folder))
