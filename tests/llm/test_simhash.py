import random

import numpy as np
import pytest
import xxhash

from spendlens.llm import simhash
from tests.llm.helpers import docs, table


def brute_classes(prints, most=3):
    own = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and own[a] != own[b]:
                    own[a] = own[b] = min(own[a], own[b])
                    changed = True
    return own


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("root_rows", [200_000, 20])
def test_linked_matches_all_pairs(spark, root_rows):
    rng = random.Random(1)
    prints = {}
    for c in range(12):  # chains and clusters around random centres
        at = rng.getrandbits(64)
        for _ in range(12):
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4])):
                at ^= 1 << bit
            prints[len(prints)] = at
    rows = [(d, p - (1 << 64) if p >> 63 else p) for d, p in prints.items()]
    distinct = spark.createDataFrame(rows, "doc_id long, fingerprint long").dropDuplicates(["fingerprint"])
    rooted = simhash.under_roots(distinct, 3, root_rows).toPandas()
    edges = []
    for _, part in rooted.groupby(["mask", "pattern"]):
        a, b = simhash.linked(np.zeros(len(part), np.int64), part["fingerprint"].to_numpy().view(np.uint64))
        edges += zip(part["doc_id"].to_numpy()[a], part["doc_id"].to_numpy()[b])
    ids = [r.doc_id for r in distinct.collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in edges)
    own = {d: d for d in ids}
    for _ in ids:
        for a, b in edges:
            own[a] = own[b] = min(own[a], own[b])
    assert own == brute_classes({d: prints[d] for d in ids})


def test_classes_of_documents(spark):
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(5)]
    texts = base + [base[0], base[1].upper(), base[2] + " tail", None, "", " \n\t", "one", "One", "one two", "x y z " * 4000]
    found = table(simhash.near_duplicates(docs(spark, list(enumerate(texts)))))
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in found.values())
    assert {i: r.component_id for i, r in found.items()} == brute_classes(prints)
    assert found[8].fingerprint == "0" * 16 and found[10].component_id == 8


def test_keeps_one_document_of_each_class_and_its_columns(spark):
    rows = docs(spark, [(1, "a b c d"), (2, "A b c d"), (3, "something else entirely now"), (4, None), (4, None)])
    kept = simhash.without_near_duplicates(rows.withColumn("fingerprint", rows["lang"]))
    assert kept.columns == [*rows.columns, "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 4]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0
