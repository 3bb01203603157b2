import random

from spendlens.llm import passages
from tests.llm.helpers import docs, table


def plain(texts, window):
    """Word counts and kept words, by looking every window up among all that start earlier."""
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            if w in seen:
                gone |= set(range(k, k + window))
            seen.add(w)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def repeating_texts(rng, n=60):
    """Made-up documents that share passages, copies, edits and endless repetition."""
    word = lambda: rng.choice("abcdefgh") * rng.randrange(1, 3)
    pool = [[word() for _ in range(rng.randrange(5, 70))] for _ in range(12)]
    texts = {}
    for i in range(n):
        parts = [w for _ in range(rng.randrange(0, 5)) for w in (rng.choice(pool) if rng.random() < .6 else [word() for _ in range(30)])]
        if parts and rng.random() < .3:
            parts[rng.randrange(len(parts))] = "edit"
        texts[i] = rng.choice([" ", "\n", " \t"]).join(parts)
    return texts | {n: None, n + 1: "", n + 2: "z " * 3000, n + 3: "z " * 300, n + 4: "x y " * 200, n + 5: texts[0]}


def test_matches_all_earlier_windows(spark):
    texts = repeating_texts(random.Random(8))
    rows = docs(spark, list(texts.items())).repartition(5)
    for window in (20, 3):
        found = table(passages.without_repeated_passages(rows.withColumn("kept", rows["lang"]), window))
        assert {i: tuple(r[1:]) for i, r in found.items()} == plain(texts, window)
    assert passages.without_repeated_passages(rows.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(40))
    out = passages.without_repeated_passages(docs(spark, [(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in out) == [(0, 0), (1, 0), (1, 0), (2, 40)]
