import random

from spendlens.llm import suffixes
from tests.llm.helpers import docs, table
from tests.llm.test_passages import repeating_texts


def plain(texts, window):
    seen, out = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = [False] * len(text)
        for k in range(len(text) - window + 1):
            if text[k:k + window] in seen:
                gone[k:k + window] = [True] * window
            seen.add(text[k:k + window])
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def test_matches_all_earlier_strings(spark):
    texts = repeating_texts(random.Random(9), 50) | {90: "é" * 400 + "x", 91: "aé" + "é" * 80}
    rows = docs(spark, list(texts.items())).repartition(5)
    for window in (100, 12):
        found = table(suffixes.without_repeated_strings(rows.withColumn("kept", rows["lang"]), window))
        assert {i: tuple(r[1:]) for i, r in found.items()} == plain(texts, window)
    assert suffixes.without_repeated_strings(rows.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    out = suffixes.without_repeated_strings(docs(spark, [(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in out) == [(0, 0), (1, 0), (1, 0), (2, len(text))]


def test_cuts_whole_characters(spark):
    texts = ["é" * 120 + "tail", "xé" + "é" * 119 + "\xa9 end", None]
    rows = docs(spark, list(enumerate(texts)))
    found = table(suffixes.cut_documents(rows.withColumn("spans", rows["lang"])))
    assert [found[i].text for i in range(3)] == ["étail", "x\xa9 end", None]
    assert found[0].spans == "en"
