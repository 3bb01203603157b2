import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.llm import likelihood, quality
from tests.llm.helpers import docs, table


def invented(rng, good, n):
    """Made-up text: plain words, or words that shout and carry symbols."""
    words = [rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "magna"]) + rng.choice("aeiou") for _ in range(n)]
    return " ".join(words if good else [w.upper() + rng.choice(["!!", "%%%", "***"]) for w in words])


def labelled(spark, rng, n=240):
    rows = [(i, invented(rng, i % 4 != 0, 60 + i % 50)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(n)], "doc_id long, quality int, toxic int")
    return docs(spark, rows), labels


def test_ranking_on_held_out_documents(spark):
    all_docs, labels = labelled(spark, random.Random(5))
    model = quality.fit_quality(all_docs, labels.where("doc_id < 160"))
    scores = table(quality.quality_scores(all_docs.withColumn("score", all_docs["lang"]), model))
    assert all(scores[i].predicted == int(i % 4 != 0) for i in range(160, 240))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values())
    odd = docs(spark, [(1, None), (1, None), (2, ""), (3, "x" * 100_000), (4, invented(random.Random(6), True, 80))])
    kept = quality.good_documents(odd.withColumn("score", odd["lang"]), model)
    assert kept.columns == [*odd.columns, "score"] and 4 in table(kept)
    assert quality.quality_scores(odd, model).count() == 5
    assert quality.quality_scores(odd.limit(0), model).count() == 0


def test_no_classes_to_rank(spark):
    some, labels = labelled(spark, random.Random(5), 12)
    for given in (labels.limit(0), labels.where("quality = 1")):
        model = quality.fit_quality(some, given)
        assert np.isclose([r.score for r in quality.quality_scores(some, model).collect()], 0.5).all()


def test_every_labelled_document_is_learned_from(spark):
    # Made-up texts; the bad ones come last in the order of hashes.
    place = F.row_number().over(Window.orderBy(F.xxhash64("id")))
    rows = spark.range(20_400).select(F.col("id").alias("doc_id"), (place <= 20_000).cast("int").alias("quality"))
    texts = rows.withColumn("text", F.expr("if(quality = 1, concat('lorem ipsum ', doc_id), concat('LOREM %%% ', doc_id))"))
    scores = quality.quality_scores(texts, quality.fit_quality(texts.drop("quality"), rows)).join(rows, "doc_id")
    assert scores.where("quality = 0 and predicted = 0").count() > 350
    assert scores.where("quality = 1 and predicted = 1").count() > 19_900


def test_places_follow_the_hashes_of_each_class(spark):
    rows = spark.range(5_000).selectExpr("id as doc_id", "int(id % 3 = 0) as quality", "array(double(id)) as x")
    found = {(r.quality, r.place): r.x[0] for r in quality.numbered(rows).collect()}
    for k in (0, 1):
        ids = [r.doc_id for r in rows.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id")).collect()]
        assert [found[k, i] for i in range(len(ids))] == ids


def plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words))


def test_rules_match_plain_counts(spark):
    rng = random.Random(7)
    good, labels = labelled(spark, rng)
    texts = [None, "", " \t\n", "a b c d a b c e", "é ß\x0b中   🙂\n\nx\nx\n x", "k " * 30_000,
             " ".join(rng.choice("abc") for _ in range(300)), " ".join(rng.choice("abcdefghijkl") + str(i % 90) for i in range(300))]
    texts += [invented(rng, k % 2 == 0, 2000) for k in range(4)]
    odd = docs(spark, [(1000 + i, t) for i, t in enumerate(texts)])
    found = table(likelihood.apply_rules(good.unionByName(odd).withColumn("w", good["lang"]), labels.where("quality = 1")))
    for i, text in enumerate(texts):
        r = found[1000 + i]
        assert r[1:7] == plain_counts(text), (i, r)
        assert r.kept == (not r.base_failed and r.log_ratio >= likelihood.THRESHOLD)
    assert all(found[i].log_ratio > found[j].log_ratio for i in (1, 2, 3) for j in (0, 4, 8))
    assert likelihood.apply_rules(odd.limit(0), labels).count() == 0
    assert {r.log_ratio for r in likelihood.apply_rules(odd, labels.limit(0)).collect()} == {0.0}


def plain_ngrams(text):
    """Buckets of all words and pairs: chained hashes, as signed numbers."""
    words = (text or "").encode().split()
    one = [xxhash.xxh64_intdigest(w, 42) for w in words]
    two = [xxhash.xxh64_intdigest(b, h) for h, b in zip(one, words[1:])]
    return [(h - (h >> 63 << 64)) % likelihood.BUCKETS for h in one + two]


def test_log_ratios_match_plain_sums(spark):
    rows, labels = labelled(spark, random.Random(11), 90)
    rows = rows.unionByName(docs(spark, [(500, None), (501, "one"), (502, "é 🙂 é"), (503, "k " * 5_000)]))
    texts = {r.doc_id: r.text for r in rows.collect()}
    trusted = {r.doc_id for r in labels.where("quality = 1").collect()}
    raw, good = Counter(range(likelihood.BUCKETS)), Counter(range(likelihood.BUCKETS))
    for i, text in texts.items():
        raw.update(plain_ngrams(text))
        good.update(plain_ngrams(text) if i in trusted else [])
    share = good.total() / raw.total()
    found = table(likelihood.apply_rules(rows, labels.where("quality = 1")))
    for i, text in texts.items():
        parts = [np.log(good[b] / raw[b] / share) for b in plain_ngrams(text)]
        assert np.isclose(found[i].log_ratio, np.mean(parts) if parts else 0, atol=1e-9)


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).selectExpr("id as doc_id", "concat('w', id % 1000) as text")
    assert max(map(abs, likelihood.log_ratios(docs, docs))) < 1e-9
