"""Quality rules in SQL functions alone: simple counts, then a log-likelihood ratio of n-grams.

All words and all pairs of neighbouring words are hashed to buckets.  Two multinomials over the
buckets are compared: one of documents known to be good, one of the raw corpus.  A document is kept
if its n-grams are, on average, not much less likely in the good text than in the raw text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import documents, words

BUCKETS = 10_000
#: Lowest mean log ratio of a kept document.
THRESHOLD = -0.05
SYMBOL = r"[#*$%&|<>]"
REST = 1 << 30  # a slice up to the end of any array


def ngram_buckets(w: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of all words of the array ``w`` and of all pairs of neighbours."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("short")
    firsts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0)))
    return F.concat(F.transform(w, lambda a: bucket(a)), F.zip_with(firsts, F.slice(w, 2, REST), lambda a, b: bucket(a, b)))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(share in trusted documents / share in all documents) of every bucket, one added to each count.

    ``trusted``: (doc_id).  All documents are counted in one pass, by sums per task and bucket.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    # The join moves bucket numbers, not texts, and is of one kind at every size.
    numbers = docs.select("doc_id", ngram_buckets(words(F.col("text")), buckets).alias("buckets"))
    marked = numbers.join(chosen.hint("merge"), "doc_id", "left")
    counts = (marked.select("trusted", F.explode("buckets").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")).collect())
    raw, good = [1] * buckets, [1] * buckets
    for r in counts:
        raw[r["bucket"]] += r["raw"]
        good[r["bucket"]] += r["good"]
    if sum(good) == buckets:  # nothing to trust: no n-gram speaks for or against a document
        return [0.0] * buckets
    return [math.log(g / sum_good * sum_raw / r) for sum_good, sum_raw in [(sum(good), sum(raw))] for g, r in zip(good, raw)]


def window_hashes(w: Column) -> Column:
    """Hashes of the 3-word windows of the array ``w``."""
    windows = F.slice(F.arrays_zip(w.alias("a"), F.slice(w, 2, REST).alias("b"), F.slice(w, 3, REST).alias("c")),
                      F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
    return F.transform(windows, lambda x: F.xxhash64(x))


def covered_by_repeats(placed: Column) -> Column:
    """How many words lie in windows found twice or more, from the sorted (hash, place) of all windows."""
    both = F.zip_with(placed, F.slice(placed, 2, REST), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.flatten(F.filter(both, lambda x: x.isNotNull()))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def base_counts(docs: DataFrame) -> DataFrame:
    """doc_id, the words w and the counts of the simple rules: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a column of its own, so that no array is computed twice.
    rows = docs.select("doc_id", "text", words(F.col("text")).alias("w"), lines.alias("lines"))
    rows = rows.select("*", window_hashes(F.col("w")).alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
    long = lambda c, name: c.cast("long").alias(name)
    rows = rows.select(
        "doc_id", "w", long(F.size("w"), "n_words"), long(F.length(F.array_join("w", "")), "word_chars"),
        long(F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0)), "n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        long(F.when(F.col("placed").isNull(), 0).otherwise(covered_by_repeats(F.col("placed"))), "n_repeat_words"))
    return rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def apply_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, mean log ratio and verdict of every whole text.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    log_ratio (0 without words).  Null and empty texts have no words and fail; every row gives
    one row; other columns are ignored.  Without trusted documents only the simple rules decide.
    """
    ratios = log_ratios(docs, trusted)
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    rows = base_counts(docs).select("*", ngram_buckets(F.col("w")).alias("buckets"))
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    rows = rows.withColumn("log_ratio", total / F.greatest(F.size("buckets"), F.lit(1)))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & (F.col("log_ratio") >= threshold)).alias("kept"), "log_ratio")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules over all documents; documents labelled good are the trusted ones."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return apply_rules(documents(spark, folder), trusted)
