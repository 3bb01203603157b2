"""Document quality by Bradley-Terry ranking: learn from pairs which of two documents is better.

The chance that document a is better than b is the logistic function of their difference in score.
Scores are linear in measures of the text, so the fit is a logistic regression on differences of
measures.  A quantile of the scores becomes the cut between good and bad.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import documents, saved
from spendlens.operators.quantiles import exact_quantiles

#: Documents of the other class that each document is compared with.
RIVALS = 4
#: A document with this score lies on the cut.
CUT_SCORE = 0.3
PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]


def measures(text: bytes | None) -> np.ndarray:
    """What a text is scored by: shares of characters by kind, variety of words and lines, length."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    size, n = max(len(text), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    shares = [upper, lower, digits, counts[10], counts[128:].sum(), *counts[PUNCTUATION]]
    same = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([*(s / size for s in shares), len(set(words)) / n, same / n, min(len(text) / n, 50) / 10,
                     len(set(lines)) / max(len(lines), 1), min(len(words), 50) / 50, np.log1p(len(words)) / 10])


def measured(docs: DataFrame) -> DataFrame:
    """The rows with their text replaced by its measures, in the column ``x``."""
    import pyarrow as pa

    rest = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        for b in batches:
            x = pa.array([measures(t) for t in b["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.record_batch([*(b[f.name] for f in rest), x], [*(f.name for f in rest), "x"])
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rest), "x array<double>"])
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with their ``place`` in the hash order of their class, counted from 0.

    Each of 1,024 equal ranges of hashes is numbered apart and starts after the rows of those before it.
    """
    hashed = rows.withColumn("hash", F.xxhash64("doc_id")).withColumn("range", F.shiftright("hash", 54))
    earlier = Window.partitionBy("quality").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hashed.groupBy("quality", "range").count()
              .select("quality", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    order = Window.partitionBy("quality", "range").orderBy("hash", "doc_id")
    return (hashed.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(starts), ["quality", "range"])
            .select("quality", "x", (F.col("start") + F.col("place")).alias("place")))


def preference_pairs(rows: DataFrame, rivals: int = RIVALS) -> DataFrame:
    """Differences of measures between good and bad documents: label 1 if the first is the better.

    Either class is numbered in hash order and meets ``rivals`` neighbours of the other in that
    order, so the pairs grow with the documents, not with their product.
    """
    ranked = numbered(rows)
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    rare = min(sizes, key=sizes.get)
    least = sizes[rare]
    few = ranked.where(F.col("quality") == rare).select("place", F.col("x").alias("few"))
    many = ranked.where(F.col("quality") != rare).select(F.col("x").alias("many"), F.col("quality").alias("many_good"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(min(rivals, least) - 1)),
        lambda k: (F.col("place") + k * F.lit(max(1, least // rivals))) % least)).alias("place"))
    pairs = many.join(few, "place")
    flip = F.pmod(F.xxhash64("many", "few"), F.lit(2)) == 1
    difference = F.zip_with("many", "few", lambda a, b: F.when(flip, b - a).otherwise(a - b))
    return pairs.select(array_to_vector(difference).alias("features"),
                        F.when(flip, 1 - F.col("many_good")).otherwise(F.col("many_good")).cast("double").alias("label"))


class QualityModel:
    """Scores texts from 0 to 1; those below ``CUT_SCORE`` are rejected."""

    def __init__(self, weights: np.ndarray, cut: float, scale: float):
        self.weights, self.cut, self.scale = weights, cut, scale

    def score(self, text: bytes | None) -> float:
        gap = (float(self.weights @ measures(text)) - self.cut) / self.scale
        return float(1 / (1 + np.exp(-np.clip(gap, -30, 30)) * (1 - CUT_SCORE) / CUT_SCORE))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents (doc_id, quality 0 or 1).

    The cut is the quantile of the fitted scores at the share of bad labels.  Without documents of both classes nothing can be ranked, and every text scores 0.5.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
              .dropDuplicates(["doc_id"]))
    # Measured before the join, so that many labels shuffle the measures and not the texts.
    rows = saved(measured(docs.select("doc_id", "text")).join(chosen, "doc_id"), "measures")
    classes = rows.select("quality").distinct().count()
    if classes < 2:
        return QualityModel(np.zeros(len(measures(b""))), float(np.log(CUT_SCORE / (1 - CUT_SCORE))), 1.0)
    fit = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=100).fit(preference_pairs(rows))
    weights = fit.coefficients.toArray()
    score = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    scored = rows.select("quality", score.alias("s"))
    bad, spread = scored.agg(F.avg(1 - F.col("quality")), F.stddev("s")).first()
    cut = exact_quantiles(scored, [], "s", [bad]).first()[0]
    return QualityModel(weights, cut, max(spread, 1e-9) / 4)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1: good) of every whole text.

    Null and empty texts are scored as texts without words; every row gives one row; other
    columns are ignored.
    """
    import pyarrow as pa

    def run(batches):
        for b in batches:
            yield pa.record_batch({"doc_id": b["doc_id"], "score": pa.array(map(model.score, b["text"].to_pylist()), pa.float64())})
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without those that the model rejects, filtered where they lie: nothing is shuffled."""
    import pyarrow as pa

    def run(batches):
        for b in batches:
            yield b.filter(pa.array([model.score(t and t.encode()) >= CUT_SCORE for t in b["text"].to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from where the fit is tested: one in five documents is held out."""
    return labels(spark, folder).where(~held_out(F.col("doc_id")))


def held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted without the held-out fifth."""
    docs = documents(spark, folder)
    scores = quality_scores(docs, fit_quality(docs, training_labels(spark, folder)))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
