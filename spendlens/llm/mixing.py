"""Mix documents of several sources to target weights, cutting each source at its exact budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import WORD, documents, saved, unused, words

#: Documents in one range of a source's random order; each range is summed and sorted alone.
RANGE_ROWS = 5_000


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 2.0) -> DataFrame:
    """Target size of every source of ``sizes`` (source, size): source, source_size, docs, target.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` x all sizes.  No target passes ``most`` x its source's size; the excess goes to the
    others by weight.  With the sources in order of size per weight, the level (target per weight)
    after holding back the first i sources rises until no source is above its bound and falls
    afterwards, so its maximum is the answer.
    """
    every = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * most
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    held = F.coalesce(F.sum("bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) * share - held) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing))
    return (every.withColumn("weight", weight).withColumn("bound", bound.cast("double"))
            .withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
            .select("source", "source_size", "docs", F.least("bound", F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), most: float = 2.0,
        seed: int = 17, range_rows: int = RANGE_ROWS) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken.

    Sizes are words.  A source's documents are laid out in the order of a random key hashed from
    ``doc_id``; the mix walks that order, starting again at its end (a new epoch), until the
    source's target is used up, so at most one document per source is cut.  ``taken`` counts
    repeats.  Running sums come from ranges of the key: totals per range first, then within a
    range, so a source with most of the rows is spread over many tasks.

    Null and empty texts have size 0 and take nothing; a null source is a source; repeated rows
    are separate documents; other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, share, weights, most), "targets")
    key = F.xxhash64(F.lit(seed), "doc_id")
    place = (key / F.lit(float(2**64)) + 0.5) * F.ceil(F.col("docs") / range_rows)
    t = targets.withColumnRenamed("source", "of")
    rows = (sizes.join(t, sizes["source"].eqNullSafe(t["of"])).drop("of")
            .withColumn("key", key).withColumn("range", F.floor(place)))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("of"), F.col("range").alias("in_range"),
                           F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("ranges_before"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    start = F.col("ranges_before") + F.sum("size").over(within) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (rows.join(ranges, rows["source"].eqNullSafe(ranges["of"]) & (rows["range"] == ranges["in_range"]))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document once per epoch that takes it, with the columns of ``docs``.

    The document at a source's budget is cut: it gives its first words, joined by spaces.  Rows
    that repeat a ``doc_id`` are treated alike; documents without words are never taken; other columns pass
    whatever their names.
    """
    plan, copy = unused(docs, "mix_plan"), unused(docs, "mix_copy")
    each = (mix(docs, **settings).where("taken > 0").groupBy(F.col("doc_id").alias("id"))
            .agg(F.max("size").alias("size"), F.max("taken").alias("taken")).select(F.struct("id", "size", "taken").alias(plan)))
    size, taken = F.col(plan)["size"], F.col(plan)["taken"]
    left = taken - F.col(copy) * size
    rows = docs.join(each, docs["doc_id"].eqNullSafe(F.col(plan)["id"])).withColumn(copy, F.explode(F.sequence(F.lit(0), F.ceil(taken / size) - 1)))
    cut = F.array_join(F.slice(words(F.col("text")), F.lit(1), left.cast("int")), " ")
    return rows.withColumn("text", F.when(left < size, cut).otherwise(F.col("text"))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of 150 % of the corpus takes, sources weighted 5, 2, 1 in turn."""
    return mix(documents(spark, folder))
