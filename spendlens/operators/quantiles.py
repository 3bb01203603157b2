"""Exact quantiles without gathering a group in one task.

Equal values are counted first, so a value that fills most of a group is one row from then on.
The distinct values are range-partitioned by (group, value), which spreads a large group over
many partitions.  Each partition reports, per group, how many values it holds; a running sum
over that small table gives the rank of each partition's first value.  The few ranks a quantile
needs are then located as offsets in one partition, a table of at most two rows per group and
quantile, and picked by a join whose small side is that table.  Quantiles interpolate linearly
between order statistics at position q * (n - 1).

Groups are identified internally by the JSON text of their key values, so a null key is
a group of its own like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import materialize


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: Column | str, qs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group (or one row when ``keys`` is empty) with one column per quantile,
    over the non-null values; a group without values is absent."""
    names = list(names or [f"q{i}" for i in range(len(qs))])
    ks = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    group = F.to_json(F.array(*[F.col(k).cast("string") for k in ks])) if ks else F.lit("[]")
    counted = (df.select(*ks, group.alias("_k"), v.alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy("_k", *ks, "_v").agg(F.count(F.lit(1)).alias("_c")))
    # The partition numbers are read twice (block counts, then the picked ranks); the stored
    # rows pin one partitioning for both, also across lost executors.
    srt = materialize(counted.repartitionByRange("_k", "_v").withColumn("_pid", F.spark_partition_id()))
    blocks = srt.groupBy("_pid", "_k").agg(F.sum("_c").alias("_c"), *[F.first(k).alias(k) for k in ks])
    w = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"_start": F.coalesce(F.sum("_c").over(w), F.lit(0)),
                                 "_n": F.sum("_c").over(Window.partitionBy("_k"))})
    wanted = blocks.select("_k", *ks, "_n").dropDuplicates(["_k"]).select(
        "_k", *ks, "_n", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_qi", "_q"))
    wanted = wanted.withColumn("_pos", F.col("_q") * (F.col("_n") - 1).cast("double"))
    wanted = wanted.withColumns({"_lo": F.floor("_pos").cast("bigint"), "_hi": F.ceil("_pos").cast("bigint")})
    ranks = wanted.select("_k", "_qi", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    located = (ranks.join(blocks.select("_k", "_pid", "_c", "_start"), "_k")
               .filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_c")))
               .select("_k", "_qi", "_rank", "_pid", (F.col("_rank") - F.col("_start")).alias("_offset")))
    up_to = F.sum("_c").over(Window.partitionBy("_pid", "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    picked = (srt.select("_pid", "_k", "_v", "_c", up_to.alias("_end")).join(located, ["_pid", "_k"])
              .filter((F.col("_offset") < F.col("_end")) & (F.col("_offset") >= F.col("_end") - F.col("_c"))))
    per_rank = picked.groupBy("_k", "_qi").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_m"))
    q = wanted.join(per_rank, ["_k", "_qi"])
    lo_v, hi_v = F.element_at("_m", F.col("_lo")), F.element_at("_m", F.col("_hi"))
    q = q.withColumn("_value", lo_v + (F.col("_pos") - F.col("_lo")) * (hi_v - lo_v))
    out = q.groupBy("_k").agg(*[F.first(k).alias(k) for k in ks],
                              *[F.max(F.when(F.col("_qi") == i, F.col("_value"))).alias(n) for i, n in enumerate(names)])
    return out.drop("_k")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on key columns with null equal to null."""
    if not keys:
        return left.join(right, F.lit(True), how)
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
