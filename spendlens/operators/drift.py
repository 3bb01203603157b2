"""Drift: reference profiles, profile checks, population stability (PSI) against a stored
profile, two-sample PSI between splits, and the drift / performance / retraining reports.

A stored profile is one small row per (model, version, feature); it is validated and read
on the driver and enters the plan as literals.  Production values are binned with
``size(filter(edges, e -> e <= v))``, an expression on each row, so binning never needs a
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import is_finite

SHARE_FLOOR = 1e-6
DECILES = [i / 10 for i in range(11)]


def bin_index(value: Column, edges: Column) -> Column:
    """Number of edges <= value: bins (-inf, e1), [e1, e2), ..., [ek, +inf)."""
    return F.size(F.filter(edges, lambda e: e <= value))


def reference_profile(values: DataFrame, keys: Sequence[str], value: str, min_samples: int = 30) -> DataFrame:
    """Per key: count, min, max, mean, population std, inner bin edges (the distinct linear
    deciles 0, 0.1, ..., 1 without the first and the last; mean +/- max(1 % of |mean|, 1e-6) when fewer than 3) and the expected
    share of each bin.  Keys with fewer than ``min_samples`` finite values give no row."""
    ks = list(keys)
    v = F.col(value)
    finite_values = values.filter(is_finite(value))
    stats = finite_values.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("training_sample_count"), F.min(v).alias("minimum"), F.max(v).alias("maximum"),
        F.avg(v).alias("mean"), F.stddev_pop(v).alias("standard_deviation"),
        F.array_distinct(F.percentile(v, F.array(*[F.lit(q) for q in DECILES]))).alias("_q"))
    half = F.greatest(F.abs(F.col("mean")) * F.lit(0.01), F.lit(1e-6))
    stats = stats.filter(F.col("training_sample_count") >= min_samples).withColumn(
        "internal_bin_edges", F.when(F.size("_q") < 3, F.array(F.col("mean") - half, F.col("mean") + half))
        .otherwise(F.slice("_q", F.lit(2), F.size("_q") - 2))).drop("_q")
    edges = stats.select(*ks, "internal_bin_edges", "training_sample_count")
    counts = (finite_values.join(edges, ks).withColumn("_bin", bin_index(v, F.col("internal_bin_edges")))
              .groupBy(*ks, "_bin").agg(F.count(F.lit(1)).alias("_n")))
    counted = counts.groupBy(*ks).agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_n"))).alias("_counts"))
    out = stats.join(counted, ks, "left")
    shares = F.transform(F.sequence(F.lit(0), F.size("internal_bin_edges")),
                         lambda i: F.coalesce(F.try_element_at(F.col("_counts"), i), F.lit(0)).cast("double")
                         / F.col("training_sample_count"))
    return out.withColumn("expected_bin_proportions", shares).drop("_counts")


def profile_problems(profiles: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``problem`` (first failing rule, null when the profile is usable) and ``valid``."""
    known = models.select("registered_model", F.col("version").alias("model_version")).distinct() \
        .withColumn("_known", F.lit(True))
    p = profiles.join(known, ["registered_model", "model_version"], "left")
    edges, shares = F.col("internal_bin_edges"), F.col("expected_bin_proportions")
    finite_edges = F.forall(edges, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != F.lit(float("inf"))))
    rising = F.forall(F.sequence(F.lit(1), F.greatest(F.size(edges) - 1, F.lit(1))),
                      lambda i: (F.size(edges) < 2) | (F.element_at(edges, i + 1) > F.element_at(edges, i)))
    share_sum = F.aggregate(shares, F.lit(0.0), lambda acc, x: acc + x)
    good_shares = F.forall(shares, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x >= 0))
    problem = (F.when(F.col("_known").isNull(), F.lit("unknown_model"))
               .when(F.coalesce(F.size(edges), F.lit(0)) <= 0, F.lit("no_edges"))
               .when(~finite_edges, F.lit("edges_not_finite"))
               .when(~rising, F.lit("edges_not_rising"))
               .when(F.size(shares) != F.size(edges) + 1, F.lit("share_count"))
               .when(~(F.abs(share_sum - 1) <= 1e-6), F.lit("shares_not_summing"))
               .when(~good_shares, F.lit("bad_shares"))
               .when(~((F.col("moderate") > 0) & (F.col("moderate") < F.col("significant"))), F.lit("bad_thresholds"))
               .when(~(F.col("minimum_production_samples") >= 1), F.lit("bad_minimum")))
    return p.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull()).drop("_known")


def stored_profile(profiles: DataFrame, models: DataFrame, registered_model: str | None, version: str,
                   feature: str) -> dict:
    """The one usable stored profile for (model, version, feature), read on the driver.
    A profile that fails the checks is refused."""
    cond = (F.col("model_version") == version) & (F.col("feature") == feature)
    if registered_model is not None:
        cond = cond & (F.col("registered_model") == registered_model)
    rows = profile_problems(profiles.filter(cond).dropDuplicates(["registered_model", "model_version", "feature"]),
                            models).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one stored profile for version {version} feature {feature}, found {len(rows)}")
    row = rows[0].asDict()
    if not row["valid"]:
        raise ValueError(f"stored drift profile refused: {row['problem']}")
    return row


def psi_bins(values: DataFrame, profile: dict, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per key and profile bin: production count, expected and production shares and the
    PSI term (p - e) ln(p / e) with both shares floored at 1e-6.  Every bin appears."""
    ks = list(keys)
    edges = [float(e) for e in profile["internal_bin_edges"]]
    expected = [float(x) for x in profile["expected_bin_proportions"]]
    edge_col = F.array(*[F.lit(e) for e in edges])
    binned = values.withColumn("bin", bin_index(F.col(value), edge_col))
    counts = binned.groupBy(*ks, "bin").agg(F.count(F.lit(1)).alias("row_count"))
    totals = counts.groupBy(*ks).agg(F.sum("row_count").alias("_n"),
                                     F.map_from_entries(F.collect_list(F.struct("bin", "row_count"))).alias("_c"))
    spine = totals.select(*ks, "_n", "_c", F.posexplode(F.array(*[F.lit(x) for x in expected])).alias("bin", "expected_share"))
    rc = F.coalesce(F.try_element_at(F.col("_c"), F.col("bin")), F.lit(0)).cast("bigint")
    out = spine.withColumns({"row_count": rc, "actual_share": rc / F.col("_n")})
    e = F.greatest(F.col("expected_share"), F.lit(SHARE_FLOOR))
    p = F.greatest(F.col("actual_share"), F.lit(SHARE_FLOOR))
    return out.select(*ks, F.col("bin").cast("int"), "row_count", "expected_share", "actual_share",
                      ((p - e) * F.log(p / e)).alias("term"))


def drift_report(all_keys: DataFrame, values: DataFrame, profile: dict, keys: Sequence[str],
                 value: str = "value") -> DataFrame:
    """Per key: sample count, PSI and status against the profile's thresholds.  Keys with
    too few values are 'insufficient_data' with null PSI; keys without values still
    appear."""
    ks = list(keys)
    minimum = int(profile["minimum_production_samples"])
    moderate, significant = float(profile["moderate"]), float(profile["significant"])
    psi = psi_bins(values, profile, ks, value).groupBy(*ks).agg(F.sum("term").alias("_psi"),
                                                               F.sum("row_count").alias("_n"))
    out = all_keys.select(*ks).distinct().join(psi, ks, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    enough = n >= minimum
    psi_col = F.when(enough, F.col("_psi"))
    status = (F.when(~enough, F.lit("insufficient_data")).when(psi_col < moderate, F.lit("stable"))
              .when(psi_col < significant, F.lit("moderate")).otherwise(F.lit("significant")))
    return out.select(*ks, n.alias("sample_count"), psi_col.alias("psi"), status.alias("status"),
                      status.isin("moderate", "significant").alias("drift_detected"),
                      (status == "significant").alias("retraining_recommended"))


def two_sample_psi(long: DataFrame, keys: Sequence[str], expected_side: str = "train", actual_side: str = "test",
                   bins: int = 10) -> DataFrame:
    """PSI of ``actual_side`` against ``expected_side`` per key and feature.

    ``long`` has (keys..., feature, side, value).  Edges are the distinct quantiles
    0, 1/bins, ..., 1 of the expected values; bins are [e0, e1), ..., [e(k-1), ek] with the
    last closed; values outside [e0, ek] fall in no bin but stay in the denominator; a
    share of exactly 0 becomes 1e-6.  Fewer than 3 edges gives PSI 0.
    """
    ks = list(keys) + ["feature"]
    v = F.col("value")
    qs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    sw = Window.partitionBy(*ks)
    is_exp, is_act = F.col("side") == expected_side, F.col("side") == actual_side
    sided = long.filter(is_exp | is_act).withColumns({
        "_edges": F.array_distinct(F.percentile(F.when(is_exp, v), qs).over(sw)),
        "_n_exp": F.count_if(is_exp).over(sw), "_n_act": F.count_if(is_act).over(sw)})
    k = F.size("_edges")
    last = F.element_at("_edges", -1)
    inside = (v >= F.element_at("_edges", 1)) & (v <= last)
    b = F.when(v == last, k - 2).otherwise(bin_index(v, F.col("_edges")) - 1)
    per_bin = (sided.filter(inside & (k >= 3)).withColumn("_bin", b)
               .groupBy(*ks, "_bin", "_n_exp", "_n_act")
               .agg(F.count_if(F.col("side") == expected_side).alias("_ce"),
                    F.count_if(F.col("side") == actual_side).alias("_ca")))
    e = F.col("_ce") / F.col("_n_exp")
    a = F.col("_ca") / F.col("_n_act")
    e = F.when(e == 0, F.lit(SHARE_FLOOR)).otherwise(e)
    a = F.when(a == 0, F.lit(SHARE_FLOOR)).otherwise(a)
    terms = per_bin.groupBy(*ks).agg(F.sum((a - e) * F.log(a / e)).alias("_psi"))
    features = long.select(*ks).distinct()
    out = features.join(terms, ks, "left").withColumn("psi", F.coalesce(F.col("_psi"), F.lit(0.0)))
    w = Window.partitionBy(*keys).orderBy(F.col("psi").desc(), F.col("feature").asc())
    return out.select(*ks, "psi", F.row_number().over(w).cast("int").alias("rank"))
