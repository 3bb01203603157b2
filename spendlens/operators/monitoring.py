"""Production monitoring: error against the champion baseline, the retraining decision,
the multi-feature drift policy and cost-spike verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import is_finite


def performance_report(all_keys: DataFrame, completed: DataFrame, baseline_mae: float, keys: Sequence[str],
                       tolerance_pct: float = 20.0, min_samples: int = 30) -> DataFrame:
    """Per key: MAE, RMSE, bias, MAPE (non-zero actuals) of completed forecasts whose
    prediction and actual are finite, the limit (1 + tolerance) x baseline, degradation and
    status.  Every key of ``all_keys`` appears."""
    if not baseline_mae or not baseline_mae > 0:
        raise ValueError("the champion's baseline MAE must be > 0")
    ks = list(keys)
    a, p = F.col("actual_next_hour_cost"), F.col("predicted_next_hour_cost")
    err = a - p
    rows = completed.filter(is_finite(a) & is_finite(p))
    stats = rows.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a) * 100)).alias("mape"))
    out = all_keys.select(*ks).distinct().join(stats, ks, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    base = F.lit(float(baseline_mae))
    limit = base * F.lit(1.0 + tolerance_pct / 100.0)
    status = (F.when(n < min_samples, F.lit("insufficient_data")).when(F.col("mae") > limit, F.lit("degraded"))
              .otherwise(F.lit("stable")))
    return out.select(*ks, n.alias("sample_count"), "mae", "rmse", "bias", "mape", base.alias("baseline_mae"),
                      limit.alias("limit_mae"), ((F.col("mae") - base) / base * 100).alias("degradation_pct"),
                      status.alias("status"))


def retraining_decision(drift: DataFrame, performance: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of the drift and performance reports; a missing side is
    'unavailable'.  Decision in order: trigger, monitor closely, wait for data, none.
    Reasons list drift first."""
    ks = list(keys)
    d = drift.select(*ks, F.col("status").alias("drift_status"))
    p = performance.select(*ks, F.col("status").alias("performance_status"))
    j = d.join(p, ks, "full_outer")
    ds = F.coalesce(F.col("drift_status"), F.lit("unavailable"))
    ps = F.coalesce(F.col("performance_status"), F.lit("unavailable"))
    known_drift = ["stable", "moderate", "significant", "insufficient_data", "unavailable"]
    known_perf = ["stable", "degraded", "insufficient_data", "unavailable"]
    waiting = ["unavailable", "insufficient_data"]
    trigger = (ds == "significant") | (ps == "degraded")
    decision = (F.when(~ds.isin(*known_drift) | ~ps.isin(*known_perf),
                       F.raise_error(F.concat(F.lit("unknown report status: "), ds, F.lit(" / "), ps)))
                .when(trigger, F.lit("trigger_retraining"))
                .when(ds == "moderate", F.lit("monitor_closely"))
                .when(ds.isin(*waiting) & ps.isin(*waiting), F.lit("wait_for_data"))
                .otherwise(F.lit("no_retraining")))
    reasons = (F.when(trigger, F.array_compact(F.array(F.when(ds == "significant", F.lit("drift_significant")),
                                                         F.when(ps == "degraded", F.lit("performance_degraded")))))
               .when(ds == "moderate", F.array(F.lit("drift_moderate")))
               .otherwise(F.array().cast("array<string>")))
    return j.select(*ks, ds.alias("drift_status"), ps.alias("performance_status"), decision.cast("string").alias("decision"),
                    reasons.alias("reasons"))


def spike_verdicts(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """One verdict per series from the z-score and peak-to-mean ratio of its finite values.
    z = |max - mean| / population std (0 when constant); ratio = max / max(mean, 1e-9)."""
    ks = list(keys)
    v = F.when(is_finite(value), F.col(value))
    s = df.groupBy(*ks).agg(F.count(v).alias("_n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
                            F.max(v).alias("max_value"))
    has = F.col("_n") > 0
    z = F.when(F.col("std") == 0, F.lit(0.0)).otherwise(F.try_divide(F.abs(F.col("max_value") - F.col("mean")), F.col("std")))
    ratio = F.try_divide(F.col("max_value"), F.greatest(F.col("mean"), F.lit(1e-9)))
    flagged = (z >= 3) | (ratio >= 2.5)
    severity = (F.when(~has, F.lit("none")).when(~flagged, F.lit("normal"))
                .when((z >= 6) | (ratio >= 5), F.lit("critical")).when((z >= 4) | (ratio >= 3), F.lit("high"))
                .otherwise(F.lit("moderate")))
    return s.select(*ks, F.when(has, flagged).otherwise(F.lit(False)).alias("flagged"), severity.alias("severity"),
                    F.when(has, z).otherwise(F.lit(0.0)).alias("score"),
                    F.when(has, F.col("max_value")).alias("max_value"), F.when(has, F.col("mean")).alias("mean"),
                    F.when(has, F.col("std")).alias("std"))
