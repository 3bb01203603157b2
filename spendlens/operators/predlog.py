"""The prediction log: classification for retraining, newest record per id, recent
records per series, merging of arriving actuals, and per-version error tables.

The log is append-only.  A prediction's status is derived by joining the predictions with
the actuals that arrived for them, so no record is ever rewritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import floor_to_seconds, is_finite, non_negative_finite
from spendlens.operators.common import global_stats
from spendlens.operators.forecast import metric_aggregates

# Rejection reasons of the retraining dataset, in the order they are tested.
LOG_REASONS = ["incomplete_status", "model_version_mismatch", "data_quality_failed", "invalid_prediction_id",
               "invalid_timestamp", "invalid_feature", "invalid_target"]



def _pred() -> Column:
    return F.col("prediction.predicted_next_hour_cost")


def _actual() -> Column:
    return F.col("actual.actual_next_hour_cost")


def trimmed(c: Column) -> Column:
    """Text with outer white space removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def feature_value(feature: str) -> Column:
    """The logged input value of ``feature``; null when the key is absent."""
    return F.try_element_at(F.col("input_features"), F.lit(feature))


def classify(log: DataFrame, version: str = "1", feature: str = "estimated_cost_index") -> DataFrame:
    """Adds ``reason``: the first rule a record breaks, or null when it is accepted, and
    trims ``prediction_id``."""
    value = feature_value(feature)

    def usable(x: Column) -> Column:
        return is_finite(x) & (x >= 0)

    reason = (F.when(~F.col("status").eqNullSafe("completed"), F.lit("incomplete_status"))
              .when(~F.col("model.version").eqNullSafe(version), F.lit("model_version_mismatch"))
              .when(~F.col("data_quality.passed").eqNullSafe(True), F.lit("data_quality_failed"))
              .when(F.coalesce(trimmed(F.col("prediction_id")), F.lit("")) == "", F.lit("invalid_prediction_id"))
              .when(F.col("prediction_timestamp_utc").isNull(), F.lit("invalid_timestamp"))
              .when(~usable(value), F.lit("invalid_feature"))
              .when(~usable(_actual()), F.lit("invalid_target")))
    return log.withColumns({"reason": reason, "prediction_id": trimmed(F.col("prediction_id"))})


def latest_per_prediction(classified: DataFrame, feature: str = "estimated_cost_index") -> DataFrame:
    """The newest accepted record per id (ties: smaller actual, then smaller feature value)
    and how many older accepted copies it replaces.

    The newest record is the greatest struct of its id, found by partial results before the shuffle; rows are sorted by id for it.
    """
    accepted = classified.filter(F.col("reason").isNull())
    value = feature_value(feature)
    best = F.max(F.struct(F.col("prediction_timestamp_utc").alias("t"), (-_actual()).alias("na"), (-value).alias("nv"),
                          _actual().alias("a"), value.alias("v"), F.col("model.version").alias("ver")))
    return (accepted.groupBy("prediction_id").agg(best.alias("b"), (F.count(F.lit(1)) - 1).alias("duplicates"))
            .select("prediction_id", F.col("b.t").alias("prediction_timestamp_utc"),
                    F.col("b.v").alias(feature), F.col("b.a").alias("actual_next_hour_cost"),
                    F.col("b.ver").alias("model_version"), "duplicates"))


def retraining_report(classified: DataFrame, latest: DataFrame, min_records: int = 200) -> DataFrame:
    """Long-form report: totals, rejections by reason (0 when none), duplicates and whether
    enough records remain."""
    per_reason = {r: F.count_if(F.col("reason") == r) for r in LOG_REASONS}
    acc = global_stats(latest, n=F.count(F.lit(1)), d=F.coalesce(F.sum("duplicates"), F.lit(0)).cast("bigint"))
    one = classified.agg(F.count(F.lit(1)).alias("total_records"), *[c.alias(r) for r, c in per_reason.items()]) \
        .withColumns({"accepted_records": acc["n"], "duplicate_prediction_id": acc["d"]})
    metrics = ([("total_records", F.col("total_records")), ("accepted_records", F.col("accepted_records")),
                ("rejected_records", F.col("total_records") - F.col("accepted_records")),
                ("duplicate_prediction_id", F.col("duplicate_prediction_id"))]
               + [(r, F.col(r)) for r in LOG_REASONS]
               + [("enough_records", (F.col("accepted_records") >= min_records).cast("bigint"))])
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("bigint").alias("value"))
                                         for n, v in metrics])))


def newest_per_key(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows per key under ``order``, with ``rank`` from 1.

    ``row_number() <= k`` is planned as a per-partition group limit before the shuffle, so
    a hot key sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def newest_first() -> list[Column]:
    return [F.col("prediction_timestamp_utc").desc_nulls_last(), F.col("prediction_id").asc()]


def recent_predictions(log: DataFrame, keys: Sequence[str] = ("series_id",), k: int = 100) -> DataFrame:
    return newest_per_key(log, keys, k, newest_first()).select(
        *keys, "rank", "prediction_id", "prediction_timestamp_utc", "status")


def recent_completed(log: DataFrame, keys: Sequence[str] = ("series_id",), k: int = 1000) -> DataFrame:
    """Newest completed records that carry an actual, across all model versions."""
    done = log.filter((F.col("status") == "completed") & _actual().isNotNull()
                      & F.col("prediction_timestamp_utc").isNotNull())
    return newest_per_key(done, keys, k, newest_first()).select(
        *keys, "rank", "prediction_id", "prediction_timestamp_utc", _pred().alias("predicted_next_hour_cost"),
        _actual().alias("actual_next_hour_cost"), F.col("model.version").alias("version"))


def recent_feature_values(log: DataFrame, feature: str = "estimated_cost_index", version: str | None = "1",
                          keys: Sequence[str] = ("series_id",), k: int = 1000) -> DataFrame:
    """Newest non-null logged values of ``feature`` (optionally of one model version).
    Non-finite values are kept here; cleaning comes after the limit."""
    value = feature_value(feature)
    cond = F.col("prediction_timestamp_utc").isNotNull() & value.isNotNull()
    if version is not None:
        cond = cond & (F.col("model.version") == version)
    return newest_per_key(log.filter(cond).withColumn("value", value), keys, k, newest_first()).select(
        *keys, "rank", "prediction_id", "prediction_timestamp_utc", "value")


def clean_values(values: DataFrame, value: str = "value") -> DataFrame:
    """Drop null, NaN and infinite values; negatives and zero stay."""
    return values.filter(is_finite(value))


def completed_scored(log: DataFrame) -> DataFrame:
    """Completed records whose prediction and actual are both finite."""
    return log.filter((F.col("status") == "completed") & is_finite(_pred()) & is_finite(_actual())) \
        .withColumns({"predicted": _pred(), "actual_value": _actual(), "version": F.col("model.version")})


def version_metrics(log: DataFrame) -> DataFrame:
    """MAE, RMSE, bias and R^2 of each logged model version."""
    return completed_scored(log).groupBy("version").agg(*metric_aggregates("actual_value", "predicted"))


def prediction_parity(log: DataFrame, rescored: Column, version: str = "1", feature: str = "estimated_cost_index",
                      atol: float = 1e-6, rtol: float = 1e-6) -> DataFrame:
    """Compare logged predictions with a fresh scoring of the logged inputs."""
    value = feature_value(feature)
    rows = log.filter((F.col("model.version") == version) & is_finite(value) & (value >= 0) & _pred().isNotNull())
    a, b = _pred(), rescored
    diff = F.abs(a - b)
    out = rows.agg(F.count(F.lit(1)).alias("compared_rows"),
                   F.count_if(~(diff <= F.lit(atol) + F.lit(rtol) * F.abs(b))).alias("mismatched_rows"),
                   F.max(diff).alias("max_abs_diff"))
    return out.withColumn("parity", F.col("mismatched_rows") == 0)


def attach_actuals(log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Outcome of each arriving actual: 'invalid_actual', 'unknown_id', 'not_awaiting',
    'duplicate' or 'applied'.  The first valid actual per id (by receipt time, then smaller
    value) wins; an applied actual carries the prediction of the newest awaiting record
    and the absolute error.

    A log without series gives null ones.  It is reduced to one row per id before the join, and the actuals are ranked per
    id; both sides are hash-partitioned on the id, so the join adds no exchange.
    """
    awaiting = F.col("status") == "awaiting_actual"
    # Newest awaiting record per id (a null time is oldest).  max_by keeps a fixed-width
    # buffer, so this stays a hash aggregation with map-side partial results.
    order = F.when(awaiting, F.coalesce(F.unix_micros("prediction_timestamp_utc"), F.lit(-(2 ** 62))))
    series = F.col("series_id") if "series_id" in log.columns else F.lit(None).cast("string")
    per_id = log.groupBy("prediction_id").agg(
        F.bool_or(awaiting).alias("_awaiting"),
        F.max_by(_pred(), order).alias("_p"), F.max_by(F.col("prediction_timestamp_utc"), order).alias("_t"),
        F.max_by(series, order).alias("_s"))
    a = F.col("actual_next_hour_cost")
    valid = a.isNotNull() & ~F.isnan(a) & (a >= 0)
    ranked = actuals.withColumn("_valid", valid).withColumn(
        "_order", F.row_number().over(Window.partitionBy("prediction_id").orderBy(
            F.col("_valid").desc(), F.col("received_timestamp_utc").asc(), a.asc())))
    joined = ranked.join(per_id, "prediction_id", "left")
    outcome = (F.when(~F.col("_valid"), F.lit("invalid_actual"))
               .when(F.col("_awaiting").isNull(), F.lit("unknown_id"))
               .when(~F.col("_awaiting"), F.lit("not_awaiting"))
               .when(F.col("_order") > 1, F.lit("duplicate"))
               .otherwise(F.lit("applied")))
    applied = outcome == "applied"
    predicted = F.when(applied, F.col("_p"))
    return joined.select("prediction_id", "actual_next_hour_cost", "received_timestamp_utc",
                         outcome.alias("outcome"), predicted.alias("predicted_next_hour_cost"),
                         F.when(applied, F.abs(predicted - a)).alias("absolute_error"),
                         F.when(applied, F.col("_t")).alias("prediction_timestamp_utc"), F.when(applied, F.col("_s")).alias("series_id"))


def complete_log(log: DataFrame, applied: DataFrame) -> DataFrame:
    """The log with applied actuals merged: the record that an actual applied to, the newest
    awaiting one of its id, becomes completed with actual, absolute error and receipt time."""
    a = applied.select("prediction_id", F.col("actual_next_hour_cost").alias("_a"),
                       F.col("received_timestamp_utc").alias("_r"), F.col("predicted_next_hour_cost").alias("_p"))
    awaiting = F.col("status") == "awaiting_actual"
    newest = Window.partitionBy("prediction_id").orderBy(
        awaiting.desc_nulls_last(), F.col("prediction_timestamp_utc").desc_nulls_last(), _pred().eqNullSafe(F.col("_p")).desc())
    j = log.join(a, "prediction_id", "left").withColumn("_turn", F.row_number().over(newest))
    hit = F.col("_a").isNotNull() & awaiting & (F.col("_turn") == 1)
    new_actual = F.struct(F.col("_a").alias("actual_next_hour_cost"),
                          F.abs(_pred() - F.col("_a")).alias("absolute_error"), F.col("_r").alias("received_timestamp_utc"))
    return j.withColumns({"actual": F.when(hit, new_actual).otherwise(F.col("actual")),
                          "status": F.when(hit, F.lit("completed")).otherwise(F.col("status"))}).drop("_a", "_r", "_p", "_turn")


def frame_parity(a: DataFrame, b: DataFrame, on: Sequence[str], value: str = "predicted_next_hour_cost",
                 atol: float = 1e-6, rtol: float = 1e-6) -> DataFrame:
    """Compare two scorings of the same rows (for example before and after a model reload):
    rows on one side only, rows whose values differ beyond atol + rtol * |b|, the largest
    absolute difference, and parity when nothing differs."""
    left = a.select(*on, F.col(value).alias("_a"), F.lit(True).alias("_in_a"))
    right = b.select(*on, F.col(value).alias("_b"), F.lit(True).alias("_in_b"))
    j = left.join(right, list(on), "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    diff = F.abs(F.col("_a") - F.col("_b"))
    same = (F.col("_a").isNull() & F.col("_b").isNull()) | (diff <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("_b")))
    out = j.agg(F.count_if(both).alias("compared_rows"), F.count_if(F.col("_in_b").isNull()).alias("only_in_a"),
                F.count_if(F.col("_in_a").isNull()).alias("only_in_b"),
                F.count_if(both & ~F.coalesce(same, F.lit(False))).alias("mismatched_rows"),
                F.max(F.when(both, diff)).alias("max_abs_diff"))
    return out.withColumn("parity", (F.col("mismatched_rows") == 0) & (F.col("only_in_a") == 0)
                          & (F.col("only_in_b") == 0))


def collect_actuals(log: DataFrame, hourly: DataFrame, value: str = "estimated_cost_index") -> DataFrame:
    """The cost that came about for every prediction still awaiting one: the value of the hour after the prediction.

    One row per prediction id that isn't blank, from its newest awaiting record (a null time is oldest).  ``outcome`` is
    'collected', 'conflicting' when the hour's rows differ in their usable values, or 'missing' without any.
    """
    newest = F.coalesce(F.unix_micros("prediction_timestamp_utc"), F.lit(-(2 ** 62)))
    waiting = (log.filter((F.col("status") == "awaiting_actual") & (trimmed(F.col("prediction_id")) != ""))
               .groupBy("prediction_id").agg(F.max_by(F.struct("series_id", "prediction_timestamp_utc", _pred().alias("predicted")), newest).alias("p"))
               .select("prediction_id", "p.series_id", "p.predicted", F.timestamp_micros(
                   F.unix_micros(floor_to_seconds("p.prediction_timestamp_utc", 3600)) + 3_600_000_000).alias("target_hour")))
    seen = (hourly.filter(non_negative_finite(value)).groupBy("series_id", F.col("time_bucket").alias("target_hour"))
            .agg(F.min(value).alias("lowest"), F.max(value).alias("highest")))
    outcome = (F.when(F.col("lowest").isNull(), F.lit("missing"))
               .when(F.col("lowest") != F.col("highest"), F.lit("conflicting")).otherwise(F.lit("collected")))
    return (waiting.join(seen, ["series_id", "target_hour"], "left").withColumn("outcome", outcome)
            .withColumn("actual_next_hour_cost", F.when(F.col("outcome") == "collected", F.col("lowest")))
            .select("prediction_id", "series_id", "target_hour", "outcome", "actual_next_hour_cost",
                    F.abs(F.col("predicted") - F.col("actual_next_hour_cost")).alias("absolute_error")))
