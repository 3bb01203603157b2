"""Monitoring jobs: drift against stored profiles, production error, the retraining
decision, drift between splits and cost-spike verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import drift as dr
from spendlens.operators import monitoring as mon
from spendlens.operators import predlog as pl
from spendlens.operators.fingerprint import fingerprint
from spendlens.operators.series import BASE_MEASURES, COST, TARGET, TIME, inference_features
from spendlens.plans import forecasting as fjobs
from spendlens.plans import telemetry as tjobs
from spendlens.plans.predictions import FEATURE, KEYS, VERSION, champion, current_log, log, record_actuals
from spendlens.plans.series import hourly, modelling_table, split_table
from spendlens.session import job_output, materialize
from spendlens.sources import read_table
from spendlens.sources.sinks import write_and_read


def reference_profile_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Drift reference profile per series from the training split of the cost index,
    written as a table (one row per series and feature)."""
    train = split_table(spark, folder).filter(F.col("split") == "train")
    prof = dr.reference_profile(train, KEYS, COST).withColumn("feature", F.lit(COST))
    cols = ["series_id", "feature", "training_sample_count", "minimum", "maximum", "mean", "standard_deviation",
            "internal_bin_edges", "expected_bin_proportions"]
    return write_and_read(prof.select(*cols), out_dir or job_output(spark, "reference_profiles"))


def profile_check(spark: SparkSession, folder: str) -> DataFrame:
    checked = dr.profile_problems(read_table(spark, folder, "drift_profiles"), read_table(spark, folder, "model_versions"))
    return checked.select("registered_model", "model_version", "feature", "valid", "problem")


def _profile(spark: SparkSession, folder: str) -> dict:
    manifest = champion(spark, folder)
    return dr.stored_profile(read_table(spark, folder, "drift_profiles"), read_table(spark, folder, "model_versions"),
                             manifest["registered_model"], manifest["version"], FEATURE)


def _clean_values(spark: SparkSession, folder: str) -> DataFrame:
    return pl.clean_values(pl.recent_feature_values(log(spark, folder), FEATURE, VERSION, KEYS, 1000))


def psi_bins(spark: SparkSession, folder: str) -> DataFrame:
    return dr.psi_bins(_clean_values(spark, folder), _profile(spark, folder), KEYS)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return dr.drift_report(log(spark, folder), _clean_values(spark, folder), _profile(spark, folder), KEYS)


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    manifest = champion(spark, folder)
    completed = pl.recent_completed(log(spark, folder), KEYS, 1000)
    return mon.performance_report(log(spark, folder), completed, manifest["production_test_mae"], KEYS)


def retraining_decision(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Drift and performance per series joined into the retraining decision; written for
    the retraining job.  A stored profile that fails its checks is refused."""
    decision = mon.retraining_decision(drift_report(spark, folder), performance_report(spark, folder), KEYS)
    return write_and_read(decision, out_dir or job_output(spark, "retraining_decision"))


def nightly_monitoring(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The nightly run: merge the arrived actuals into the prediction log, then refresh every series' error, drift and decision.

    Completions and refused actuals are kept in ``store`` (a new one by default; name a lasting one for daily use): the next
    run sees them, and a rerun with the same actuals completes nothing more.  ``completed_now`` counts the log rows completed
    by this run.  A stored profile that fails its checks is refused.
    """
    out, rows = job_output(spark, "nightly_monitoring"), log(spark, folder)
    store, manifest = store or f"{out}/outcomes", champion(spark, folder)
    profile = _profile(spark, folder)
    fresh = record_actuals(rows, read_table(spark, folder, "actual_costs"), store, f"{out}/run")
    completed = pl.recent_completed(current_log(rows, store), KEYS, 1000)
    performance = materialize(mon.performance_report(rows, completed, manifest["production_test_mae"], KEYS))
    # Completing a prediction changes neither its inputs nor its time, so drift needs the stored log alone.
    drift = materialize(dr.drift_report(rows, _clean_values(spark, folder), profile, KEYS))
    done = fresh.where("outcome = 'applied'").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("completed_now"))
    report = (mon.retraining_decision(drift, performance, KEYS)
              .join(performance.select(*KEYS, "sample_count", "mae", "degradation_pct"), [*KEYS], "left")
              .join(drift.select(*KEYS, "psi"), [*KEYS], "left").join(done, [*KEYS], "left"))
    return write_and_read(report.select(*KEYS, F.coalesce("completed_now", F.lit(0)).alias("completed_now"), "sample_count", "mae", "degradation_pct",
                                        "psi", "drift_status", "performance_status", "decision", "reasons"), f"{out}/report")


def telemetry_to_decision(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw VM traces to a retraining decision per trace set: hourly signal, champion forecasts, their errors and input drift.

    Writes the hourly series and every forecast with its actual where known.  Forecasts and errors span no gap, and
    all forecasts count, not the newest alone.  A stored profile that fails its checks is refused.
    """
    out, by = out_dir or job_output(spark, "telemetry_to_decision"), ("trace_set",)
    profile, baseline = _profile(spark, folder), champion(spark, folder)["production_test_mae"]
    signal = tjobs.telemetry_hourly_signal(spark, folder, f"{out}/signal")
    later = signal.select(*by, (F.col(TIME) - F.expr("INTERVAL 1 HOUR")).alias(TIME), F.col(COST).alias("actual_next_hour_cost"))
    forecasts = write_and_read(
        inference_features(signal, by).select(*by, TIME, F.col(COST).alias("predicted_next_hour_cost")).join(later, [*by, TIME], "left"),
        f"{out}/forecasts")
    drift = materialize(dr.drift_report(signal, forecasts.withColumnRenamed("predicted_next_hour_cost", "value"), profile, by))
    performance = materialize(mon.performance_report(signal, forecasts, baseline, by))
    return (mon.retraining_decision(drift, performance, by)
            .join(drift.select(*by, F.col("sample_count").alias("forecasts"), "psi"), [*by])
            .join(performance.select(*by, "sample_count", "mae"), [*by])
            .select(*by, "forecasts", "sample_count", "mae", "psi", "drift_status", "performance_status", "decision", "reasons"))


def _split_long(spark: SparkSession, folder: str, features) -> DataFrame:
    t = split_table(spark, folder)
    return t.select("series_id", F.col("split").alias("side"),
                    F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                       for f in features])))


def two_sample_psi(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of each measure's test values against its training values, per series."""
    return dr.two_sample_psi(_split_long(spark, folder, BASE_MEASURES), KEYS, "train", "test", 10)


def distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    long = _split_long(spark, folder, BASE_MEASURES + [TARGET])
    v = F.col("value")
    tr, te = F.col("side") == "train", F.col("side") == "test"
    out = long.groupBy("series_id", "feature").agg(
        F.avg(F.when(tr, v)).alias("train_mean"), F.stddev_samp(F.when(tr, v)).alias("train_std"),
        F.min(F.when(tr, v)).alias("train_min"), F.max(F.when(tr, v)).alias("train_max"),
        F.avg(F.when(te, v)).alias("test_mean"), F.stddev_samp(F.when(te, v)).alias("test_std"),
        F.min(F.when(te, v)).alias("test_min"), F.max(F.when(te, v)).alias("test_max"))
    return out.withColumn("mean_shift", F.col("test_mean") - F.col("train_mean"))


def multi_feature_policy(spark: SparkSession, folder: str, threshold: float = 0.25) -> DataFrame:
    """Trigger retraining when any base measure drifts (PSI > threshold) or a sustained
    error alert fired."""
    psi = two_sample_psi(spark, folder)
    drifted = psi.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.when((F.col("psi") > threshold) & F.col("feature").isin(*BASE_MEASURES),
                                           F.col("feature")))).alias("drifted_features"))
    alerts = fjobs.sustained_degradation(spark, folder).select("series_id", (F.col("alert_count") > 0).alias("_alert"))
    j = drifted.join(alerts, "series_id", "left")
    alert = F.coalesce(F.col("_alert"), F.lit(False))
    return j.select("series_id", F.size("drifted_features").cast("int").alias("drifted_feature_count"),
                    "drifted_features", alert.alias("degradation_alert"),
                    ((F.size("drifted_features") > 0) | alert).alias("trigger"))


def spike_scan(spark: SparkSession, folder: str) -> DataFrame:
    return mon.spike_verdicts(hourly(spark, folder), COST, KEYS)


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent content fingerprint of each series' modelling table."""
    return fingerprint(modelling_table(spark, folder), KEYS)
