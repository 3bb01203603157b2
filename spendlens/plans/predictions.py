"""Jobs over the prediction log, the arriving actuals and the scoring requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators import forecast as fc
from spendlens.operators.common import global_stats
from spendlens.operators.fingerprint import fingerprint
from spendlens.operators import predlog as pl
from spendlens.operators import scoring as sc
from spendlens.operators.linear import fit_linear
from spendlens.operators.series import MODEL_FEATURES
from spendlens.session import job_output, store_location
from spendlens.sources import SCHEMAS, read_table
from spendlens.sources.sinks import append_new, day_number, read_if_exists, write_and_read, write_table
from spendlens.plans.series import hourly, split_table
from spendlens.operators import series as ser

FEATURE = "estimated_cost_index"
VERSION = "1"
KEYS = ("series_id",)


def log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def champion(spark: SparkSession, folder: str) -> dict:
    return sc.champion_manifest(read_table(spark, folder, "model_versions"))


def model_version_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error metrics of each logged model version over its completed predictions."""
    return pl.version_metrics(log(spark, folder))


def version_leaderboard(spark: SparkSession, folder: str, baseline_version: str = VERSION) -> DataFrame:
    """Versions ranked by MAE against the baseline version's MAE."""
    m = pl.version_metrics(log(spark, folder))
    base = global_stats(m, b=F.max(F.when(F.col("version") == baseline_version, F.col("mae"))))["b"]
    # One row per model version: a window without keys over a handful of rows.
    ranked = m.withColumn("rank", F.row_number().over(Window.orderBy("mae", "version")).cast("int"))
    return ranked.select("version", "rank", "mae", (F.try_divide(base - F.col("mae"), base) * 100).alias("improvement_pct"),
                         (F.col("mae") < base).alias("accepted"), (F.col("rank") == 1).alias("is_best"))


def shadow_promotion_gate(spark: SparkSession, folder: str, champion_version: str = "1",
                          candidate_version: str = "2", margin_pct: float = 2.0, min_samples: int = 30) -> DataFrame:
    """Per series: the challenger's logged MAE against the champion's, gated with a margin."""
    rows = pl.completed_scored(log(spark, folder))
    err = F.abs(F.col("actual_value") - F.col("predicted"))
    per = rows.groupBy("series_id").agg(
        F.avg(F.when(F.col("version") == champion_version, err)).alias("champion_mae"),
        F.avg(F.when(F.col("version") == candidate_version, err)).alias("candidate_mae"),
        F.count_if(F.col("version") == champion_version).alias("_nc"),
        F.count_if(F.col("version") == candidate_version).alias("_nk"))
    per = per.filter((F.col("_nc") > 0) & (F.col("_nk") > 0)).withColumn(
        "evaluation_sample_count", F.least("_nc", "_nk"))
    gate = fc.promotion_decision(F.col("champion_mae"), F.col("candidate_mae"), F.col("evaluation_sample_count"),
                                 margin_pct, min_samples)
    return per.select("series_id", "champion_mae", "candidate_mae", "evaluation_sample_count",
                      *[c.alias(n) for n, c in gate.items()])


def log_record_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return pl.classify(log(spark, folder), VERSION, FEATURE).select("prediction_id", "prediction_timestamp_utc", "reason")


def latest_per_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return pl.latest_per_prediction(pl.classify(log(spark, folder), VERSION, FEATURE), FEATURE)


def retraining_dataset(spark: SparkSession, folder: str, min_records: int = 200, out_dir: str | None = None) -> DataFrame:
    """Build the retraining dataset from the log: write the accepted records and their
    content fingerprint, and report totals and rejections by reason."""
    classified = pl.classify(log(spark, folder), VERSION, FEATURE)
    out = out_dir or job_output(spark, "retraining_dataset")
    accepted = write_and_read(pl.latest_per_prediction(classified, FEATURE), f"{out}/records")
    write_table(fingerprint(accepted, []), f"{out}/fingerprint")
    return pl.retraining_report(classified, accepted, min_records)


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return pl.recent_predictions(log(spark, folder), KEYS, 100)


def recent_completed(spark: SparkSession, folder: str) -> DataFrame:
    return pl.recent_completed(log(spark, folder), KEYS, 1000)


def recent_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    return pl.recent_feature_values(log(spark, folder), FEATURE, VERSION, KEYS, 1000)


def clean_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    values = pl.recent_feature_values(log(spark, folder), FEATURE, VERSION, KEYS, 1000)
    return pl.clean_values(values).select("series_id", "rank", "prediction_id", "value")


def prediction_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Logged champion predictions against a fresh scoring of the logged inputs."""
    manifest = champion(spark, folder)
    fresh = sc.predict(manifest, {FEATURE: pl.feature_value(FEATURE)})
    return pl.prediction_parity(log(spark, folder), fresh, manifest["version"], FEATURE)


def validate_request_features(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "score_requests").dropDuplicates(["request_id"])
    out = sc.validate_features(requests, "payload", [FEATURE], {FEATURE: (0.0, 100.0)}, prefixed=True)
    return out.select("request_id", "passed", "checked_feature_count", "errors", "warnings")


def scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sc.score_requests(read_table(spark, folder, "score_requests"), champion(spark, folder), FEATURE)


def score_requests_batch(spark: SparkSession, folder: str, log_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Validate and score every distinct request with the champion; append passed ones to
    the prediction log once each (a rerun appends nothing) and write rejected ones, with
    their errors, to a rejects table."""
    out = out_dir or job_output(spark, "score_requests")
    scored = write_and_read(scored_requests(spark, folder), f"{out}/scored")
    append_new(sc.log_records(scored, FEATURE), log_path or store_location(spark, "prediction_log"),
               ["prediction_id"], SCHEMAS["prediction_log"], f"{out}/appended", "prediction_timestamp_utc")
    write_table(scored.filter(~F.col("passed")), f"{out}/rejects")
    return scored


def score_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Score every hour that has a usable predecessor with the champion."""
    feats = ser.inference_features(hourly(spark, folder), KEYS)
    scored = sc.score_features(feats.select("series_id", "time_bucket", *MODEL_FEATURES), champion(spark, folder))
    return scored.select("series_id", "time_bucket", "forecast_for", "predicted_next_hour_cost",
                         "registered_model", "alias", "version")


#: What is kept of every actual that was handled; ``day`` is the day of receipt, counted from 1970.
OUTCOMES = ("prediction_id string, actual_next_hour_cost double, received_timestamp_utc timestamp, outcome string, "
            "predicted_next_hour_cost double, absolute_error double, prediction_timestamp_utc timestamp, series_id string, day int")


def record_actuals(log: DataFrame, actuals: DataFrame, store: str, run_dir: str) -> DataFrame:
    """Handle the actuals that ``store`` doesn't know yet, append what became of them, and return that.

    The store holds changes alone: an applied actual there completes its log row when the log is read (see ``current_log``),
    so no run copies the log.  Its rows lie by day of receipt, and a run reads the days of its own actuals.
    Actuals seen before are passed over, so a rerun appends nothing; the first actual applied to a prediction stays.
    """
    spark = log.sparkSession
    known = read_if_exists(spark, store, OUTCOMES)
    same = ["prediction_id", "received_timestamp_utc", "day"]
    arrived = actuals.withColumn("day", day_number("received_timestamp_utc"))
    seen = known.select(*[F.col(c).alias(f"_{c}") for c in [*same, "actual_next_hour_cost"]])
    match = F.col("actual_next_hour_cost").eqNullSafe(F.col("_actual_next_hour_cost"))
    new = arrived.join(seen, reduce(lambda a, c: a & (F.col(c) == F.col(f"_{c}")), same, match), "left_anti")
    applied = known.where("outcome = 'applied'")
    found = pl.attach_actuals(pl.complete_log(log, applied), new.drop("day"))
    before = applied.select("prediction_id", F.lit(True).alias("_before"))
    again = F.col("_before") & (F.col("outcome") == "applied")
    own = ["predicted_next_hour_cost", "absolute_error", "prediction_timestamp_utc", "series_id"]
    found = found.join(before, "prediction_id", "left").withColumns(
        {"_again": F.coalesce(again, F.lit(False))}).withColumns(
        {"outcome": F.when(F.col("_again"), F.lit("duplicate")).otherwise(F.col("outcome")),
         **{c: F.when(~F.col("_again"), F.col(c)) for c in own}, "day": day_number("received_timestamp_utc")})
    # Written aside first, so that the append never reads the store that it changes.
    fresh = write_and_read(found.select(*spark.createDataFrame([], OUTCOMES).columns), run_dir)
    write_table(fresh, store, ["day"], mode="append")
    return fresh


def current_log(log: DataFrame, store: str) -> DataFrame:
    """The log with every actual that the store applied."""
    return pl.complete_log(log, read_if_exists(log.sparkSession, store, OUTCOMES).where("outcome = 'applied'"))


def merge_outcomes(spark: SparkSession, store: str, merged: str) -> None:
    """Write the store anew with few files a day, for use in its place when many small runs have piled up."""
    write_table(read_if_exists(spark, store, OUTCOMES), merged, ["day"])


def attach_actuals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge arriving actuals into awaiting predictions and return each one's outcome.

    Outcomes, refused actuals included, are appended to ``store`` (a new one by default); ``current_log`` reads the log with them.
    """
    out = job_output(spark, "attach_actuals")
    actuals = read_table(spark, folder, "actual_costs")
    return record_actuals(log(spark, folder), actuals, store or f"{out}/outcomes", f"{out}/run").drop(
        "prediction_timestamp_utc", "series_id", "day")


def fitted_model_scoring(spark: SparkSession, folder: str, version: str = "3", out_dir: str | None = None) -> DataFrame:
    """Fit the registered linear forecaster on each series' refit rows, save the fits, and score all telemetry hours with
    them as read back; refused predictions are left out."""
    manifest = sc.manifest_of(read_table(spark, folder, "model_versions"), "version", version)
    rows = split_table(spark, folder).where("in_refit")
    fits = write_and_read(fit_linear(rows, manifest["input_features"], KEYS), out_dir or job_output(spark, "linear_models"))
    feats = ser.inference_features(hourly(spark, folder), KEYS).select("series_id", ser.TIME, *manifest["input_features"])
    return sc.score_features(feats, manifest, fits=fits, keys=KEYS).select(
        "series_id", ser.TIME, "forecast_for", "predicted_next_hour_cost", "registered_model", "version")


def collect_actuals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Find the actual cost of every prediction still awaiting one, and write those found as arriving actuals.

    An actual counts as received when its hour is over, so a rerun writes the same rows and ``record_actuals`` takes each once.
    """
    out = out_dir or job_output(spark, "collect_actuals")
    found = write_and_read(pl.collect_actuals(log(spark, folder), hourly(spark, folder), FEATURE), f"{out}/outcomes")
    received = (F.col("target_hour") + F.expr("INTERVAL 1 HOUR")).alias("received_timestamp_utc")
    write_table(found.where("outcome = 'collected'").select("prediction_id", "actual_next_hour_cost", received), f"{out}/actual_costs")
    return found
