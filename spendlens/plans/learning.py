"""Learning jobs: challenger fits, feature-set comparison, random search, selection with
refit and gate, the retraining job, anomaly scans and model explanations.

Models are fitted once on the pooled training rows of all series and evaluated per
series.  Boosted models have 300 trees unless a job is given another number.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators import explain as ex
from spendlens.operators import isoforest as iso
from spendlens.operators import learning as ml
from spendlens.operators import series as ser
from spendlens.operators import treeshap as ts
from spendlens.operators.fingerprint import fingerprint
from spendlens.operators.series import BASE_MEASURES, COST, MODEL_FEATURES, TARGET, TIME
from spendlens.operators import monitoring as mon
from spendlens.plans import monitoring as mjobs
from spendlens.plans import telemetry as tjobs
from spendlens.plans.series import KEYS, hourly, split_table
from spendlens.session import job_output, materialize, store_location
from spendlens.sources import read_table
from spendlens.sources.sinks import append_new

# Feature sets compared on the same rows: base measures, base plus cost lags and trailing
# statistics, resource measures only, and the full model features.
LAG_FEATURES = ["cost_lag_1", "cost_lag_2", "cost_lag_3", "cost_lag_6", "cost_lag_12", "cost_lag_24",
                "rolling_mean_3", "rolling_mean_6", "rolling_std_6"]
FEATURE_SETS = {
    "base": BASE_MEASURES,
    "lag_enhanced": BASE_MEASURES + LAG_FEATURES,
    "resource_only": [m for m in BASE_MEASURES if m != COST],
    "full": MODEL_FEATURES,
}


def fit_candidates(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Fit the boosted-tree presets and the linear model on the pooled training split and
    score each series' validation and test splits (training split included)."""
    table = materialize(split_table(spark, folder))
    metrics, _ = ml.fit_and_score(table, ml.default_candidates(trees), KEYS)
    return metrics


def _scored(fitted: ml.Fitted, table: DataFrame, split: str) -> DataFrame:
    """The scored rows of a split; those of a failed fit have null predictions."""
    scored = table.withColumn(ml.PREDICTION, F.lit(None).cast("double")) if fitted.scored is None else fitted.scored
    return scored.filter(F.col("split") == split)


def _status(fitted: ml.Fitted):
    return F.lit("failed" if fitted.scored is None else "ok").alias("status")


def compare_feature_sets(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Validation MAE of the same learner on four feature sets, with persistence on the
    same rows.  A feature set whose fit fails has the status ``failed`` and no MAE."""
    lags = ser.lag_rolling_features(hourly(spark, folder), KEYS).drop(COST, "cost_lag_1")
    table = materialize(split_table(spark, folder).join(lags, ["series_id", TIME], "inner"))
    parts = []
    candidates = [ml.Candidate(f"gbt_{name}", ml.gbt(trees, rows=0.8, cols=0.8), feats) for name, feats in FEATURE_SETS.items()]
    for (name, feats), fitted in zip(FEATURE_SETS.items(), ml.fit_together(candidates, table, F.col("split") == "train")):
        v = _scored(fitted, table, "validation")
        parts.append(v.groupBy("series_id").agg(
            F.avg(F.abs(F.col(TARGET) - F.col(ml.PREDICTION))).alias("validation_mae"),
            F.avg(F.abs(F.col(TARGET) - F.col(COST))).alias("persistence_mae"),
            F.count(F.lit(1)).alias("rows"))
            .withColumns({"feature_set": F.lit(name), "feature_count": F.lit(len(feats)), "status": _status(fitted)}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series_id", "feature_set", "feature_count", "status", "rows", "validation_mae", "persistence_mae",
                      (F.col("validation_mae") < F.col("persistence_mae")).alias("beats_persistence"))


# Search space: trees, depth, log learning rate, row and feature share, minimum rows per
# node (child weight) and minimum split gain.
SEARCH_SPACE = {"trees": (100, 800), "depth": (2, 8), "rate": ("log", 0.01, 0.15), "rows": (0.6, 1.0),
                "cols": (0.6, 1.0), "min_instances": (1, 10), "min_gain": (0.0, 2.0)}


def hyperparameter_search(spark: SparkSession, folder: str, trials: int = 30, seed: int = 42) -> DataFrame:
    """Seeded random search minimising the pooled validation MAE (chronological split; no
    cross-validation, which would mix future into past).  A trial whose fit fails has the
    status ``failed`` and no MAE, and is never the best."""
    table = materialize(split_table(spark, folder))
    configs = ml.random_configs(trials, seed, SEARCH_SPACE)
    parts = []
    for i, cfg in enumerate(configs):
        cand = ml.Candidate(f"trial_{i}", ml.gbt(cfg["trees"], cfg["depth"], cfg["rate"], cfg["rows"],
                                                 cfg["cols"], 42, cfg["min_instances"], cfg["min_gain"]))
        fitted = ml.fit_candidate(cand, table, F.col("split") == "train")
        v = _scored(fitted, table, "validation")
        parts.append(v.agg(F.avg(F.abs(F.col(TARGET) - F.col(ml.PREDICTION))).alias("validation_mae"))
                     .select(F.lit(i).alias("trial"), *[F.lit(val).alias(k) for k, val in cfg.items()],
                             _status(fitted), "validation_mae"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per trial: a window without keys over a handful of rows.
    ranked = out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("validation_mae").asc_nulls_last(), F.col("trial"))).cast("int"))
    return ranked.withColumn("is_best", (F.col("rank") == 1) & F.col("validation_mae").isNotNull())


def select_challenger(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Fit each candidate, disqualify failures, pick the lowest validation MAE, refit on
    train + validation, score against persistence on test and gate (2 %, 30 rows)."""
    table = materialize(split_table(spark, folder))
    return ml.select_challenger(table, ml.default_candidates(trees) + [ml.Candidate("train_mean", None)], KEYS)


def refit_gain(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Test metrics of the sampled boosted-tree learner fitted on train only and refitted on
    train + validation, and the percent gain of each over the other and over persistence.
    The metrics of a fit that fails are null."""
    table = materialize(split_table(spark, folder))
    cand = ml.Candidate("gbt_sampled", ml.gbt(trees, rows=0.8, cols=0.8))
    test = F.col("split") == "test"
    err = F.abs(F.col(TARGET) - F.col(ml.PREDICTION))
    frames = {}
    for label, rows in [("train_only", F.col("split") == "train"), ("refit", F.col("in_refit"))]:
        fitted = ml.fit_candidate(cand, table, rows)
        frames[label] = _scored(fitted, table, "test").groupBy("series_id").agg(
            F.avg(err).alias(f"{label}_mae"), F.sqrt(F.avg(err * err)).alias(f"{label}_rmse"))
    persistence = table.filter(test).groupBy("series_id").agg(
        F.avg(F.abs(F.col(TARGET) - F.col(COST))).alias("persistence_mae"))
    j = frames["train_only"].join(frames["refit"], "series_id").join(persistence, "series_id")

    def gain(base: str, new: str):
        return F.try_divide(F.col(base) - F.col(new), F.col(base)) * 100

    return j.select("series_id", "train_only_mae", "train_only_rmse", "refit_mae", "refit_rmse", "persistence_mae",
                    gain("train_only_mae", "refit_mae").alias("refit_gain_pct"),
                    gain("persistence_mae", "train_only_mae").alias("train_only_gain_over_persistence_pct"),
                    gain("persistence_mae", "refit_mae").alias("refit_gain_over_persistence_pct"))


def retraining_job(spark: SparkSession, folder: str, min_rows: int = 202, trees: int = ml.TREES,
                   audit_path: str | None = None) -> DataFrame:
    """Per series: skipped when the monitoring decision does not trigger retraining; blocked
    under ``min_rows`` hourly rows; invalid when the series fails validation; else features, split, fingerprint, challenger selection
    and gate give candidate_ready or candidate_rejected.  Appends one audit row per series
    and run; never promotes."""
    run_id = uuid.uuid4().hex
    decision = mon.retraining_decision(mjobs.drift_report(spark, folder), mjobs.performance_report(spark, folder), KEYS)
    rows = hourly(spark, folder).groupBy("series_id").agg(F.count(F.lit(1)).alias("hourly_rows"))
    status = decision.select("series_id", "decision").join(rows, "series_id", "full_outer")
    triggered = status.filter((F.col("decision") == "trigger_retraining") & (F.col("hourly_rows") >= min_rows))
    work = materialize(ser.chronological_split(ser.forecasting_features(
        hourly(spark, folder).join(triggered.select("series_id"), "series_id", "left_semi"), KEYS), KEYS))
    fp = fingerprint(work.drop("position", "split", "in_refit"), KEYS).withColumnRenamed("row_count", "modelling_rows")
    out = status.join(fp, "series_id", "left")
    if not work.isEmpty():
        chosen = ml.select_challenger(work, ml.default_candidates(trees) + [ml.Candidate("train_mean", None)], KEYS)
        out = out.join(chosen.select("series_id", "chosen_candidate", "champion_test_mae", "candidate_test_mae",
                                     F.col("decision").alias("gate")), "series_id", "left")
    else:
        out = out.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("chosen_candidate", "string"), ("champion_test_mae", "double"), ("candidate_test_mae", "double"),
            ("gate", "string")]])
    job_status = (F.when(~F.coalesce(F.col("decision") == "trigger_retraining", F.lit(False)), F.lit("skipped"))
                  .when(F.coalesce(F.col("hourly_rows"), F.lit(0)) < min_rows, F.lit("blocked"))
                  .when(F.col("modelling_rows").isNull(), F.lit("invalid_series"))
                  .when(F.col("gate").isin("refit_failed", "refused_predictions"), F.lit("candidate_failed"))
                  .when(F.col("gate") == "promote_candidate", F.lit("candidate_ready"))
                  .otherwise(F.lit("candidate_rejected")))
    audit = out.select(F.lit(run_id).alias("run_id"), F.lit(datetime.now(timezone.utc).isoformat()).alias("run_at"),
                       "series_id", job_status.alias("status"), F.coalesce("hourly_rows", F.lit(0)).alias("hourly_rows"),
                       "modelling_rows", "fingerprint", "chosen_candidate", "champion_test_mae", "candidate_test_mae",
                       "gate", F.lit(False).alias("promoted"))
    schema = audit.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    base = job_output(spark, "retraining_job", run_id)
    return append_new(audit, audit_path or store_location(spark, "retraining_audit"), ["run_id", "series_id"], schema,
                      f"{base}/staged")


def telemetry_to_promotion(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Raw VM traces to an hourly signal per trace set, then features of the hours whose
    neighbours were observed too, a chronological split,
    challenger selection and the promotion gate per trace set."""
    signal = tjobs.telemetry_hourly_signal(spark, folder).withColumnRenamed("trace_set", "series_id")
    observed = signal
    for m in BASE_MEASURES:
        observed = observed.filter(F.col(m).isNotNull())
    table = materialize(ser.chronological_split(ser.forecasting_features(observed, KEYS, validate=False), KEYS))
    chosen = ml.select_challenger(table, ml.default_candidates(trees) + [ml.Candidate("train_mean", None)], KEYS)
    hours = signal.groupBy("series_id").agg(F.count(F.lit(1)).alias("hours"),
                                            F.count(F.col(COST)).alias("observed_hours"))
    return hours.join(chosen, "series_id", "left").withColumnRenamed("series_id", "trace_set")


def _standardized(spark: SparkSession, folder: str) -> DataFrame:
    base = ser.validated(hourly(spark, folder), KEYS)
    return ser.standardize(base, BASE_MEASURES, KEYS).select("series_id", TIME, *BASE_MEASURES)


def isolation_forest_scan(spark: SparkSession, folder: str, trees: int = 300, contamination: float = 0.05) -> DataFrame:
    """Score every validated hour with an isolation forest on the seven standardised
    measures; the top 5 % of each series are flagged."""
    scored = iso.isolation_forest(_standardized(spark, folder), BASE_MEASURES, KEYS, trees, 256, contamination)
    return scored.select("series_id", TIME, "anomaly_score", "is_anomaly")


def anomaly_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, minimum and maximum of each raw measure for normal and flagged hours."""
    flags = isolation_forest_scan(spark, folder).select("series_id", TIME, "is_anomaly")
    rows = ser.validated(hourly(spark, folder), KEYS).join(flags, ["series_id", TIME])
    long = rows.select("series_id", F.when(F.col("is_anomaly"), "anomaly").otherwise("normal").alias("group"),
                       F.inline(F.array(*[F.struct(F.lit(m).alias("feature"), F.col(m).alias("value"))
                                          for m in BASE_MEASURES])))
    v = F.col("value")
    return long.groupBy("series_id", "group", "feature").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"), F.median(v).alias("median"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def feature_attributions(spark: SparkSession, folder: str, trees: int = ml.TREES) -> DataFrame:
    """Additive Shapley attributions of two forecasters fitted on the pooled training split,
    for every modelling row and feature: the linear model (coefficient x (value - training
    mean)) and the sampled boosted trees (exact Tree SHAP).  For each row and model the
    attributions sum to the prediction minus the base value."""
    table = materialize(split_table(spark, folder))
    train = F.col("split") == "train"
    lin = ml.fit_candidate(ml.Candidate("linear", ml.linear), table, train)
    gbt = ml.fit_candidate(ml.Candidate("gbt_sampled", ml.gbt(trees, rows=0.8, cols=0.8)), table, train)
    parts = []
    if lin.model is not None:
        parts.append(ex.linear_attributions(table, list(lin.model.coefficients), float(lin.model.intercept),
                                            MODEL_FEATURES, table.filter(train)).withColumn("model", F.lit("linear")))
    if gbt.model is not None:
        parts.append(ts.tree_attributions(table, gbt.model, MODEL_FEATURES).withColumn("model", F.lit("gbt_sampled")))
    if not parts:
        raise RuntimeError(f"no forecaster could be fitted: {lin.error}; {gbt.error}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series_id", TIME, "model", "feature", "value", "attribution", "base_value", "prediction")


def model_explanation(spark: SparkSession, folder: str, k: int = 5, trees: int = ml.TREES) -> DataFrame:
    """Top features of each registered model version: persistence is unsupported, a linear
    model is ranked by mean absolute attribution (reported with its signed coefficient),
    boosted trees by mean absolute Tree SHAP attribution (split-gain importance if the
    attributions cannot be computed)."""
    models = read_table(spark, folder, "model_versions").dropDuplicates(["registered_model", "version"]).collect()
    table = materialize(split_table(spark, folder))
    train = table.filter(F.col("split") == "train")
    parts, boosted = [], {}  # versions with the same features share a fit
    for m in sorted(models, key=lambda r: r["version"]):
        feats = [f for f in (m["input_features"] or []) if f in table.columns]
        head = [F.lit(m["registered_model"]).alias("registered_model"), F.lit(m["version"]).alias("version"),
                F.lit(m["model_kind"]).alias("model_kind")]
        if m["model_kind"] == "linear" and feats:
            fitted = ml.fit_candidate(ml.Candidate("linear", ml.linear, feats), table, F.col("split") == "train")
            coef = dict(zip(feats, list(fitted.model.coefficients)))
            attr = ex.linear_attributions(table, [coef[f] for f in feats], float(fitted.model.intercept), feats, train)
            top = ex.top_by_mean_abs(attr, k).withColumn(
                "coefficient", F.element_at(F.create_map(*[x for f in feats for x in (F.lit(f), F.lit(coef[f]))]),
                                            F.col("feature")))
            parts.append(top.select(*head, F.lit(True).alias("supported"), F.lit("mean_abs_attribution").alias("method"),
                                    "feature", "score", "coefficient"))
        elif m["model_kind"] == "boosted_trees" and feats:
            if tuple(feats) not in boosted:
                boosted[tuple(feats)] = ml.fit_candidate(ml.Candidate("gbt", ml.gbt(trees, rows=0.8, cols=0.8), feats),
                                                         table, F.col("split") == "train")
            fitted = boosted[tuple(feats)]
            try:
                top = ex.top_by_mean_abs(ts.tree_attributions(table, fitted.model, feats), k)
                method = "mean_abs_attribution"
            except Exception:
                imp = fitted.model.importances(len(feats))
                ranked = sorted(zip(feats, imp), key=lambda t: (-t[1], t[0]))[:k]
                top = spark.createDataFrame([(f, float(s)) for f, s in ranked], "feature string, score double")
                method = "tree_importance"
            parts.append(top.select(*head, F.lit(True).alias("supported"), F.lit(method).alias("method"),
                                    "feature", "score", F.lit(None).cast("double").alias("coefficient")))
        else:
            parts.append(spark.range(1).select(*head, F.lit(False).alias("supported"), F.lit(None).cast("string").alias("method"),
                                               F.lit(None).cast("string").alias("feature"),
                                               F.lit(None).cast("double").alias("score"),
                                               F.lit(None).cast("double").alias("coefficient")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("registered_model", "version").orderBy(F.col("score").desc_nulls_last(), "feature")
    return out.withColumn("rank", F.when(F.col("supported"), F.row_number().over(w)).cast("int"))
