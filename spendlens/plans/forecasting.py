"""Baseline backtests of the forecasting champion and its error monitoring on the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import non_negative_finite, utc_date
from spendlens.operators import forecast as fc
from spendlens.operators.billing import hourly_provider_cost, prepare_cost_history
from spendlens.operators.linear import fit_nightly
from spendlens.operators.monitoring import spike_verdicts
from spendlens.operators.quantiles import join_on_keys
from spendlens.operators.series import COST, TARGET, TIME
from spendlens.plans.series import KEYS, modelling_table, split_table
from spendlens.session import job_output
from spendlens.sources import read_table
from spendlens.sources.sinks import write_and_read


def persistence_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE, bias and R^2 of the persistence champion per series and split."""
    scored = fc.persistence_forecast(split_table(spark, folder))
    return fc.regression_metrics(scored, ["series_id", "split"], TARGET, "prediction")


def rolling_mean_backtest(spark: SparkSession, folder: str, window: int = 6) -> DataFrame:
    """The six-hour rolling-mean baseline (current hour left out) on validation and test."""
    scored = fc.rolling_mean_forecast(split_table(spark, folder), KEYS, window)
    scored = scored.filter(F.col("split").isin("validation", "test") & F.col("prediction").isNotNull())
    return fc.regression_metrics(scored, ["series_id", "split"], TARGET, "prediction", with_r2=False)


def generalization_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Validation-to-test MAE gap of both baselines per series."""
    table = split_table(spark, folder)
    persistence = fc.persistence_forecast(table).withColumn("model", F.lit("persistence"))
    rolling = (fc.rolling_mean_forecast(table, KEYS, 6).filter(F.col("prediction").isNotNull())
               .withColumn("model", F.lit("rolling_mean_6")))
    both = persistence.unionByName(rolling).filter(F.col("split").isin("validation", "test"))
    err = F.abs(F.col(TARGET) - F.col("prediction"))
    per = both.groupBy("series_id", "model").agg(
        F.avg(F.when(F.col("split") == "validation", err)).alias("validation_mae"),
        F.avg(F.when(F.col("split") == "test", err)).alias("test_mae"))
    per = per.filter(F.col("validation_mae").isNotNull() & F.col("test_mae").isNotNull())
    gap = F.col("test_mae") - F.col("validation_mae")
    return per.select("series_id", "model", "validation_mae", "test_mae", gap.alias("gap"),
                      F.when(F.col("validation_mae") != 0, F.try_divide(gap, F.col("validation_mae")) * 100).alias("gap_pct"),
                      (F.col("test_mae") <= F.col("validation_mae")).alias("acceptable"))


def test_errors(spark: SparkSession, folder: str, window: int = 24) -> DataFrame:
    test = split_table(spark, folder).filter(F.col("split") == "test")
    return fc.rolling_error(test, KEYS, window, TARGET, COST)


def rolling_error(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 24-hour MAE and RMSE of the persistence forecast over each test split."""
    return test_errors(spark, folder).select("series_id", TIME, "abs_error", "sq_error", "rolling_mae_24",
                                             "rolling_rmse_24")


def sustained_degradation(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when the rolling MAE stays above 120 % of the test MAE for six rows running."""
    return fc.sustained_degradation(test_errors(spark, folder), KEYS, 0.20, 6, 24)


def provider_spend_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly spend of each provider, the champion's next-hour forecasts of it, their errors and a spike verdict.

    Writes the hourly series and every forecast with its actual where known.
    """
    out, by = out_dir or job_output(spark, "provider_spend_forecast"), ["provider"]
    history = prepare_cost_history(read_table(spark, folder, "cost_history"))
    hourly = write_and_read(hourly_provider_cost(history), f"{out}/hourly")
    forecasts = write_and_read(fc.next_hour_forecasts(hourly, by, "cost_usd"), f"{out}/forecasts")
    errors = forecasts.groupBy(*by).agg(F.count("actual").alias("scored"), *fc.metric_aggregates("actual", "predicted", with_r2=False))
    spans = hourly.groupBy(*by).agg(F.count(F.lit(1)).alias("hours"), (F.max(TIME) + F.expr("INTERVAL 1 HOUR")).alias("next_hour"),
                                    F.max_by("cost_usd", TIME).alias("newest"))
    spikes = spike_verdicts(hourly, "cost_usd", by).select(*by, "severity")
    none = F.lit(0).cast("bigint")
    return join_on_keys(join_on_keys(spans, errors, by), spikes, by).select(
        *by, "hours", F.coalesce("rows", none).alias("forecasts"), F.coalesce("scored", none).alias("scored"), "mae", "rmse", "bias",
        "next_hour", F.when(non_negative_finite("newest"), F.col("newest")).alias("next_hour_forecast"), "severity")


def nightly_refit_backtest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Would a linear challenger, refitted every night, have beaten the champion?  One decision per series.

    Writes both models' errors by series and day.  A challenger that ever forecasts a negative or non-finite cost is rejected.
    """
    out, inputs = out_dir or job_output(spark, "nightly_refit_backtest"), [COST, "cost_lag_1"]
    table = write_and_read(modelling_table(spark, folder).select(*KEYS, TIME, *inputs, TARGET), f"{out}/features")
    days = [*KEYS, "day"]
    rows = table.withColumn("day", utc_date(TIME)).join(fit_nightly(table, inputs, KEYS), days)
    challenger = F.col("intercept") + sum(F.col("coefficients")[i] * F.col(x) for i, x in enumerate(inputs))
    error = {"champion": F.abs(F.col(TARGET) - F.col(COST)), "challenger": F.abs(F.col(TARGET) - F.col("forecast"))}
    daily = write_and_read(rows.withColumn("forecast", challenger).groupBy(*days).agg(
        F.count(F.lit(1)).alias("forecasts"), *[F.avg(e).alias(f"{m}_mae") for m, e in error.items()],
        F.count_if(~non_negative_finite("forecast")).alias("refused")), f"{out}/daily_errors")
    whole = daily.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("days"), *[(F.sum(F.col(f"{m}_mae") * F.col("forecasts")) / F.sum("forecasts")).alias(f"{m}_mae") for m in error],
        F.sum("forecasts").alias("forecasts"), F.sum("refused").alias("refused"))
    gate = fc.promotion_decision(F.col("champion_mae"), F.col("challenger_mae"), F.col("forecasts"))
    return whole.select(*KEYS, "days", "forecasts", "champion_mae", "challenger_mae", gate["improvement_pct"].alias("improvement_pct"), "refused",
                        F.when(F.col("refused") > 0, F.lit("reject_candidate")).otherwise(gate["decision"]).alias("decision"))
