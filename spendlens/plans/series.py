"""Jobs over the hourly cost-signal table: validation, features, splits and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import series as ops
from spendlens.operators.series import BASE_MEASURES, TIME
from spendlens.session import job_output
from spendlens.sources import read_table
from spendlens.sources.sinks import write_and_read
from spendlens.functions import calendar_columns

KEYS = ("series_id",)


def hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_signals")


def modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """forecasting features of every validated series (lazy, not written)."""
    return ops.forecasting_features(hourly(spark, folder), KEYS)


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table with position, split and in_refit."""
    return ops.chronological_split(modelling_table(spark, folder), KEYS)


def hourly_validation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate_hourly(hourly(spark, folder), KEYS)


def forecasting_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate every series, build the modelling table and write it."""
    table = modelling_table(spark, folder)
    return write_and_read(table, out_dir or job_output(spark, "modelling_table"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return hourly(spark, folder).select("series_id", TIME, *[c.alias(n) for n, c in calendar_columns(TIME).items()])


def change_features(spark: SparkSession, folder: str) -> DataFrame:
    base = ops.validated(hourly(spark, folder), KEYS)
    out = ops.add_changes(base, KEYS)
    return out.select("series_id", TIME, *[c for c, _ in ops.CHANGE_FEATURES], "cost_lag_1")


def lag_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lag_rolling_features(hourly(spark, folder), KEYS)


def next_hour_target(spark: SparkSession, folder: str) -> DataFrame:
    """Next hour's cost as the target; each series' last hour is dropped."""
    base = ops.validated(hourly(spark, folder), KEYS)
    w = ops.ordered_window(KEYS)
    out = base.withColumns({ops.TARGET: F.lead(ops.COST).over(w),
                            "_has_next": F.lead(F.lit(1)).over(w).isNotNull()})
    return out.filter("_has_next").select("series_id", TIME, ops.COST, ops.TARGET)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_table(spark, folder).select("series_id", TIME, "position", "split", "in_refit")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_summary(split_table(spark, folder), KEYS)


def extreme_hours(spark: SparkSession, folder: str) -> DataFrame:
    return ops.extreme_hours(hourly(spark, folder), KEYS, 5)


def inference_features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.inference_features(hourly(spark, folder), KEYS)


def cadence_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cadence_report(hourly(spark, folder), KEYS)


def hourly_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_integrity(hourly(spark, folder), KEYS)


def trim_edge_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trim_edges(hourly(spark, folder), KEYS)


def min_max_scaled_signals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.min_max_scale(hourly(spark, folder), BASE_MEASURES, KEYS)


def cost_index_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = ops.value_summary(hourly(spark, folder), ops.COST, KEYS)
    return out.select("series_id", "count", "min", "mean", "median", "max", "std", "near_zero_count")


def standardize_signals(spark: SparkSession, folder: str) -> DataFrame:
    base = ops.validated(hourly(spark, folder), KEYS)
    return ops.standardize(base, BASE_MEASURES, KEYS).select("series_id", TIME, *BASE_MEASURES)
