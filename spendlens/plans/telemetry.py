"""Telemetry jobs: VM summaries and features, 5-minute buckets, the fleet cost index and
the hourly cost signal per trace set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import series as ser
from spendlens.operators import telemetry as tel
from spendlens.session import job_output, materialize
from spendlens.sources import read_table
from spendlens.sources.sinks import write_and_read

FLEET_KEYS = ("trace_set",)
FLEET_COLUMNS = ["trace_set", "bucket_start", "cpu_mean", "memory_mean_gb", "disk_activity_kbps",
                 "network_activity_kbps", "active_vms", "resource_cost_index", "estimated_cost_index"]


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vm_samples")


def vm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tel.vm_summary(samples(spark, folder))


def vm_feature_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-VM activity features and weighted cost index, written as the VM feature table."""
    # The index needs the bounds over all VMs first: one row per VM is stored, so that the samples are read once.
    feats = tel.vm_features(materialize(tel.vm_summary(samples(spark, folder))))
    return write_and_read(feats, out_dir or job_output(spark, "vm_features"))


def vm_cost_index_summary(spark: SparkSession, folder: str) -> DataFrame:
    # One row per VM, read several times by the summary: cut its lineage once.
    feats = materialize(tel.vm_features(materialize(tel.vm_summary(samples(spark, folder))))).withColumn("_all", F.lit(1))
    out = ser.value_summary(feats, "vm_cost_index", ["_all"])
    return out.select("count", "min", "mean", "median", "max", "std", "near_zero_count")


def vm_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return tel.vm_buckets(samples(spark, folder))


def fleet_5min(spark: SparkSession, folder: str) -> DataFrame:
    buckets = tel.vm_buckets(samples(spark, folder))
    return tel.fleet_cost_index(tel.fleet_series(buckets, FLEET_KEYS), FLEET_KEYS).select(*FLEET_COLUMNS)


def fleet_cost_index_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet 5-minute series per trace set with the resource and estimated cost index."""
    return fleet_5min(spark, folder)


def telemetry_hourly_signal(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw VM traces to an hourly cost signal per trace set (edge hours trimmed).  Writes
    the 5-minute fleet series and the hourly series."""
    out = out_dir or job_output(spark, "telemetry_signal")
    fleet = write_and_read(fleet_5min(spark, folder), f"{out}/fleet_5min", ["trace_set"])
    hourly = ser.trim_edges(tel.resample_hourly(fleet, FLEET_KEYS, "bucket_start").withColumnRenamed(
        "trace_set", "series_id"), ("series_id",)).withColumnRenamed("series_id", "trace_set")
    written = write_and_read(hourly, f"{out}/hourly", ["trace_set"])
    return written.select("trace_set", "time_bucket", *tel.HOURLY_MEASURES)


def vm_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Rightsizing report: the CPU and memory each VM needs at the 95th percentile, and what is spare."""
    return tel.vm_headroom(samples(spark, folder))
