"""Named tables in a data folder.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a single file or a folder of part
files).  Batch reads let Catalyst prune columns and push filters into the scan; streaming
reads use the declared schema below because file streams cannot infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "focus_charges": (
        "BillingAccountId string, SubAccountId string, ChargePeriodStart string, ChargePeriodEnd string, "
        "BilledCost string, BillingCurrency string, ServiceName string, ServiceCategory string, "
        "ResourceId string, ResourceType string, ChargeCategory string, RegionId string, "
        "ConsumedQuantity double, ConsumedUnit string, Tags string"
    ),
    "cost_history": "time_bucket string, provider string, service string, cost_usd double, usage_account string",
    "vm_samples": (
        "vm_id bigint, trace_set string, timestamp_ms bigint, cpu_cores double, cpu_capacity_mhz double, "
        "cpu_usage_mhz double, cpu_usage_pct double, mem_capacity_kb double, mem_usage_kb double, "
        "disk_read_kbps double, disk_write_kbps double, net_rx_kbps double, net_tx_kbps double"
    ),
    "hourly_signals": (
        "series_id string, time_bucket timestamp, cpu_mean double, memory_mean_gb double, "
        "disk_activity_kbps double, network_activity_kbps double, active_vms double, "
        "resource_cost_index double, estimated_cost_index double"
    ),
    "prediction_log": (
        "prediction_id string, series_id string, prediction_timestamp_utc timestamp, "
        "input_features map<string,double>, "
        "data_quality struct<passed:boolean,errors:array<string>,warnings:array<string>>, "
        "prediction struct<predicted_next_hour_cost:double>, "
        "actual struct<actual_next_hour_cost:double,absolute_error:double,received_timestamp_utc:timestamp>, "
        "model struct<registered_model:string,alias:string,version:string>, status string"
    ),
    "actual_costs": "prediction_id string, actual_next_hour_cost double, received_timestamp_utc timestamp",
    "score_requests": "request_id string, series_id string, submitted_at timestamp, payload string",
    "model_versions": (
        "registered_model string, version string, alias string, model_kind string, forecast_horizon string, "
        "output string, input_features array<string>, production_test_mae double, created_at timestamp"
    ),
    "drift_profiles": (
        "registered_model string, model_version string, feature string, dtype string, "
        "training_sample_count bigint, minimum double, maximum double, mean double, "
        "standard_deviation double, internal_bin_edges array<double>, "
        "expected_bin_proportions array<double>, minimum_production_samples int, moderate double, "
        "significant double, schema_version string"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table with its declared schema.

    The last letter of the extension is written as a one-letter glob class so the file
    stream source globs the path: that accepts both a single Parquet file and a folder of
    part files, while matching no other table in the folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
