"""Raw exports: billing CSV files, VM trace files and drift-profile JSON documents.

CSV is read with every column as text and coerced with the same strict rules as the
Parquet jobs, so a bad value becomes null instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions import iso_utc
from spendlens.operators import billing as bops
from spendlens.operators.common import require_columns
from spendlens.operators.series import BASE_MEASURES, TIME

# Trace-file header names and the vm_samples column each one becomes.
TRACE_COLUMNS = {
    "CPU cores": "cpu_cores",
    "CPU capacity provisioned [MHZ]": "cpu_capacity_mhz",
    "CPU usage [MHZ]": "cpu_usage_mhz",
    "CPU usage [%]": "cpu_usage_pct",
    "Memory capacity provisioned [KB]": "mem_capacity_kb",
    "Memory usage [KB]": "mem_usage_kb",
    "Disk read throughput [KB/s]": "disk_read_kbps",
    "Disk write throughput [KB/s]": "disk_write_kbps",
    "Network received throughput [KB/s]": "net_rx_kbps",
    "Network transmitted throughput [KB/s]": "net_tx_kbps",
}
TRACE_TIME = "Timestamp [ms]"


def _read_text_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return (spark.read.option("header", "true").option("inferSchema", "false").option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))


def read_cost_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Provider cost history from CSV, normalised (four columns, parsed time and cost, rows
    lacking either dropped).  A missing path fails."""
    raw = _read_text_csv(spark, path)
    require_columns(raw, bops.COST_HISTORY_COLUMNS, "cost history")
    return bops.prepare_cost_history(raw.withColumn("cost_usd", F.col("cost_usd").try_cast("double")))


def read_focus_csv(spark: SparkSession, path: str) -> DataFrame:
    """FOCUS charges from CSV, enriched: both period bounds as UTC instants, cost as a
    number, duration, charge date and the inverted-period flag.  Absent key columns fail
    the read, naming them; bad values become null and rows stay."""
    raw = _read_text_csv(spark, path)
    require_columns(raw, bops.CHARGE_KEY_COLUMNS, "billing charges")
    return bops.enrich_charges(raw)


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """An hourly signal table from CSV with a header line, typed; columns are found by name in any order.

    ``series_id``, ``time_bucket`` (ISO 8601; without an offset it is UTC) and the seven measures come first, further
    columns stay as text.  Absent required columns fail the read, which names all of them; an unreadable cell becomes null.
    """
    raw = spark.read.options(header="true", inferSchema="false", escape='"', multiLine="true").csv(path)
    require_columns(raw, [TIME, *BASE_MEASURES], "hourly signals")
    series = F.col("series_id") if "series_id" in raw.columns else F.lit(None).cast("string")
    own = {"series_id", TIME, *BASE_MEASURES}
    return raw.select(series.alias("series_id"), iso_utc(TIME).alias(TIME), *[F.col(m).try_cast("double").alias(m) for m in BASE_MEASURES],
                      *[F.col(f"`{c}`") for c in raw.columns if c not in own])


def read_vm_traces(spark: SparkSession, folder: str, trace_set: str | None = None) -> DataFrame:
    """VM trace files (one per VM, named <vm_id>.csv, fields separated by semicolon and tab)
    as vm_samples rows.  Headers are trimmed, the time column holds epoch seconds despite
    its name, measures are coerced to numbers and rows without a readable time are
    dropped; a line that lacks fields keeps the others; files that cannot be read are skipped."""
    raw = (spark.read.option("header", "true").option("sep", ";\t").option("inferSchema", "false")
           .option("ignoreCorruptFiles", "true").csv(folder))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    require_columns(raw, [TRACE_TIME, *TRACE_COLUMNS], "VM trace")
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)\.[^.]*$", 1)
    out = raw.select(
        F.when(stem != "", stem.try_cast("bigint")).alias("vm_id"),
        F.lit(trace_set).cast("string").alias("trace_set"),
        F.trim(F.col(TRACE_TIME)).try_cast("double").cast("bigint").alias("timestamp_ms"),
        *[F.trim(F.col(src)).try_cast("double").alias(dst) for src, dst in TRACE_COLUMNS.items()])
    return out.filter(F.col("vm_id").isNotNull() & F.col("timestamp_ms").isNotNull())


PROFILE_DOCUMENT = T.StructType([
    T.StructField("schema_version", T.StringType()),
    T.StructField("registered_model", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("minimum_production_samples", T.IntegerType()),
    T.StructField("psi_thresholds", T.StructType([T.StructField("moderate", T.DoubleType()),
                                                  T.StructField("significant", T.DoubleType())])),
    T.StructField("features", T.MapType(T.StringType(), T.StructType([
        T.StructField("dtype", T.StringType()),
        T.StructField("training_sample_count", T.LongType()),
        T.StructField("minimum", T.DoubleType()),
        T.StructField("maximum", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("standard_deviation", T.DoubleType()),
        T.StructField("internal_bin_edges", T.ArrayType(T.DoubleType())),
        T.StructField("expected_bin_proportions", T.ArrayType(T.DoubleType())),
    ]))),
])
PROFILE_REQUIRED = ["schema_version", "minimum_production_samples", "psi_thresholds", "features"]


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Drift-profile JSON documents (one per model version, either one document per line
    or one pretty-printed document per file) as one row per feature, with the columns of
    the drift_profiles table.  A document lacking a required field fails."""
    docs = spark.read.schema(PROFILE_DOCUMENT).json(path).filter(F.col("schema_version").isNotNull()
                                                                 | F.col("features").isNotNull())
    if docs.isEmpty():
        docs = spark.read.schema(PROFILE_DOCUMENT).option("multiLine", "true").json(path)
    missing = docs.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILE_REQUIRED]).collect()[0]
    absent = [c for c in PROFILE_REQUIRED if missing[c] > 0]
    if absent:
        raise ValueError(f"drift profile is missing required fields: {', '.join(absent)}")
    rows = docs.select("schema_version", "registered_model", "model_version", "minimum_production_samples",
                       "psi_thresholds", F.explode("features").alias("feature", "p"))
    return rows.select("registered_model", "model_version", "feature", F.col("p.dtype").alias("dtype"),
                       F.col("p.training_sample_count").alias("training_sample_count"),
                       F.col("p.minimum").alias("minimum"), F.col("p.maximum").alias("maximum"),
                       F.col("p.mean").alias("mean"), F.col("p.standard_deviation").alias("standard_deviation"),
                       F.col("p.internal_bin_edges").alias("internal_bin_edges"),
                       F.col("p.expected_bin_proportions").alias("expected_bin_proportions"),
                       "minimum_production_samples", F.col("psi_thresholds.moderate").alias("moderate"),
                       F.col("psi_thresholds.significant").alias("significant"), "schema_version")


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write drift-profile rows (drift_profiles columns) as one JSON document per model
    version, the inverse of ``read_profiles``."""
    feature = F.struct("dtype", "training_sample_count", "minimum", "maximum", "mean", "standard_deviation",
                       "internal_bin_edges", "expected_bin_proportions")
    docs = profiles.groupBy("registered_model", "model_version").agg(
        F.first("schema_version").alias("schema_version"),
        F.first("minimum_production_samples").alias("minimum_production_samples"),
        F.struct(F.first("moderate").alias("moderate"), F.first("significant").alias("significant"))
        .alias("psi_thresholds"),
        F.map_from_entries(F.collect_list(F.struct("feature", feature))).alias("features"))
    docs.select("schema_version", "registered_model", "model_version", "minimum_production_samples", "psi_thresholds",
                "features").write.json(path)
