"""VM telemetry to an hourly cost signal.

Samples -> per-VM 5-minute buckets -> fleet means per trace set -> weighted cost index ->
hourly means.  Both levels of averaging are kept (a fleet value is a mean of VM means, not
a pooled mean), and each level is a hash aggregation, so a VM that reports far more often
than the others only adds rows to partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import finite, floor_to_seconds, nan_to_null
from spendlens.operators.common import global_stats
from spendlens.operators.quantiles import exact_quantiles

SAMPLE_MEASURES = ["cpu_cores", "cpu_capacity_mhz", "cpu_usage_mhz", "cpu_usage_pct", "mem_capacity_kb", "mem_usage_kb",
                   "disk_read_kbps", "disk_write_kbps", "net_rx_kbps", "net_tx_kbps"]
# Weights of the cost index: CPU, memory, disk, network.
INDEX_WEIGHTS = {"cpu": 0.40, "memory": 0.30, "disk": 0.15, "network": 0.15}
KB_PER_GB = 1024.0 ** 2
BUCKET_SECONDS = 300
HOURLY_MEASURES = ["cpu_mean", "memory_mean_gb", "disk_activity_kbps", "network_activity_kbps", "active_vms",
                   "resource_cost_index", "estimated_cost_index"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop samples without a time; NaN measures become null; add ``sample_time`` (the
    epoch-seconds value as an instant)."""
    present = [c for c in SAMPLE_MEASURES if c in samples.columns]
    return (samples.filter(F.col("timestamp_ms").isNotNull())
            .withColumns({c: nan_to_null(c) for c in present})
            .withColumn("sample_time", F.timestamp_seconds("timestamp_ms")))


def _partials(rows: DataFrame, keys: list[str], sums: dict[str, str], extra: dict) -> DataFrame:
    """Per (keys, trace_set): row count, sums and counts of the averaged columns and the
    partial extremes.  Taking the text trace_set as a grouping key keeps this aggregation
    over the raw rows in fixed-width (hash) buffers."""
    return rows.groupBy(*keys, "trace_set").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{name}") for name, c in sums.items()],
        *[F.count(c).alias(f"_c_{name}") for name, c in sums.items()],
        *[agg(col).alias(f"_x_{name}") for name, (agg, col, _) in extra.items()])


def _combine(partials: DataFrame, keys: list[str], sums: dict[str, str], extra: dict) -> DataFrame:
    """Combine partial aggregates per keys; the minimum of the text trace_set (a sort-based
    aggregate) only runs on these reduced rows."""
    return partials.groupBy(*keys).agg(
        F.min("trace_set").alias("trace_set"), F.sum("_n").alias("rows"),
        *[(F.sum(f"_s_{name}") / F.sum(f"_c_{name}")).alias(name) for name in sums],
        *[combine(f"_x_{name}").alias(name) for name, (_, _, combine) in extra.items()])


def _two_level(rows: DataFrame, keys: list[str], sums: dict[str, str], extra: dict) -> DataFrame:
    return _combine(_partials(rows, keys, sums, extra), keys, sums, extra)


def vm_summary(samples: DataFrame) -> DataFrame:
    """Per VM: samples, first and last time, CPU mean and peak, mean memory, disk and network rates."""
    s = clean_samples(samples)
    out = _two_level(
        s, ["vm_id"],
        {"cpu_mean": "cpu_usage_pct", "memory_mean_kb": "mem_usage_kb", "disk_read_mean_kbps": "disk_read_kbps",
         "disk_write_mean_kbps": "disk_write_kbps", "network_received_mean_kbps": "net_rx_kbps",
         "network_transmitted_mean_kbps": "net_tx_kbps"},
        {"start_time": (F.min, "sample_time", F.min), "end_time": (F.max, "sample_time", F.max),
         "cpu_max": (F.max, "cpu_usage_pct", F.max)})
    return out.withColumn("memory_mean_gb", F.col("memory_mean_kb") / F.lit(KB_PER_GB)).select(
        "vm_id", "trace_set", "rows", "start_time", "end_time", "cpu_mean", "cpu_max", "memory_mean_kb",
        "memory_mean_gb", "disk_read_mean_kbps", "disk_write_mean_kbps", "network_received_mean_kbps",
        "network_transmitted_mean_kbps")


def scale_over(col: str, w: Window, constant_value: float | None = 0.0):
    """(x - min) / (max - min) over ``w``; ``constant_value`` when max = min."""
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    const = F.lit(constant_value) if constant_value is not None else F.lit(None).cast("double")
    return F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(hi == lo, const) \
        .otherwise(F.try_divide(F.col(col) - lo, hi - lo))


def vm_features(summary: DataFrame) -> DataFrame:
    """Per VM activity features and the weighted VM cost index.

    The index scales each input over all VMs; the scaling bounds come from one global
    aggregate delivered as scalar subqueries, so the VM table is never gathered.
    """
    read, write = F.col("disk_read_mean_kbps"), F.col("disk_write_mean_kbps")
    rx, tx = F.col("network_received_mean_kbps"), F.col("network_transmitted_mean_kbps")
    disk_total, net_total = read + write, rx + tx
    f = summary.select(
        "vm_id",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)).alias("span_hours"),
        (F.col("cpu_max") - F.col("cpu_mean")).alias("burst_gap"),
        disk_total.alias("disk_total"), net_total.alias("network_total"), (disk_total + net_total).alias("io_total"),
        (F.col("cpu_mean") / 100).alias("cpu_mean_ratio"), (F.col("cpu_max") / 100).alias("cpu_peak_ratio"),
        "memory_mean_gb",
        F.when(disk_total > 0, read / disk_total).otherwise(F.lit(0.0)).alias("read_ratio"),
        F.when(net_total > 0, rx / net_total).otherwise(F.lit(0.0)).alias("receive_ratio"))
    parts = {"cpu": "cpu_mean_ratio", "memory": "memory_mean_gb", "disk": "read_ratio", "network": "receive_ratio"}
    stats = global_stats(f, **{f"lo_{k}": F.min(c) for k, c in parts.items()}, **{f"hi_{k}": F.max(c) for k, c in parts.items()})
    index = F.lit(0.0)
    for k, c in parts.items():
        lo, hi = stats[f"lo_{k}"], stats[f"hi_{k}"]
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)) \
            .otherwise(F.try_divide(F.col(c) - lo, hi - lo))
        index = index + F.lit(INDEX_WEIGHTS[k]) * scaled
    return f.withColumn("vm_cost_index", index)


def bucket_rows(samples: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Cleaned samples as bucket inputs: VM, trace set, bucket start, CPU %, memory, disk
    activity and network activity (a null part counts as 0) and whether CPU was > 0."""
    s = clean_samples(samples)
    disk = F.coalesce(F.col("disk_read_kbps"), F.lit(0.0)) + F.coalesce(F.col("disk_write_kbps"), F.lit(0.0))
    net = F.coalesce(F.col("net_rx_kbps"), F.lit(0.0)) + F.coalesce(F.col("net_tx_kbps"), F.lit(0.0))
    return s.select("vm_id", "trace_set", floor_to_seconds("sample_time", seconds).alias("bucket_start"),
                    F.col("cpu_usage_pct").alias("cpu"), F.col("mem_usage_kb").alias("mem"), disk.alias("disk"),
                    net.alias("net"), (F.col("cpu_usage_pct") > 0).alias("act"))


BUCKET_KEYS = ["vm_id", "bucket_start"]
BUCKET_MEANS = {"cpu_usage_pct": "cpu", "mem_usage_kb": "mem", "disk_activity_kbps": "disk",
                "network_activity_kbps": "net"}


def _bucket_extra():
    return {"active": (F.bool_or, "act", F.bool_or)}


def bucket_partials(rows: DataFrame) -> DataFrame:
    """Partial sums and counts per VM, bucket and trace set; any number of partial tables
    over disjoint rows combine into the same buckets."""
    return _partials(rows, BUCKET_KEYS, BUCKET_MEANS, _bucket_extra())


def combine_bucket_partials(partials: DataFrame) -> DataFrame:
    """Per VM and bucket: samples, mean CPU % and memory (nulls skipped), mean disk and
    network activity and whether any CPU reading was > 0."""
    out = _combine(partials, BUCKET_KEYS, BUCKET_MEANS, _bucket_extra())
    return out.select("vm_id", "trace_set", "bucket_start", F.col("rows").alias("samples"), "cpu_usage_pct",
                      "mem_usage_kb", "disk_activity_kbps", "network_activity_kbps",
                      F.coalesce(F.col("active"), F.lit(False)).alias("active"))


def vm_buckets(samples: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per VM and time bucket: samples, mean CPU % and memory (nulls skipped), mean disk and
    network activity (a null part counts as 0) and whether any CPU reading was > 0."""
    return combine_bucket_partials(bucket_partials(bucket_rows(samples, seconds)))


def fleet_series(buckets: DataFrame, keys: Sequence[str] = ("trace_set",)) -> DataFrame:
    """Per key and bucket: means of the VM means and the count of active VMs."""
    return buckets.groupBy(*keys, "bucket_start").agg(
        F.avg("cpu_usage_pct").alias("cpu_mean"), (F.avg("mem_usage_kb") / F.lit(KB_PER_GB)).alias("memory_mean_gb"),
        F.avg("disk_activity_kbps").alias("disk_activity_kbps"),
        F.avg("network_activity_kbps").alias("network_activity_kbps"),
        F.count_if(F.col("active")).alias("active_vms"))


def fleet_cost_index(fleet: DataFrame, keys: Sequence[str] = ("trace_set",)) -> DataFrame:
    """resource_cost_index = weighted min-max-scaled activity within each key;
    estimated_cost_index rescales it to 0-100 (null when constant).  The bounds come from
    the whole series, as the index is defined."""
    w = Window.partitionBy(*keys)
    parts = {"cpu": "cpu_mean", "memory": "memory_mean_gb", "disk": "disk_activity_kbps",
             "network": "network_activity_kbps"}
    index = F.lit(0.0)
    for k, c in parts.items():
        index = index + F.lit(INDEX_WEIGHTS[k]) * scale_over(c, w)
    out = fleet.withColumn("resource_cost_index", index)
    lo, hi = F.min("resource_cost_index").over(w), F.max("resource_cost_index").over(w)
    est = F.when(hi == lo, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.try_divide(F.col("resource_cost_index") - lo, hi - lo))
    return out.withColumn("estimated_cost_index", est)


def resample_hourly(series: DataFrame, keys: Sequence[str] = ("trace_set",), time_col: str = "bucket_start") -> DataFrame:
    """Hourly means of the seven measures per key; hours between a key's first and last
    hour without data appear with null measures (a spine of hours is generated per key
    from its own range and left-joined)."""
    ks = list(keys)
    hourly = (series.withColumn("time_bucket", floor_to_seconds(time_col, 3600))
              .groupBy(*ks, "time_bucket")
              .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in HOURLY_MEASURES]))
    spine = (hourly.groupBy(*ks).agg(F.min("time_bucket").alias("lo"), F.max("time_bucket").alias("hi"))
             .select(*ks, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("time_bucket")))
    return spine.join(hourly, ks + ["time_bucket"], "left").select(*ks, "time_bucket", *HOURLY_MEASURES)


def vm_headroom(samples: DataFrame, level: float = 0.95) -> DataFrame:
    """What each VM has, what it needs for ``level`` of its samples, and what is spare (negative when it has too little).

    NaN and infinite readings count as missing.  Both measures go through one exact quantile search, so a VM with a
    large share of all samples is spread over many tasks.
    """
    vm = ["trace_set", "vm_id"]
    rows = samples.filter(F.col("timestamp_ms").isNotNull()).select(
        *vm, finite("cpu_cores").alias("cores"), (finite("mem_capacity_kb") / F.lit(KB_PER_GB)).alias("capacity"),
        finite("cpu_usage_pct").alias("cpu"), (finite("mem_usage_kb") / F.lit(KB_PER_GB)).alias("memory"))
    sizes = rows.groupBy(*vm).agg(F.count(F.lit(1)).alias("samples"), F.max("cores").cast("double").alias("cpu_cores"),
                                  F.max("capacity").alias("memory_capacity_gb"))
    readings = rows.select(*vm, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("reading")) for m in ("cpu", "memory")])))
    needs = exact_quantiles(readings, [*vm, "measure"], "reading", [level], ["need"]).groupBy(*vm).agg(
        F.max(F.when(F.col("measure") == "cpu", F.col("need"))).alias("cpu_p95_pct"),
        F.max(F.when(F.col("measure") == "memory", F.col("need"))).alias("memory_p95_gb"))
    return sizes.join(needs, vm, "left").select(
        *vm, "samples", "cpu_cores", "cpu_p95_pct", "memory_capacity_gb", "memory_p95_gb",
        (F.col("cpu_cores") * (1 - F.col("cpu_p95_pct") / 100)).alias("spare_cores"),
        (F.col("memory_capacity_gb") - F.col("memory_p95_gb")).alias("spare_memory_gb"))
