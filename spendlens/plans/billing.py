"""Billing jobs over the FOCUS charge export and the provider cost history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import billing as ops
from spendlens.operators.common import global_stats
from spendlens.session import job_output
from spendlens.sources import read_table
from spendlens.sources.sinks import read_written, write_and_read, write_table

RAW_CHARGE_COLUMNS = ["BillingAccountId", "SubAccountId", "ChargePeriodStart", "ChargePeriodEnd", "BilledCost",
                      "BillingCurrency", "ServiceName", "ServiceCategory", "ResourceId", "ResourceType",
                      "ChargeCategory", "RegionId", "ConsumedQuantity", "ConsumedUnit", "Tags"]
ENRICHED_CHARGE_COLUMNS = RAW_CHARGE_COLUMNS + ["ChargePeriodDurationSeconds", "ChargeDate", "InvertedPeriod"]


def raw_charges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "focus_charges")


def charges(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched charge table, computed lazily from the raw export."""
    return ops.enrich_charges(raw_charges(spark, folder)).select(*ENRICHED_CHARGE_COLUMNS)


def focus_charge_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read raw charges, coerce periods and cost, add duration, charge date and the
    inverted-period flag, and write the enriched table partitioned by ChargeDate."""
    enriched = charges(spark, folder)
    out = out_dir or job_output(spark, "focus_charges_enriched")
    return write_and_read(enriched, out, ["ChargeDate"])


def cost_history_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the provider cost history and write it ordered by time; fail when no
    usable row remains."""
    history = ops.prepare_cost_history(read_table(spark, folder, "cost_history"))
    if history.isEmpty():
        raise ValueError("cost history has no row with both a valid time and a valid cost")
    out = out_dir or job_output(spark, "cost_history_normalised")
    write_table(history.orderBy("time_bucket"), out)
    return read_written(spark, out, history).orderBy("time_bucket")  # files are read in any order


def provider_cost_summary(spark: SparkSession, folder: str,
                          providers: Sequence[str] = ("aws", "Azure", "GCP", "oracle")) -> DataFrame:
    """Per requested provider: rows, total, per-service totals and time range."""
    history = ops.prepare_cost_history(read_table(spark, folder, "cost_history"))
    return ops.provider_summary(history, providers)


def billing_overview(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_charges(spark, folder)
    return ops.billing_overview(raw, ops.enrich_charges(raw))


def billing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.billing_quality(raw_charges(spark, folder))


def daily_cost(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily rollup by sign, written as the daily cost table."""
    daily = ops.daily_cost(charges(spark, folder))
    return write_and_read(daily, out_dir or job_output(spark, "daily_cost"))


def daily_cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    detail = charges(spark, folder)
    return ops.reconcile(ops.daily_cost(detail), detail)


def service_period_change(spark: SparkSession, folder: str, day_a: str = "2026-03-31",
                          day_b: str = "2026-04-01", k: int = 15) -> DataFrame:
    return ops.period_change(charges(spark, folder), day_a, day_b, k)


def cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cost_by(charges(spark, folder), "ServiceName")


def signed_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return ops.signed_cost_by(charges(spark, folder), "ServiceName")


def charge_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.missing_profile(raw_charges(spark, folder))


def charge_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_charges(spark, folder)
    rows = raw.agg(F.count(F.lit(1)).alias("row_count"))
    dups = ops.duplicate_rows(raw)
    one = rows.withColumn("duplicate_rows", global_stats(dups, d=F.first("duplicate_rows"))["d"])
    return one.select("row_count", "duplicate_rows",
                      (F.try_divide("duplicate_rows", "row_count") * 100).alias("duplicate_pct"))


def charge_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cardinality(raw_charges(spark, folder))


def charge_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.value_counts(raw_charges(spark, folder), ["ChargeCategory", "ServiceName", "ResourceType"])


def charge_cost_describe(spark: SparkSession, folder: str) -> DataFrame:
    return ops.describe(charges(spark, folder), {"cost": "BilledCost",
                                                  "duration_seconds": "ChargePeriodDurationSeconds"})


def cost_sign_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cost_sign_breakdown(charges(spark, folder))


def cost_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    return ops.cost_histogram(charges(spark, folder), bins)


def cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cost_concentration(charges(spark, folder), "ServiceName")


def top_charges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_costs(charges(spark, folder), 20, 15)


def non_usage_charges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.non_usage(raw_charges(spark, folder))


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_quantiles(charges(spark, folder))


def approx_distinct_resources(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct(charges(spark, folder))


def daily_service_cost(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily net and positive cost per service, written partitioned by ChargeDate."""
    table = ops.daily_service_cost(charges(spark, folder))
    return write_and_read(table, out_dir or job_output(spark, "daily_service_cost"), ["ChargeDate"])


def daily_provider_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net and positive cost per provider and service from the normalised cost
    history, the history's counterpart of the daily service table."""
    return ops.daily_provider_cost(ops.prepare_cost_history(read_table(spark, folder, "cost_history")))


#: The dimensions of the resource report.
RESOURCE_LEVELS = {"resource_type": "ResourceType", "resource": "ResourceId"}


def resource_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cost by resource type and by single resource, with mean, median and shares."""
    return ops.cost_levels(charges(spark, folder), RESOURCE_LEVELS)


def tag_cost_allocation(spark: SparkSession, folder: str, tags: Sequence[str] = ("cost-center", "env", "team")) -> DataFrame:
    """Charge costs back to cost centres, environments and teams by resource tag, untagged spend included."""
    return ops.tag_costs(charges(spark, folder), tags)


def billing_report_run(spark: SparkSession, folder: str, columns: int = len(RAW_CHARGE_COLUMNS), first_day: str = "2026-03-01",
                       last_day: str = "2026-04-30", out_dir: str | None = None) -> DataFrame:
    """The whole billing analysis of one export: one row per table written, reconciled with the charges.

    The export is read once: its rows, dates and costs are observed while the enriched charges are
    written.  The daily, service and resource reports are made from the written charges; what each table
    holds is then read back and compared with what was observed.  ``export_as_expected`` tells whether the
    export has ``columns`` columns and covers exactly the days from ``first_day`` to ``last_day``.
    """
    out = out_dir or job_output(spark, "billing_report")
    raw, cost, day = raw_charges(spark, folder), F.col("BilledCost"), F.col("ChargeDate")
    seen = Observation("export")
    observed = charges(spark, folder).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.sum(cost).alias("cost"), F.sum(F.when(day.isNotNull(), cost)).alias("dated_cost"),
        F.min(day).cast("string").alias("first_day"), F.max(day).cast("string").alias("last_day"))
    written = {"charges": write_and_read(observed, f"{out}/charges", ["ChargeDate"])}
    export = seen.get
    as_expected = (len(raw.columns), export["first_day"], export["last_day"]) == (columns, first_day, last_day)
    enriched = written["charges"]
    written["daily"] = write_and_read(ops.daily_cost(enriched), f"{out}/daily")
    written["service"] = write_and_read(ops.signed_cost_by(enriched), f"{out}/service")
    levels = write_and_read(ops.cost_levels(enriched, RESOURCE_LEVELS), f"{out}/resources", ["level"])
    written |= {level: levels.where(F.col("level") == level) for level in RESOURCE_LEVELS}
    reports = []
    for report, table in written.items():
        detail = F.lit(float((export["dated_cost"] if report == "daily" else export["cost"]) or 0))
        rows = F.count(F.lit(1))
        net = F.coalesce(F.sum("BilledCost" if report == "charges" else "net_cost"), F.lit(0.0))
        whole = rows == export["rows"] if report == "charges" else F.lit(True)
        reports.append(table.agg(
            F.lit(report).alias("report"), rows.alias("row_count"), net.alias("net_cost"), detail.alias("detail_cost"),
            (whole & (F.abs(net - detail) <= 1e-8 + 1e-5 * F.abs(detail))).alias("reconciled"),
            F.lit(as_expected).alias("export_as_expected")))
    return reduce(DataFrame.unionByName, reports)


def trailing_charge_quantiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typical and extreme charge per currency and service over the 30 days up to each day, from stored daily summaries."""
    sketches = write_and_read(ops.daily_cost_sketches(charges(spark, folder)), out_dir or job_output(spark, "daily_cost_sketches"), ["ChargeDate"])
    return ops.trailing_quantiles(sketches, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def resource_turnover(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resources that are new, kept and gone from one day to the next per service, from stored daily summaries."""
    rows = charges(spark, folder)
    sketches = write_and_read(ops.daily_resource_sketches(rows), out_dir or job_output(spark, "daily_resource_sketches"), ["ChargeDate"])
    return ops.resource_turnover(sketches, global_stats(rows, day=F.max("ChargeDate"))["day"])


def spend_change_drivers(spark: SparkSession, folder: str, before: str = "2026-03", after: str = "2026-04") -> DataFrame:
    """What changed each service's bill from one month to another: new, gone and kept resources, and charges without one."""
    month = F.date_format("ChargeDate", "yyyy-MM")
    return ops.spend_drivers(charges(spark, folder), month == before, month == after)
