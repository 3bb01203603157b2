"""Billing charges (FOCUS export) and provider cost history.

Raw charges arrive as text.  ``enrich_charges`` coerces the period bounds and the cost
once; every rollup below starts from its output.  A null or unreadable cost never drops
a row: rollups count such rows and skip them in sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import decimal_text, floor_to_seconds, iso_utc, nan_to_null, utc_date
from spendlens.operators.common import global_stats, require_columns, stack, sum_or_zero
from spendlens.operators.quantiles import exact_quantiles, join_on_keys

# Columns every billing export must carry.
CHARGE_KEY_COLUMNS = ["ChargePeriodStart", "ChargePeriodEnd", "BilledCost", "ServiceName",
                      "ResourceId", "ResourceType", "ChargeCategory"]
# Columns the cost history must carry.
COST_HISTORY_COLUMNS = ["time_bucket", "provider", "service", "cost_usd"]


def enrich_charges(raw: DataFrame) -> DataFrame:
    """Coerce period bounds to UTC instants and cost to a number, and add
    ChargePeriodDurationSeconds, ChargeDate and InvertedPeriod.  One row out per row in."""
    require_columns(raw, CHARGE_KEY_COLUMNS, "billing charges")
    start, end = iso_utc("ChargePeriodStart"), iso_utc("ChargePeriodEnd")
    out = raw.withColumns({
        "ChargePeriodStart": start,
        "ChargePeriodEnd": end,
        "BilledCost": decimal_text("BilledCost"),
    })
    micros = F.unix_micros("ChargePeriodEnd") - F.unix_micros("ChargePeriodStart")
    return out.withColumns({
        "ChargePeriodDurationSeconds": (micros / F.lit(1_000_000)).cast("bigint"),
        "ChargeDate": utc_date("ChargePeriodStart"),
        "InvertedPeriod": F.col("ChargePeriodEnd") < F.col("ChargePeriodStart"),
    })


def non_usage(charges: DataFrame) -> DataFrame:
    """Charges whose category is not exactly 'Usage' (null counts as non-usage)."""
    return charges.filter(~F.col("ChargeCategory").eqNullSafe("Usage"))


def filter_charges(charges: DataFrame, non_usage_only: bool = False, sign: str | None = None,
                   day: str | None = None) -> DataFrame:
    """Select charges: category other than 'Usage' (null counts as non-usage), positive or
    negative cost, and one UTC charge date; every filter is optional."""
    out = non_usage(charges) if non_usage_only else charges
    if sign == "positive":
        out = out.filter(F.col("BilledCost") > 0)
    elif sign == "negative":
        out = out.filter(F.col("BilledCost") < 0)
    elif sign is not None:
        raise ValueError("sign must be 'positive', 'negative' or None")
    if day is not None:
        out = out.filter(F.col("ChargeDate") == F.to_date(F.lit(day)))
    return out


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: rows beyond the first among rows equal in ``columns`` (null equals null)."""
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def _sign_sums(cost: str = "BilledCost") -> dict:
    c = F.col(cost)
    return {
        "net_cost": sum_or_zero(c),
        "positive_cost": sum_or_zero(F.when(c > 0, c)),
        "negative_cost": sum_or_zero(F.when(c < 0, c)),
    }


def daily_cost(charges: DataFrame) -> DataFrame:
    """Per UTC charge date: net, positive and negative cost and row counts by sign."""
    c = F.col("BilledCost")
    s = _sign_sums()
    return (charges.filter(F.col("ChargeDate").isNotNull())
            .groupBy("ChargeDate")
            .agg(s["net_cost"].alias("net_cost"), s["positive_cost"].alias("positive_cost"),
                 s["negative_cost"].alias("negative_cost"), F.count(F.lit(1)).alias("row_count"),
                 F.count_if(c > 0).alias("positive_rows"), F.count_if(c < 0).alias("negative_rows"),
                 F.count_if(c == 0).alias("zero_rows")))


def daily_service_cost(charges: DataFrame) -> DataFrame:
    """Per UTC charge date and service: net and positive cost and rows."""
    s = _sign_sums()
    return (charges.filter(F.col("ChargeDate").isNotNull())
            .groupBy("ChargeDate", "ServiceName")
            .agg(s["net_cost"].alias("net_cost"), s["positive_cost"].alias("positive_cost"),
                 F.count(F.lit(1)).alias("row_count")))


def reconcile(rollup: DataFrame, detail: DataFrame, rollup_col: str = "net_cost", detail_col: str = "BilledCost",
              atol: float = 1e-8, rtol: float = 1e-5) -> DataFrame:
    """One row comparing a rollup's total with the detail total within tolerance."""
    r = global_stats(rollup, t=F.sum(rollup_col))["t"]
    d = global_stats(detail.filter(F.col("ChargeDate").isNotNull()), t=F.sum(detail_col))["t"]
    one = rollup.sparkSession.range(1)
    out = one.select(F.coalesce(r, F.lit(0.0)).alias("rollup_total"), F.coalesce(d, F.lit(0.0)).alias("detail_total"))
    diff = F.col("rollup_total") - F.col("detail_total")
    return out.select("rollup_total", "detail_total", diff.alias("difference"),
                      (F.abs(diff) <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("detail_total"))).alias("reconciled"))


def cost_by(charges: DataFrame, dim: str = "ServiceName") -> DataFrame:
    """Per group: total, mean and median cost, rows, and share of the net grand total.

    The median is exact and distributed (``exact_quantiles``): a group holding a large
    share of the rows is spread over many sorted partitions instead of one task.
    """
    c = F.col("BilledCost")
    grouped = charges.groupBy(dim).agg(
        sum_or_zero(c).alias("total_cost"), F.avg(c).alias("mean_cost"), F.count(F.lit(1)).alias("row_count"))
    median = exact_quantiles(charges.select(dim, "BilledCost"), [dim], "BilledCost", [0.5], ["median_cost"])
    total = global_stats(charges, t=F.sum("BilledCost"))["t"]
    return (join_on_keys(grouped, median, [dim])
            .select(dim, "total_cost", "mean_cost", "median_cost", "row_count",
                    (F.try_divide("total_cost", total) * 100).alias("pct_of_net_total")))


def signed_cost_by(charges: DataFrame, dim: str = "ServiceName") -> DataFrame:
    """Per group: net, absolute, positive and negative cost, rows and share of the positive total."""
    c = F.col("BilledCost")
    s = _sign_sums()
    grouped = charges.groupBy(dim).agg(
        s["net_cost"].alias("net_cost"), sum_or_zero(F.abs(c)).alias("absolute_cost"),
        s["positive_cost"].alias("positive_cost"), s["negative_cost"].alias("negative_cost"),
        F.count(F.lit(1)).alias("row_count"))
    positive_total = global_stats(charges, t=F.sum(F.when(c > 0, c)))["t"]
    return grouped.withColumn("pct_of_positive_total", F.try_divide("positive_cost", positive_total) * 100)


def cost_concentration(charges: DataFrame, dim: str = "ServiceName") -> DataFrame:
    """Running share of net cost by group, largest group first.

    The running sum orders the grouped table (one row per group), never the raw rows.
    """
    grouped = charges.groupBy(dim).agg(sum_or_zero(F.col("BilledCost")).alias("net_cost"))
    order = [F.col("net_cost").desc(), F.col(dim).asc_nulls_last()]
    w = Window.orderBy(*order)
    total = global_stats(grouped, t=F.sum("net_cost"))["t"]
    return (grouped
            .withColumn("rank", F.row_number().over(w))
            .withColumn("cumulative_cost", F.sum("net_cost").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("rank", dim, "net_cost", "cumulative_cost", (F.try_divide("cumulative_cost", total) * 100).alias("cumulative_pct")))


def top_costs(charges: DataFrame, charges_k: int = 20, groups_k: int = 15, dim: str = "ServiceName",
              label: str = "ResourceId") -> DataFrame:
    """The largest positive charges and the costliest groups, ranked.

    Both parts are top-k sorts, which Spark runs as per-partition top-k and one merge.
    """
    c = F.col("BilledCost")
    top_charges = (charges.filter(c > 0).select(F.col(label).alias("label"), c.alias("cost"))
                   .orderBy(F.col("cost").desc(), F.col("label").asc_nulls_last()).limit(charges_k))
    top_groups = (charges.filter(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("label"))
                  .agg(sum_or_zero(c).alias("cost"))
                  .orderBy(F.col("cost").desc(), F.col("label").asc_nulls_last()).limit(groups_k))
    order = [F.col("cost").desc(), F.col("label").asc_nulls_last()]
    w = Window.partitionBy("part").orderBy(*order)
    both = top_charges.withColumn("part", F.lit("charge")).unionByName(top_groups.withColumn("part", F.lit("service")))
    return both.select("part", F.row_number().over(w).alias("rank"), "label", "cost")


def period_change(charges: DataFrame, day_a: str, day_b: str, k: int = 15, dim: str = "ServiceName") -> DataFrame:
    """Cost per group on two days (absent side 0), change = b - a, and the k largest
    falls and rises.  A null group is dropped."""
    a, b = F.to_date(F.lit(day_a)), F.to_date(F.lit(day_b))
    c = F.col("BilledCost")
    days = charges.filter(F.col(dim).isNotNull() & F.col("ChargeDate").isin(a, b))
    per = (days.groupBy(dim)
           .agg(sum_or_zero(F.when(F.col("ChargeDate") == a, c)).alias("cost_a"),
                sum_or_zero(F.when(F.col("ChargeDate") == b, c)).alias("cost_b"))
           .withColumn("change", F.col("cost_b") - F.col("cost_a")))
    falls = per.orderBy(F.col("change").asc(), F.col(dim).asc()).limit(k).withColumn("direction", F.lit("fall"))
    rises = per.orderBy(F.col("change").desc(), F.col(dim).asc()).limit(k).withColumn("direction", F.lit("rise"))
    w = Window.partitionBy("direction").orderBy(
        F.when(F.col("direction") == "fall", F.col("change")).otherwise(-F.col("change")), F.col(dim))
    return (falls.unionByName(rises)
            .select("direction", F.row_number().over(w).alias("rank"), dim, "cost_a", "cost_b", "change"))


def cost_sign_breakdown(charges: DataFrame) -> DataFrame:
    """Negative, zero and positive classes with counts, share of all rows, totals and extremes.
    All three classes appear even when empty."""
    c = F.col("BilledCost")
    classes = [("negative", c < 0), ("zero", c == 0), ("positive", c > 0)]
    aggs = [F.count(F.lit(1)).alias("all_rows")]
    for name, cond in classes:
        aggs += [F.count_if(cond).alias(f"{name}_n"), sum_or_zero(F.when(cond, c)).alias(f"{name}_t"),
                 F.min(F.when(cond, c)).alias(f"{name}_lo"), F.max(F.when(cond, c)).alias(f"{name}_hi")]
    one = charges.agg(*aggs)
    out = stack(one, ["all_rows"], "sign",
                [(n, [F.col(f"{n}_n"), F.col(f"{n}_t"), F.col(f"{n}_lo"), F.col(f"{n}_hi")]) for n, _ in classes],
                ["row_count", "total_cost", "min_cost", "max_cost"])
    return out.select("sign", "row_count",
                      (F.try_divide("row_count", "all_rows") * 100).alias("pct_of_rows"),
                      "total_cost", "min_cost", "max_cost")


def cost_histogram(charges: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histograms of positive cost on the raw and the log1p scale.

    Bounds come from one global aggregate; every bin of both scales appears, empty ones
    with count 0 (the bin spine is a ``range`` of ``bins`` rows, joined on the bin number).
    """
    spark = charges.sparkSession
    c = F.col("BilledCost")
    values = charges.filter(c > 0).select(
        F.inline(F.array(F.struct(F.lit("linear").alias("scale"), c.alias("v")),
                         F.struct(F.lit("log1p").alias("scale"), F.log1p(c).alias("v")))))
    stats = global_stats(values,
                         lin_lo=F.min(F.when(F.col("scale") == "linear", F.col("v"))),
                         lin_hi=F.max(F.when(F.col("scale") == "linear", F.col("v"))),
                         log_lo=F.min(F.when(F.col("scale") == "log1p", F.col("v"))),
                         log_hi=F.max(F.when(F.col("scale") == "log1p", F.col("v"))))
    lo = F.when(F.col("scale") == "linear", stats["lin_lo"]).otherwise(stats["log_lo"])
    hi = F.when(F.col("scale") == "linear", stats["lin_hi"]).otherwise(stats["log_hi"])
    width = (hi - lo) / F.lit(float(bins))
    binned = (values.withColumn("bin", F.when(hi == lo, F.lit(0))
                                .otherwise(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int")))
              .groupBy("scale", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    spine = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
             .select(F.inline(F.array(F.struct(F.lit("linear").alias("scale"), F.col("bin")),
                                      F.struct(F.lit("log1p").alias("scale"), F.col("bin"))))))
    return (spine.join(binned, ["scale", "bin"], "left")
            .select("scale", "bin", (lo + F.col("bin") * width).alias("bin_start"),
                    (lo + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")))


def describe(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per measure.

    Moments come from one aggregation; the quartiles from ``exact_quantiles``, which spreads
    the values across partitions instead of holding them in one task.
    """
    parts = []
    for label, column in measures.items():
        v = F.col(column)
        q = exact_quantiles(df.select(column), [], column, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
        qs = global_stats(q, p25=F.first("p25"), p50=F.first("p50"), p75=F.first("p75"))
        parts.append(df.agg(
            F.lit(label).alias("measure"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).cast("double").alias("min"),
            qs["p25"].cast("double").alias("p25"), qs["p50"].cast("double").alias("p50"),
            qs["p75"].cast("double").alias("p75"), F.max(v).cast("double").alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_profile(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, null count and percent, and whether every cell is null."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"m{i}")
                                                  for i, c in enumerate(raw.columns)]
    one = raw.agg(*aggs)
    items = [(c, [F.lit(raw.schema[c].dataType.simpleString()), F.col(f"m{i}")]) for i, c in enumerate(raw.columns)]
    out = stack(one, ["_rows"], "column_name", items, ["data_type", "missing_count"])
    return out.select("column_name", "data_type", "missing_count",
                      (F.try_divide("missing_count", "_rows") * 100).alias("missing_pct"),
                      (F.col("missing_count") == F.col("_rows")).alias("all_missing"))


def cardinality(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: distinct non-null values (exact text; doubles by value) and null count."""
    cols = list(columns or raw.columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    one = raw.agg(*aggs)
    out = stack(one, [], "column_name", [(c, [F.col(f"d{i}"), F.col(f"m{i}")]) for i, c in enumerate(cols)],
                ["distinct_values", "missing_count"])
    return out


def value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each value (null kept as its own value) of several columns in one scan."""
    total = global_stats(raw, n=F.count(F.lit(1)))["n"]
    long = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                         for c in columns])))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("pct", F.col("row_count") / total * 100))


def billing_overview(raw: DataFrame, charges: DataFrame) -> DataFrame:
    """One-row overview: size, time range, distinct counts, signed cost totals, zero-cost rows
    and exact duplicate rows (equal in every raw column)."""
    c = F.col("BilledCost")
    s = _sign_sums()
    main = charges.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ChargePeriodStart").alias("period_start"), F.max("ChargePeriodEnd").alias("period_end"),
        F.count_distinct("ChargeDate").alias("distinct_days"),
        F.count_distinct("ServiceName").alias("distinct_services"),
        F.count_distinct("ResourceId").alias("distinct_resources"),
        F.count_distinct("ResourceType").alias("distinct_resource_types"),
        s["net_cost"].alias("net_cost"), s["positive_cost"].alias("positive_cost"),
        s["negative_cost"].alias("negative_cost"), F.count_if(c == 0).alias("zero_cost_rows"))
    dups = global_stats(duplicate_rows(raw), d=F.first("duplicate_rows"))["d"]
    return main.withColumn("duplicate_rows", dups)


def billing_quality(raw: DataFrame) -> DataFrame:
    """One-row data-quality report over the raw text export."""
    start, end, cost = iso_utc("ChargePeriodStart"), iso_utc("ChargePeriodEnd"), decimal_text("BilledCost")
    missing = None
    for c in raw.columns:
        term = F.count_if(F.col(c).isNull())
        missing = term if missing is None else missing + term
    main = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        missing.cast("bigint").alias("missing_cells"),
        F.count_if(F.col("ChargePeriodStart").isNotNull() & start.isNull()).alias("bad_start"),
        F.count_if(F.col("ChargePeriodEnd").isNotNull() & end.isNull()).alias("bad_end"),
        F.count_if(end < start).alias("inverted_periods"),
        F.count_if(F.col("BilledCost").isNotNull() & cost.isNull()).alias("bad_cost"))
    dups = global_stats(duplicate_rows(raw), d=F.first("duplicate_rows"))["d"]
    return main.select("row_count", "column_count", "missing_cells", dups.alias("duplicate_rows"),
                       "bad_start", "bad_end", "inverted_periods", "bad_cost")


def approx_quantiles(charges: DataFrame, dim: str = "ServiceName", qs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of positive cost per group, for tables too large for exact ones.
    Each returned value is an actual cost of the group (rank error at most 1/accuracy)."""
    c = F.col("BilledCost")
    q = F.percentile_approx(c, list(qs), accuracy)
    out = (charges.filter((c > 0) & F.col(dim).isNotNull()).groupBy(dim)
           .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q")))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return out.select(dim, "row_count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(charges: DataFrame, dims: Sequence[str] = ("ServiceName", "ChargeDate"),
                    target: str = "ResourceId", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null ``target`` per group (HyperLogLog++) with exact row counts."""
    return charges.groupBy(*dims).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.approx_count_distinct(target, rsd).alias("approx_resources"))


def prepare_cost_history(raw: DataFrame) -> DataFrame:
    """Keep the four history columns, parse time and cost, and drop rows lacking either.
    Negative and infinite costs, duplicates and null dimensions stay."""
    require_columns(raw, COST_HISTORY_COLUMNS, "cost history")
    return (raw.select(iso_utc("time_bucket").alias("time_bucket"), "provider", "service",
                       nan_to_null(F.col("cost_usd").cast("double")).alias("cost_usd"))
            .filter(F.col("time_bucket").isNotNull() & F.col("cost_usd").isNotNull()))


def provider_summary(history: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Per requested provider (case-insensitive, untrimmed match): rows, total, per-service
    totals (null service under 'nan'), first and last time.  A provider without matches
    still gets a row with 0, 0.0, an empty map and null times."""
    spark = history.sparkSession
    keyed = history.filter(F.col("provider").isNotNull()).withColumn("_p", F.lower("provider"))
    per_service = (keyed.groupBy("_p", F.coalesce(F.col("service"), F.lit("nan")).alias("_s"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("cost_usd").alias("t"),
                        F.min("time_bucket").alias("lo"), F.max("time_bucket").alias("hi")))
    per_provider = per_service.groupBy("_p").agg(
        F.sum("n").alias("row_count"), F.sum("t").alias("total_cost_usd"),
        F.map_from_entries(F.collect_list(F.struct("_s", "t"))).alias("service_totals"),
        F.min("lo").alias("time_range_start"), F.max("hi").alias("time_range_end"))
    requests = spark.createDataFrame([(p,) for p in providers], "provider string").withColumn("_p", F.lower("provider"))
    return (requests.join(per_provider, "_p", "left")
            .select("provider", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("total_cost_usd", F.lit(0.0)).alias("total_cost_usd"),
                    F.coalesce("service_totals", F.create_map().cast("map<string,double>")).alias("service_totals"),
                    "time_range_start", "time_range_end"))


def daily_provider_cost(history: DataFrame) -> DataFrame:
    """Per UTC day, provider (trimmed, upper case; null kept) and service: net cost, positive
    cost and rows of the normalised cost history.  Sums follow IEEE arithmetic, so an
    infinite cost makes its day infinite."""
    c = F.col("cost_usd")
    return (history.withColumns({"usage_date": utc_date("time_bucket"),
                                 "provider_name": F.upper(F.trim(F.col("provider")))})
            .groupBy("usage_date", "provider_name", "service")
            .agg(F.sum(c).alias("net_cost_usd"), sum_or_zero(F.when(c > 0, c)).alias("positive_cost_usd"),
                 F.count(F.lit(1)).alias("row_count")))


def hourly_provider_cost(history: DataFrame) -> DataFrame:
    """Cost of every UTC hour from a provider's first to its last charge; hours without charges cost 0.

    Providers are named as in ``daily_provider_cost``.  Infinite costs make their hour infinite, or NaN when both signs meet.
    """
    hourly = (history.groupBy(F.upper(F.trim("provider")).alias("provider"), floor_to_seconds("time_bucket", 3600).alias("time_bucket"))
              .agg(F.sum("cost_usd").alias("cost_usd")))
    hours = F.sequence(F.min("time_bucket"), F.max("time_bucket"), F.expr("INTERVAL 1 HOUR"))
    spine = hourly.groupBy("provider").agg(hours.alias("hours")).select("provider", F.explode("hours").alias("time_bucket"))
    return join_on_keys(spine, hourly, ["provider", "time_bucket"]).select(
        "provider", "time_bucket", F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))


def cost_levels(charges: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Cost by several dimensions at once, as levels: ``levels`` gives each level's name and column.

    One row per level and value (null is a value of its own): rows, net, positive and negative cost, mean and
    exact median cost, and the shares of the table's net and positive totals (null when that total is 0).
    All levels are grouped in one pass over the charges (grouping sets).
    """
    c, sums, dims = F.col("BilledCost"), _sign_sums(), list(levels.values())
    grouped = charges.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("row_count"), *[v.alias(n) for n, v in sums.items()], F.avg(c).alias("mean_cost"),
        *[F.grouping(d).alias(f"_without_{d}") for d in dims])
    level = F.coalesce(*[F.when(F.col(f"_without_{d}") == 0, F.lit(n)) for n, d in levels.items()])
    name = F.coalesce(*[F.when(F.col(f"_without_{d}") == 0, F.col(d)) for d in dims])
    grouped = grouped.select(level.alias("level"), name.alias("name"), "row_count", *sums, "mean_cost")
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("level"), F.col(d).alias("name")) for n, d in levels.items()]))
    median = exact_quantiles(charges.select("BilledCost", each), ["level", "name"], "BilledCost", [0.5], ["median_cost"])
    total = global_stats(charges, net=F.sum(c), positive=F.sum(F.when(c > 0, c)))
    return join_on_keys(grouped, median, ["level", "name"]).select(
        "level", "name", "row_count", *sums, "mean_cost", "median_cost",
        (F.try_divide("net_cost", total["net"]) * 100).alias("pct_of_net_total"),
        (F.try_divide("positive_cost", total["positive"]) * 100).alias("pct_of_positive_total"))


def tag_costs(charges: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Cost per tag, currency and tag value; a null value is spend without that tag.

    ``Tags`` is the JSON text of an object; anything else carries no tags.  Each charge counts once per tag, so for
    every tag the rows of a currency add up to all its charges.  The text is parsed once a charge.
    """
    parsed = F.try_parse_json("Tags")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    tagged = charges.select("BillingCurrency", "BilledCost", F.when(is_object, parsed).alias("_tags"))
    each = F.inline(F.array(*[F.struct(F.lit(t).alias("tag"), F.try_variant_get("_tags", f"$['{t}']", "string").alias("value"))
                              for t in tags]))
    sums = _sign_sums()
    per = tagged.select("BillingCurrency", "BilledCost", each).groupBy("tag", "BillingCurrency", "value").agg(
        F.count(F.lit(1)).alias("row_count"), sums["net_cost"].alias("net_cost"), sums["positive_cost"].alias("positive_cost"))
    # One row per tag, currency and value: a window over the report, never over charges.
    total = F.sum("positive_cost").over(Window.partitionBy("tag", "BillingCurrency"))
    return per.withColumn("pct_of_positive_total", F.try_divide("positive_cost", total) * 100)


def daily_cost_sketches(charges: DataFrame, keys: Sequence[str] = ("BillingCurrency", "ServiceName"), size: int = 1200) -> DataFrame:
    """Per UTC day and group, a mergeable summary of its positive costs: their number and a KLL sketch.

    A sketch of ``size`` holds a few tens of KB at most; its quantiles are off by about 0.4 % of the ranks.
    """
    c = F.col("BilledCost")
    return (charges.where(F.col("ChargeDate").isNotNull() & (c > 0)).groupBy("ChargeDate", *keys)
            .agg(F.count(F.lit(1)).alias("charge_count"), F.kll_sketch_agg_double(c, F.lit(size)).alias("sketch")))


def trailing_quantiles(sketches: DataFrame, qs: dict[str, float], days: int = 30,
                       keys: Sequence[str] = ("BillingCurrency", "ServiceName")) -> DataFrame:
    """Per group and day with charges, quantiles (name: q) over the ``days`` days up to it, from the daily sketches alone.

    Each sketch is sent to the days that it counts for and merged there, so the charges aren't read again.
    """
    spread = sketches.select(*keys, "charge_count", "sketch", F.posexplode(
        F.sequence("ChargeDate", F.date_add("ChargeDate", days - 1))).alias("_age", "ChargeDate"))
    merged = spread.groupBy(*keys, "ChargeDate").agg(
        F.min("_age").alias("_age"), F.sum("charge_count").alias("charge_count"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.where("_age = 0").select(
        *keys, "ChargeDate", "charge_count", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for n, q in qs.items()])


def daily_resource_sketches(charges: DataFrame, keys: Sequence[str] = ("ServiceName",), log_size: int = 14) -> DataFrame:
    """Per UTC day and group, a theta sketch of its resources: exact up to 2**``log_size``, bounded beyond."""
    return (charges.where("ChargeDate is not null and ResourceId is not null").groupBy("ChargeDate", *keys)
            .agg(F.theta_sketch_agg("ResourceId", F.lit(log_size)).alias("sketch")))


def resource_turnover(sketches: DataFrame, last_day: Column, keys: Sequence[str] = ("ServiceName",)) -> DataFrame:
    """Per group and day up to ``last_day``, the resources that are new, kept and gone since the day before, from daily sketches."""
    none = F.lit(None).cast("binary")
    today = sketches.select(*keys, "ChargeDate", F.col("sketch").alias("now"), none.alias("before"))
    next_day = sketches.select(*keys, F.date_add("ChargeDate", 1).alias("ChargeDate"), none.alias("now"), F.col("sketch").alias("before"))
    both = today.unionByName(next_day).groupBy(*keys, "ChargeDate").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))
    size = lambda two, one: F.coalesce(F.theta_sketch_estimate(two), F.theta_sketch_estimate(one), F.lit(0)).cast("long")
    return both.where(F.col("ChargeDate") <= last_day).select(
        *keys, "ChargeDate", size(F.theta_difference("now", "before"), F.col("now")).alias("new_resources"),
        size(F.theta_intersection("now", "before"), none).alias("kept_resources"),
        size(F.theta_difference("before", "now"), F.col("before")).alias("gone_resources"))


def spend_drivers(charges: DataFrame, before: Column, after: Column) -> DataFrame:
    """Why each service's cost changed between two periods: new, gone and kept resources, and charges without one.

    ``before`` and ``after`` say which charges belong to a period; others are left out.  A resource is new, gone or kept within its
    currency, whatever service it was charged to.  One row per currency, service and driver with charges.
    """
    within, cost = ["BillingCurrency", "ResourceId"], F.col("BilledCost")
    marked = charges.select(*within, "ServiceName", "BilledCost", F.when(before, 0).when(after, 1).alias("_late")).where("_late is not null")
    sums = lambda late: sum_or_zero(F.when(F.col("_late") == late, cost))
    # One row per resource and service first: a resource's charges are summed before they are shuffled.
    each = marked.groupBy(*within, "ServiceName").agg(
        sums(0).alias("cost_before"), sums(1).alias("cost_after"), F.min("_late").alias("_first"), F.max("_late").alias("_last"))
    life = each.where("ResourceId is not null").groupBy(*within).agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"))
    driver = (F.when(F.col("ResourceId").isNull(), "no_resource").when(F.col("_start") == 1, "new")
              .when(F.col("_end") == 0, "gone").otherwise("kept"))
    named = each.join(life, within, "left").withColumn("driver", driver)
    return (named.groupBy("BillingCurrency", "ServiceName", "driver")
            .agg(F.count("ResourceId").alias("resources"), F.sum("cost_before").alias("cost_before"), F.sum("cost_after").alias("cost_after"))
            .withColumn("change", F.col("cost_after") - F.col("cost_before")))
