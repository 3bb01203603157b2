"""Hourly cost-signal series: validation, features, targets and splits.

Every operator takes ``keys`` (the columns naming a series, ``series_id`` by default) and
works on each series independently.  Windows are always partitioned by the keys; a series
is bounded by its time range (one row per hour), so a window never holds more than one
series.  Operators that filter on validation compute it with unordered window aggregates
over the same partitioning as the ordered feature window, so validation and features
share a single exchange and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import calendar_columns, is_finite
from spendlens.functions.calendar import CALENDAR_FEATURES
from spendlens.operators.common import stack
from spendlens.operators.quantiles import exact_quantiles, join_on_keys

TIME = "time_bucket"
COST = "estimated_cost_index"
# The seven base measures of an hourly series, in model order.
BASE_MEASURES = ["cpu_mean", "memory_mean_gb", "disk_activity_kbps", "network_activity_kbps", "active_vms",
                 "resource_cost_index", "estimated_cost_index"]
# First differences: (output column, measure).
CHANGE_FEATURES = [("cpu_change", "cpu_mean"), ("memory_change", "memory_mean_gb"),
                   ("disk_change", "disk_activity_kbps"), ("network_change", "network_activity_kbps"),
                   ("active_vms_change", "active_vms"), ("resource_cost_change", "resource_cost_index")]
# The 22 model features in model order.
MODEL_FEATURES = BASE_MEASURES + CALENDAR_FEATURES + [c for c, _ in CHANGE_FEATURES] + ["cost_lag_1"]
TARGET = "target_next_hour_cost"
# Validation checks in the order they are reported.
VALIDATION_CHECKS = ["too_few_rows", "missing_column", "bad_time", "missing_value", "non_finite", "negative",
                     "duplicate_time", "irregular_step"]
HOUR_MICROS = 3_600_000_000

DEFAULT_KEYS = ("series_id",)


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def ordered_window(keys: Sequence[str] = DEFAULT_KEYS):
    return Window.partitionBy(*_keys(keys)).orderBy(TIME)


def series_window(keys: Sequence[str] = DEFAULT_KEYS):
    return Window.partitionBy(*_keys(keys))


def _validation_aggregates(df: DataFrame) -> dict[str, Column]:
    """Aggregates behind the validation rules; usable in ``agg`` or over a window.

    The step rule needs no sort: distinct times t_1 < ... < t_n are one hour apart
    exactly when they share one phase modulo an hour and span (n - 1) hours.
    """
    present = [m for m in BASE_MEASURES if m in df.columns]
    micros = F.unix_micros(F.col(TIME))
    phase = F.pmod(micros, F.lit(HOUR_MICROS))
    any_null = F.lit(False)
    any_nonfinite = F.lit(False)
    any_negative = F.lit(False)
    for m in present:
        x = F.col(m)
        any_null = any_null | x.isNull()
        any_nonfinite = any_nonfinite | (x.isNotNull() & ~is_finite(x))
        any_negative = any_negative | (is_finite(x) & (x < 0))
    return {
        "_n": F.count(F.lit(1)),
        "_bad_time": F.count_if(F.col(TIME).isNull()),
        "_null": F.count_if(any_null),
        "_nonfinite": F.count_if(any_nonfinite),
        "_negative": F.count_if(any_negative),
        "_lo": F.min(micros),
        "_hi": F.max(micros),
        "_phase_lo": F.min(phase),
        "_phase_hi": F.max(phase),
    }


def _validation_failure(df: DataFrame, distinct_times: Column) -> Column:
    """First failing check, given the aggregates of ``_validation_aggregates`` as columns."""
    missing_column = any(m not in df.columns for m in BASE_MEASURES)
    n = F.col("_n")
    regular = ((F.col("_phase_lo") == F.col("_phase_hi"))
               & ((F.col("_hi") - F.col("_lo")) == (n - 1) * F.lit(HOUR_MICROS)))
    return (F.when(n < 3, F.lit("too_few_rows"))
            .when(F.lit(missing_column), F.lit("missing_column"))
            .when(F.col("_bad_time") > 0, F.lit("bad_time"))
            .when(F.col("_null") > 0, F.lit("missing_value"))
            .when(F.col("_nonfinite") > 0, F.lit("non_finite"))
            .when(F.col("_negative") > 0, F.lit("negative"))
            .when(distinct_times < n, F.lit("duplicate_time"))
            .when(~regular, F.lit("irregular_step")))


def validate_hourly(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per series: passed and the first failing check (checks in a fixed order).

    A single hash aggregation; row order in the input does not matter.
    """
    aggs = _validation_aggregates(df)
    out = df.groupBy(*_keys(keys)).agg(*[c.alias(n) for n, c in aggs.items()],
                                       F.count_distinct(TIME).alias("_distinct"))
    failure = _validation_failure(df, F.col("_distinct"))
    return out.select(*_keys(keys), failure.isNull().alias("passed"), failure.alias("failure"))


def validated(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows of the series that pass ``validate_hourly``.

    Computed with window aggregates over the series so that the caller's ordered window
    on the same keys reuses the exchange and the sort: the time-ordered rank comes first,
    so every later window finds its input already clustered and sorted.  Duplicate times
    are detected by that rank: with distinct times the dense rank of the last row equals
    the row count.
    """
    aggs = _validation_aggregates(df)
    ranked = df.withColumn("_dense", F.dense_rank().over(ordered_window(keys)))
    whole = ordered_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_aggs = ranked.withColumns({n: c.over(whole) for n, c in aggs.items()})
    distinct_times = F.max(F.col("_dense")).over(whole)
    failure = _validation_failure(df, distinct_times)
    return (with_aggs.withColumn("_failure", failure).filter(F.col("_failure").isNull())
            .drop(*aggs.keys(), "_dense", "_failure"))


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns(TIME))


def add_changes(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """First differences of six measures and the previous hour's cost."""
    w = ordered_window(keys)
    cols = {name: F.col(m) - F.lag(m).over(w) for name, m in CHANGE_FEATURES}
    cols["cost_lag_1"] = F.lag(COST).over(w)
    return df.withColumns(cols)


def add_target(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The next row's cost as the target; rows without a next row keep a null target."""
    return df.withColumn(TARGET, F.lead(COST).over(ordered_window(keys)))


def forecasting_features(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, validate: bool = True) -> DataFrame:
    """Modelling table of validated series: 7 measures, 8 calendar values, 6 changes,
    cost lag and next-hour target.  A series of n rows gives n - 2 rows.

    With ``validate=False`` gaps are allowed (for a signal built from traces with outages):
    only hours whose previous and next hours were observed give a row."""
    w = ordered_window(keys)
    base = hourly.select(*_keys(keys), TIME, *BASE_MEASURES)
    if validate:
        base = validated(base, keys)
    feats = add_target(add_changes(add_calendar(base), keys), keys)
    feats = feats.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(series_window(keys)))
    if not validate:
        apart = lambda a, b: F.unix_seconds(a) - F.unix_seconds(b) == 3600
        feats = feats.withColumn("_beside", apart(F.col(TIME), F.lag(TIME).over(w)) & apart(F.lead(TIME).over(w), F.col(TIME)))
        feats = feats.filter("_beside")
    return (feats.filter((F.col("_rn") > 1) & (F.col("_rn") < F.col("_n")))
            .select(*_keys(keys), TIME, *MODEL_FEATURES, TARGET))


def lag_rolling_features(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                         lags: Sequence[int] = (1, 2, 3, 6, 12, 24)) -> DataFrame:
    """Cost lags and trailing means (3, 6) and sample deviation (6) of earlier rows;
    rows whose windows are incomplete are dropped."""
    w = ordered_window(keys)
    base = validated(hourly.select(*_keys(keys), TIME, *BASE_MEASURES), keys)
    c = F.col(COST)
    cols = {f"cost_lag_{k}": F.lag(COST, k).over(w) for k in lags}
    cols["rolling_mean_3"] = F.avg(c).over(w.rowsBetween(-3, -1))
    cols["rolling_mean_6"] = F.avg(c).over(w.rowsBetween(-6, -1))
    cols["rolling_std_6"] = F.stddev_samp(c).over(w.rowsBetween(-6, -1))
    cols["_rn"] = F.row_number().over(w)
    need = max(max(lags), 6)
    out = base.withColumns(cols).filter(F.col("_rn") > need)
    return out.select(*_keys(keys), TIME, COST, *[f"cost_lag_{k}" for k in lags],
                      "rolling_mean_3", "rolling_mean_6", "rolling_std_6")


def chronological_split(features: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, train: float = 0.70,
                        validation: float = 0.15) -> DataFrame:
    """Adds position, split and in_refit.  Split sizes use double arithmetic truncated
    toward zero: train = int(train * n), validation = int(validation * n), test = rest.
    Series where any split would be empty are dropped."""
    if not (0 < train < 1 and 0 < validation < 1 and train + validation < 1):
        raise ValueError("split fractions must lie in (0, 1) and sum to less than 1")
    w = ordered_window(keys)
    n = F.count(F.lit(1)).over(series_window(keys))
    pos = F.row_number().over(w) - 1
    out = features.withColumns({"position": pos.cast("int"), "_n": n})
    n_train = F.floor(F.col("_n").cast("double") * F.lit(float(train)))
    n_val = F.floor(F.col("_n").cast("double") * F.lit(float(validation)))
    split = (F.when(F.col("position") < n_train, F.lit("train"))
             .when(F.col("position") < n_train + n_val, F.lit("validation"))
             .otherwise(F.lit("test")))
    ok = (n_train > 0) & (n_val > 0) & (F.col("_n") - n_train - n_val > 0)
    return (out.filter(ok).withColumn("split", split)
            .withColumn("in_refit", F.col("split") != "test").drop("_n"))


def split_summary(split_features: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    t = F.col(TARGET)
    return split_features.groupBy(*_keys(keys), "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min(TIME).alias("start_time"), F.max(TIME).alias("end_time"),
        F.avg(t).alias("target_mean"), F.stddev_samp(t).alias("target_std"),
        F.min(t).alias("target_min"), F.max(t).alias("target_max"))


def extreme_hours(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, k: int = 5) -> DataFrame:
    """The k cheapest and k dearest hours per series (exact duplicate rows count once).

    Rows are repartitioned by the series keys once; de-duplication and both rankings run
    on that partitioning, so the whole job has a single exchange.
    """
    ks = _keys(keys)
    distinct = hourly.repartition(*ks).dropDuplicates().filter(is_finite(COST)).select(*ks, TIME, COST)
    w_asc = Window.partitionBy(*ks).orderBy(F.col(COST).asc(), F.col(TIME).asc())
    w_desc = Window.partitionBy(*ks).orderBy(F.col(COST).desc(), F.col(TIME).asc())
    ranked = (distinct.withColumns({"_up": F.row_number().over(w_asc), "_down": F.row_number().over(w_desc)})
              .filter((F.col("_up") <= k) | (F.col("_down") <= k)))
    kinds = F.array(F.struct(F.lit("cheapest").alias("kind"), F.col("_up").alias("rank")),
                    F.struct(F.lit("dearest").alias("kind"), F.col("_down").alias("rank")))
    return (ranked.select(*ks, TIME, COST, F.inline(kinds)).filter(F.col("rank") <= k)
            .select(*ks, "kind", F.col("rank").cast("int"), TIME, COST))


def inference_features(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The 22 features (all double) for every hour whose predecessor exactly one hour
    earlier exists, both rows having all seven measures finite and >= 0.  Exact duplicate
    rows count once; a time with two different rows is unusable.  No target is needed, so
    the newest hour is included."""
    ks = _keys(keys)
    distinct = hourly.select(*ks, TIME, *BASE_MEASURES).repartition(*ks).dropDuplicates()
    per_time = Window.partitionBy(*ks, TIME)
    usable = distinct.withColumn("_copies", F.count(F.lit(1)).over(per_time)).filter(F.col("_copies") == 1)
    good = F.lit(True)
    for m in BASE_MEASURES:
        good = good & is_finite(m) & (F.col(m) >= 0)
    w = ordered_window(keys)
    prev_time = F.lag(TIME).over(w)
    prev_good = F.lag(good).over(w)
    cols = {name: F.col(m) - F.lag(m).over(w) for name, m in CHANGE_FEATURES}
    cols["cost_lag_1"] = F.lag(COST).over(w)
    cols["_pair"] = ((F.unix_micros(F.col(TIME)) - F.unix_micros(prev_time)) == F.lit(HOUR_MICROS)) & prev_good & good
    out = add_calendar(usable.withColumns(cols)).filter(F.col("_pair"))
    return out.select(*ks, TIME, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def cadence_report(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series and step length (seconds between consecutive rows in time order): how
    often it occurs, with the series' start, end, rows and repeated times (a repeated
    time is a step of 0, so it is counted while the rows are in order)."""
    ks = _keys(keys)
    w = ordered_window(keys)
    sw = series_window(keys)
    micros = F.unix_micros(F.col(TIME)) - F.unix_micros(F.lag(TIME).over(w))
    steps = hourly.select(*ks, TIME).withColumns({
        "step_seconds": F.floor(micros / F.lit(1_000_000)).cast("bigint"),
        "start_time": F.min(TIME).over(sw), "end_time": F.max(TIME).over(sw),
        "row_count": F.count(F.lit(1)).over(sw),
    })
    steps = steps.withColumn("duplicate_times", F.count_if(F.col("step_seconds") == 0).over(sw))
    return (steps.filter(F.col("step_seconds").isNotNull())
            .groupBy(*ks, "step_seconds", "start_time", "end_time", "row_count", "duplicate_times")
            .agg(F.count(F.lit(1)).alias("step_count"))
            .select(*ks, "step_seconds", "step_count", "start_time", "end_time", "row_count", "duplicate_times"))


def cell_profile(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series and measure: rows, missing cells (null or NaN), the range of the others, and the series' first
    and last time.  One aggregation over the table; repeated rows count each time."""
    ks = _keys(keys)
    missing = lambda m: F.col(m).isNull() | F.isnan(m)
    aggs = [a for m in BASE_MEASURES for a in (
        F.count_if(missing(m)).alias(f"{m}_missing"), F.min(F.when(~missing(m), F.col(m))).alias(f"{m}_low"),
        F.max(F.when(~missing(m), F.col(m))).alias(f"{m}_high"))]
    one = hourly.groupBy(*ks).agg(F.count(F.lit(1)).alias("row_count"), F.min(TIME).alias("start_time"), F.max(TIME).alias("end_time"), *aggs)
    out = stack(one, [*ks, "row_count", "start_time", "end_time"], "measure",
                [(m, [F.col(f"{m}_missing"), F.col(f"{m}_low"), F.col(f"{m}_high")]) for m in BASE_MEASURES],
                ["missing_count", "minimum", "maximum"])
    return out.select(*ks, "measure", "row_count", "missing_count", "minimum", "maximum", "start_time", "end_time")


def hourly_integrity(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Eight PASS/FAIL checks per series with the observed count behind each.

    Rows are reduced per (series, time) first; the step check then orders the distinct
    times of each series.  One repartition by the series keys serves all three steps.
    """
    ks = _keys(keys)
    present = [m for m in BASE_MEASURES if m in hourly.columns]
    missing_cols = len(BASE_MEASURES) - len(present)
    cell_null = sum((F.col(m).isNull().cast("int") for m in present), F.lit(0))
    cell_nonfinite = sum(((F.col(m).isNotNull() & ~is_finite(m)).cast("int") for m in present), F.lit(0))
    cell_negative = sum(((is_finite(m) & (F.col(m) < 0)).cast("int") for m in present), F.lit(0))
    per_time = (hourly.repartition(*ks).groupBy(*ks, TIME)
                .agg(F.count(F.lit(1)).alias("n"), F.sum(cell_null).alias("nulls"),
                     F.sum(cell_nonfinite).alias("nonfinite"), F.sum(cell_negative).alias("negative")))
    w = ordered_window(keys)
    step = F.unix_micros(F.col(TIME)) - F.unix_micros(F.lag(TIME).over(w))
    per_time = per_time.withColumn("bad_step", F.coalesce((step != F.lit(HOUR_MICROS)).cast("int"), F.lit(0)))
    hours = F.floor((F.unix_micros(F.max(TIME)) - F.unix_micros(F.min(TIME))) / F.lit(HOUR_MICROS)) + 1
    s = per_time.groupBy(*ks).agg(
        F.sum("n").alias("rows"), hours.alias("expected"), F.sum(F.col("n") - 1).alias("dups"),
        F.sum("nulls").alias("nulls"), F.sum("nonfinite").alias("nonfinite"), F.sum("negative").alias("negative"),
        F.sum("bad_step").alias("bad_steps"))
    checks = [("columns", F.lit(missing_cols).cast("bigint")), ("rows", F.col("rows")),
              ("duplicate_times", F.col("dups")), ("missing", F.col("nulls")), ("non_numeric", F.lit(0).cast("bigint")),
              ("non_finite", F.col("nonfinite")), ("negative", F.col("negative")),
              ("non_hourly_steps", F.col("bad_steps"))]
    rows = F.array(*[F.struct(F.lit(name).alias("check"), obs.cast("bigint").alias("observed"),
                              (F.when(F.col("rows") != F.col("expected"), "FAIL").otherwise("PASS") if name == "rows"
                               else F.when(obs > 0, "FAIL").otherwise("PASS")).alias("status"))
                     for name, obs in checks])
    return s.select(*ks, F.inline(rows))


def trim_edges(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Drop each series' first and last time bucket (all copies) as partial."""
    sw = series_window(keys)
    return (hourly.withColumns({"_lo": F.min(TIME).over(sw), "_hi": F.max(TIME).over(sw)})
            .filter((F.col(TIME) != F.col("_lo")) & (F.col(TIME) != F.col("_hi"))).drop("_lo", "_hi"))


def min_max_scale(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
                  constant_value: float | None = 0.0) -> DataFrame:
    """(x - lo) / (hi - lo) per series over finite values; a constant column gives
    ``constant_value``; null, NaN and infinite inputs give null."""
    sw = series_window(keys)
    out = df
    for c in cols:
        x = F.when(is_finite(c), F.col(c))
        lo, hi = F.min(x).over(sw), F.max(x).over(sw)
        const = F.lit(constant_value) if constant_value is not None else F.lit(None).cast("double")
        out = out.withColumn(c, F.when(x.isNull(), F.lit(None).cast("double"))
                             .when(hi == lo, const).otherwise(F.try_divide(x - lo, hi - lo)))
    return out


def standardize(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """(x - mean) / population std per series; a constant column gives 0."""
    sw = series_window(keys)
    out = df
    for c in cols:
        mean, std = F.avg(c).over(sw), F.stddev_pop(c).over(sw)
        out = out.withColumn(c, F.when(std == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - mean, std)))
    return out


def value_summary(df: DataFrame, value: str, keys: Sequence[str] = DEFAULT_KEYS, near_zero: float = 0.001) -> DataFrame:
    """count, min, mean, exact median, max, sample std and near-zero count of finite values."""
    v = F.col(value)
    finite_rows = df.filter(is_finite(value))
    stats = (finite_rows.groupBy(*_keys(keys))
             .agg(F.count(F.lit(1)).alias("count"), F.min(v).alias("min"), F.avg(v).alias("mean"),
                  F.max(v).alias("max"), F.stddev_samp(v).alias("std"),
                  F.count_if(v < near_zero).alias("near_zero_count")))
    median = exact_quantiles(finite_rows.select(*_keys(keys), value), _keys(keys), value, [0.5], ["median"])
    return join_on_keys(stats, median, _keys(keys)).select(
        *_keys(keys), "count", "min", "mean", "median", "max", "std", "near_zero_count")
