"""Reference SQL (DuckDB dialect) stating what each query returns, written independently of
the Spark plans and used by the tests to check them.  Input tables are registered as views
under their table names.  Built from a few shared text fragments."""

from __future__ import annotations

# ISO 8601 shape accepted for billing and history times.
ISO_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def iso_sql(c: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({c}, '{ISO_PATTERN}', {i})"
    off = part(4)
    canon = (f"{part(1)} || ' ' || {part(2)} || '.' || left(rpad(substr({part(3)}, 2), 6, '0'), 6) || "
             f"CASE WHEN {off} IN ('', 'Z') THEN '+00:00' ELSE {off} END")
    return (f"(CASE WHEN regexp_full_match({c}, '{ISO_PATTERN}') THEN "
            f"timezone('UTC', try_strptime({canon}, '%Y-%m-%d %H:%M:%S.%f%z')) END)")


def decimal_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN CAST({t} AS DOUBLE) END)"


ENRICHED_CHARGES = f"""
WITH charges AS (
  SELECT * REPLACE ({iso_sql('ChargePeriodStart')} AS ChargePeriodStart, {iso_sql('ChargePeriodEnd')} AS ChargePeriodEnd,
                    {decimal_sql('BilledCost')} AS BilledCost)
  FROM focus_charges
), enriched AS (
  SELECT *, CAST(trunc((epoch_us(ChargePeriodEnd) - epoch_us(ChargePeriodStart)) / 1000000.0) AS BIGINT)
              AS ChargePeriodDurationSeconds,
         CAST(ChargePeriodStart AS DATE) AS ChargeDate,
         ChargePeriodEnd < ChargePeriodStart AS InvertedPeriod
  FROM charges
)
"""

RAW_CHARGE_COLUMNS = ["BillingAccountId", "SubAccountId", "ChargePeriodStart", "ChargePeriodEnd", "BilledCost",
                      "BillingCurrency", "ServiceName", "ServiceCategory", "ResourceId", "ResourceType",
                      "ChargeCategory", "RegionId", "ConsumedQuantity", "ConsumedUnit", "Tags"]
_ALL_RAW = ", ".join(RAW_CHARGE_COLUMNS)

FOCUS_CHARGE_INGEST_SQL = ENRICHED_CHARGES + "SELECT * FROM enriched"

DAILY_COST_SQL = ENRICHED_CHARGES + """
SELECT ChargeDate, coalesce(sum(BilledCost), 0) AS net_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) AS positive_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost < 0), 0) AS negative_cost,
       count(*) AS row_count, count(*) FILTER (WHERE BilledCost > 0) AS positive_rows,
       count(*) FILTER (WHERE BilledCost < 0) AS negative_rows, count(*) FILTER (WHERE BilledCost = 0) AS zero_rows
FROM enriched WHERE ChargeDate IS NOT NULL GROUP BY ChargeDate
"""

DAILY_SERVICE_COST_SQL = ENRICHED_CHARGES + """
SELECT ChargeDate, ServiceName, coalesce(sum(BilledCost), 0) AS net_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) AS positive_cost, count(*) AS row_count
FROM enriched WHERE ChargeDate IS NOT NULL GROUP BY ChargeDate, ServiceName
"""

DAILY_COST_RECONCILIATION_SQL = ENRICHED_CHARGES + """
, daily AS (SELECT ChargeDate, coalesce(sum(BilledCost), 0) AS net_cost FROM enriched
            WHERE ChargeDate IS NOT NULL GROUP BY ChargeDate)
, t AS (SELECT (SELECT coalesce(sum(net_cost), 0) FROM daily) AS rollup_total,
               (SELECT coalesce(sum(BilledCost), 0) FROM enriched WHERE ChargeDate IS NOT NULL) AS detail_total)
SELECT rollup_total, detail_total, rollup_total - detail_total AS difference,
       abs(rollup_total - detail_total) <= 1e-8 + 1e-5 * abs(detail_total) AS reconciled FROM t
"""

DUPLICATES = f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM focus_charges GROUP BY ALL_COLS))"
DUPLICATES = DUPLICATES.replace("ALL_COLS", _ALL_RAW)

BILLING_OVERVIEW_SQL = ENRICHED_CHARGES + f"""
SELECT count(*) AS row_count, min(ChargePeriodStart) AS period_start, max(ChargePeriodEnd) AS period_end,
       count(DISTINCT ChargeDate) AS distinct_days, count(DISTINCT ServiceName) AS distinct_services,
       count(DISTINCT ResourceId) AS distinct_resources, count(DISTINCT ResourceType) AS distinct_resource_types,
       coalesce(sum(BilledCost), 0) AS net_cost, coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) AS positive_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost < 0), 0) AS negative_cost,
       count(*) FILTER (WHERE BilledCost = 0) AS zero_cost_rows, {DUPLICATES} AS duplicate_rows
FROM enriched
"""

BILLING_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS row_count, {len(RAW_CHARGE_COLUMNS)} AS column_count,
       {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in RAW_CHARGE_COLUMNS)} AS missing_cells,
       {DUPLICATES} AS duplicate_rows,
       count(*) FILTER (WHERE ChargePeriodStart IS NOT NULL AND {iso_sql('ChargePeriodStart')} IS NULL) AS bad_start,
       count(*) FILTER (WHERE ChargePeriodEnd IS NOT NULL AND {iso_sql('ChargePeriodEnd')} IS NULL) AS bad_end,
       count(*) FILTER (WHERE {iso_sql('ChargePeriodEnd')} < {iso_sql('ChargePeriodStart')}) AS inverted_periods,
       count(*) FILTER (WHERE BilledCost IS NOT NULL AND {decimal_sql('BilledCost')} IS NULL) AS bad_cost
FROM focus_charges
"""

CHARGE_DUPLICATE_PROFILE_SQL = f"""
SELECT count(*) AS row_count, {DUPLICATES} AS duplicate_rows, {DUPLICATES} * 100.0 / count(*) AS duplicate_pct
FROM focus_charges
"""

CHARGE_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'double' if c == 'ConsumedQuantity' else 'string'}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS missing_pct, "
    f"count(*) FILTER (WHERE {c} IS NULL) = count(*) AS all_missing FROM focus_charges" for c in RAW_CHARGE_COLUMNS)

CHARGE_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing_count FROM focus_charges" for c in RAW_CHARGE_COLUMNS)

CHARGE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count, "
    f"count(*) * 100.0 / (SELECT count(*) FROM focus_charges) AS pct FROM focus_charges GROUP BY {c}"
    for c in ["ChargeCategory", "ServiceName", "ResourceType"])

CHARGE_COST_DESCRIBE_SQL = ENRICHED_CHARGES + " UNION ALL ".join(
    f"""SELECT '{label}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM enriched"""
    for label, c in [("cost", "BilledCost"), ("duration_seconds", "ChargePeriodDurationSeconds")])

COST_SIGN_BREAKDOWN_SQL = ENRICHED_CHARGES + " UNION ALL ".join(
    f"""SELECT '{name}' AS sign, count(*) FILTER (WHERE {cond}) AS row_count,
       count(*) FILTER (WHERE {cond}) * 100.0 / count(*) AS pct_of_rows,
       coalesce(sum(BilledCost) FILTER (WHERE {cond}), 0) AS total_cost,
       min(BilledCost) FILTER (WHERE {cond}) AS min_cost, max(BilledCost) FILTER (WHERE {cond}) AS max_cost
       FROM enriched""" for name, cond in [("negative", "BilledCost < 0"), ("zero", "BilledCost = 0"),
                                            ("positive", "BilledCost > 0")])

COST_BY_SERVICE_SQL = ENRICHED_CHARGES + """
SELECT ServiceName, coalesce(sum(BilledCost), 0) AS total_cost, avg(BilledCost) AS mean_cost,
       quantile_cont(BilledCost, 0.5) AS median_cost, count(*) AS row_count,
       coalesce(sum(BilledCost), 0) * 100.0 / (SELECT sum(BilledCost) FROM enriched) AS pct_of_net_total
FROM enriched GROUP BY ServiceName
"""

SIGNED_COST_BY_SERVICE_SQL = ENRICHED_CHARGES + """
SELECT ServiceName, coalesce(sum(BilledCost), 0) AS net_cost, coalesce(sum(abs(BilledCost)), 0) AS absolute_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) AS positive_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost < 0), 0) AS negative_cost, count(*) AS row_count,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) * 100.0
         / (SELECT sum(BilledCost) FROM enriched WHERE BilledCost > 0) AS pct_of_positive_total
FROM enriched GROUP BY ServiceName
"""

COST_CONCENTRATION_SQL = ENRICHED_CHARGES + """
, g AS (SELECT ServiceName, coalesce(sum(BilledCost), 0) AS net_cost FROM enriched GROUP BY ServiceName)
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, ServiceName, net_cost,
       sum(net_cost) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost,
       sum(net_cost) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0 / (SELECT sum(net_cost) FROM g)
         AS cumulative_pct
FROM g WINDOW w AS (ORDER BY net_cost DESC, ServiceName ASC NULLS LAST)
"""

TOP_CHARGES_SQL = ENRICHED_CHARGES + """
SELECT * FROM (
  SELECT 'charge' AS part, CAST(row_number() OVER (ORDER BY BilledCost DESC, ResourceId ASC NULLS LAST) AS INTEGER) AS rank,
         ResourceId AS label, BilledCost AS cost FROM enriched WHERE BilledCost > 0)
WHERE rank <= 20
UNION ALL
SELECT * FROM (
  SELECT 'service' AS part, CAST(row_number() OVER (ORDER BY cost DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, cost
  FROM (SELECT ServiceName AS label, coalesce(sum(BilledCost), 0) AS cost FROM enriched
        WHERE ServiceName IS NOT NULL GROUP BY ServiceName))
WHERE rank <= 15
"""

SERVICE_PERIOD_CHANGE_SQL = ENRICHED_CHARGES + """
, per AS (
  SELECT ServiceName, coalesce(sum(BilledCost) FILTER (WHERE ChargeDate = DATE '2026-03-31'), 0) AS cost_a,
         coalesce(sum(BilledCost) FILTER (WHERE ChargeDate = DATE '2026-04-01'), 0) AS cost_b
  FROM enriched WHERE ServiceName IS NOT NULL AND ChargeDate IN (DATE '2026-03-31', DATE '2026-04-01')
  GROUP BY ServiceName)
SELECT * FROM (
  SELECT 'fall' AS direction, CAST(row_number() OVER (ORDER BY cost_b - cost_a ASC, ServiceName) AS INTEGER) AS rank,
         ServiceName, cost_a, cost_b, cost_b - cost_a AS change FROM per) WHERE rank <= 15
UNION ALL
SELECT * FROM (
  SELECT 'rise' AS direction, CAST(row_number() OVER (ORDER BY cost_b - cost_a DESC, ServiceName) AS INTEGER) AS rank,
         ServiceName, cost_a, cost_b, cost_b - cost_a AS change FROM per) WHERE rank <= 15
"""

NON_USAGE_CHARGES_SQL = "SELECT * FROM focus_charges WHERE ChargeCategory IS DISTINCT FROM 'Usage'"

COST_HISTORY_INGEST_SQL = f"""
SELECT {iso_sql('time_bucket')} AS time_bucket, provider, service, cost_usd FROM cost_history
WHERE {iso_sql('time_bucket')} IS NOT NULL AND cost_usd IS NOT NULL AND (isfinite(cost_usd) OR isinf(cost_usd))
"""

PROVIDER_COST_SUMMARY_SQL = f"""
WITH h AS ({COST_HISTORY_INGEST_SQL}),
req AS (SELECT * FROM (VALUES ('aws'), ('Azure'), ('GCP'), ('oracle')) AS r(provider)),
per_service AS (SELECT lower(provider) AS p, coalesce(service, 'nan') AS s, sum(cost_usd) AS t FROM h
                WHERE provider IS NOT NULL GROUP BY 1, 2),
per AS (SELECT lower(provider) AS p, count(*) AS row_count, sum(cost_usd) AS total_cost_usd,
               min(time_bucket) AS time_range_start, max(time_bucket) AS time_range_end
        FROM h WHERE provider IS NOT NULL GROUP BY 1),
maps AS (SELECT p, map_from_entries(list(struct_pack(k := s, v := t))) AS service_totals FROM per_service GROUP BY p)
SELECT req.provider, coalesce(per.row_count, 0) AS row_count, coalesce(per.total_cost_usd, 0.0) AS total_cost_usd,
       coalesce(maps.service_totals, MAP {{}}) AS service_totals, per.time_range_start, per.time_range_end
FROM req LEFT JOIN per ON lower(req.provider) = per.p LEFT JOIN maps ON lower(req.provider) = maps.p
"""


MEASURES = ["cpu_mean", "memory_mean_gb", "disk_activity_kbps", "network_activity_kbps", "active_vms",
            "resource_cost_index", "estimated_cost_index"]


def _any(template: str) -> str:
    return "(" + " OR ".join(template.format(m=m) for m in MEASURES) + ")"


HOURLY_VALIDATION_SQL = f"""
WITH ordered AS (
  SELECT *, epoch_us(time_bucket) - epoch_us(lag(time_bucket) OVER (PARTITION BY series_id ORDER BY time_bucket)) AS step
  FROM hourly_signals),
agg AS (
  SELECT series_id, count(*) AS n, count(*) FILTER (WHERE time_bucket IS NULL) AS bad_time,
         count(*) FILTER (WHERE {_any('{m} IS NULL')}) AS nulls,
         count(*) FILTER (WHERE {_any('({m} IS NOT NULL AND NOT isfinite({m}))')}) AS nonfinite,
         count(*) FILTER (WHERE {_any('(isfinite({m}) AND {m} < 0)')}) AS negative,
         count(DISTINCT time_bucket) AS distinct_times,
         count(*) FILTER (WHERE step IS NOT NULL AND step <> 3600000000) AS bad_steps
  FROM ordered GROUP BY series_id)
SELECT series_id, failure IS NULL AS passed, failure FROM (
  SELECT series_id, CASE WHEN n < 3 THEN 'too_few_rows' WHEN bad_time > 0 THEN 'bad_time'
    WHEN nulls > 0 THEN 'missing_value' WHEN nonfinite > 0 THEN 'non_finite' WHEN negative > 0 THEN 'negative'
    WHEN distinct_times < n THEN 'duplicate_time' WHEN bad_steps > 0 THEN 'irregular_step' END AS failure
  FROM agg)
"""

VALID_ROWS = f"""
WITH validation AS ({HOURLY_VALIDATION_SQL}),
valid AS (SELECT h.* FROM hourly_signals h JOIN validation v USING (series_id) WHERE v.passed)
"""

CALENDAR = """hour(time_bucket) AS hour, isodow(time_bucket) - 1 AS day_of_week, day(time_bucket) AS day_of_month,
       CASE WHEN isodow(time_bucket) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(time_bucket) / 24) AS hour_sin, cos(2 * pi() * hour(time_bucket) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(time_bucket) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(time_bucket) - 1) / 7) AS dow_cos"""

CALENDAR_FEATURES_SQL = f"SELECT series_id, time_bucket, {CALENDAR} FROM hourly_signals"

NEXT_HOUR_TARGET_SQL = VALID_ROWS + """
SELECT * FROM (
  SELECT series_id, time_bucket, estimated_cost_index,
         lead(estimated_cost_index) OVER (PARTITION BY series_id ORDER BY time_bucket) AS target_next_hour_cost,
         row_number() OVER (PARTITION BY series_id ORDER BY time_bucket DESC) AS from_end
  FROM valid) WHERE from_end > 1
"""

CHANGE_FEATURES_SQL = VALID_ROWS + """
SELECT series_id, time_bucket,
  cpu_mean - lag(cpu_mean) OVER w AS cpu_change, memory_mean_gb - lag(memory_mean_gb) OVER w AS memory_change,
  disk_activity_kbps - lag(disk_activity_kbps) OVER w AS disk_change,
  network_activity_kbps - lag(network_activity_kbps) OVER w AS network_change,
  active_vms - lag(active_vms) OVER w AS active_vms_change,
  resource_cost_index - lag(resource_cost_index) OVER w AS resource_cost_change,
  lag(estimated_cost_index) OVER w AS cost_lag_1
FROM valid WINDOW w AS (PARTITION BY series_id ORDER BY time_bucket)
"""

TRIM_EDGE_BUCKETS_SQL = """
SELECT * EXCLUDE (lo, hi) FROM (
  SELECT *, min(time_bucket) OVER (PARTITION BY series_id) AS lo, max(time_bucket) OVER (PARTITION BY series_id) AS hi
  FROM hourly_signals) WHERE time_bucket <> lo AND time_bucket <> hi
"""

COST_INDEX_SUMMARY_SQL = """
SELECT series_id, count(*) AS count, min(estimated_cost_index) AS min, avg(estimated_cost_index) AS mean,
       quantile_cont(estimated_cost_index, 0.5) AS median, max(estimated_cost_index) AS max,
       stddev_samp(estimated_cost_index) AS std, count(*) FILTER (WHERE estimated_cost_index < 0.001) AS near_zero_count
FROM hourly_signals WHERE isfinite(estimated_cost_index) GROUP BY series_id
"""

SPIKE_SCAN_SQL = """
WITH s AS (
  SELECT series_id, count(estimated_cost_index) FILTER (WHERE isfinite(estimated_cost_index)) AS n,
         avg(estimated_cost_index) FILTER (WHERE isfinite(estimated_cost_index)) AS mean,
         stddev_pop(estimated_cost_index) FILTER (WHERE isfinite(estimated_cost_index)) AS std,
         max(estimated_cost_index) FILTER (WHERE isfinite(estimated_cost_index)) AS max_value
  FROM hourly_signals GROUP BY series_id),
z AS (SELECT *, CASE WHEN std = 0 THEN 0.0 ELSE abs(max_value - mean) / std END AS z,
             max_value / greatest(mean, 1e-9) AS ratio FROM s)
SELECT series_id, CASE WHEN n = 0 THEN false ELSE (z >= 3 OR ratio >= 2.5) END AS flagged,
  CASE WHEN n = 0 THEN 'none' WHEN NOT (z >= 3 OR ratio >= 2.5) THEN 'normal'
       WHEN z >= 6 OR ratio >= 5 THEN 'critical' WHEN z >= 4 OR ratio >= 3 THEN 'high' ELSE 'moderate' END AS severity,
  CASE WHEN n = 0 THEN 0.0 ELSE z END AS score,
  CASE WHEN n > 0 THEN max_value END AS max_value, CASE WHEN n > 0 THEN mean END AS mean,
  CASE WHEN n > 0 THEN std END AS std
FROM z
"""

EXTREME_HOURS_SQL = """
WITH d AS (SELECT DISTINCT * FROM hourly_signals WHERE isfinite(estimated_cost_index)),
r AS (SELECT series_id, time_bucket, estimated_cost_index,
             row_number() OVER (PARTITION BY series_id ORDER BY estimated_cost_index ASC, time_bucket) AS up,
             row_number() OVER (PARTITION BY series_id ORDER BY estimated_cost_index DESC, time_bucket) AS down
      FROM d)
SELECT series_id, 'cheapest' AS kind, CAST(up AS INTEGER) AS rank, time_bucket, estimated_cost_index FROM r WHERE up <= 5
UNION ALL
SELECT series_id, 'dearest' AS kind, CAST(down AS INTEGER) AS rank, time_bucket, estimated_cost_index FROM r WHERE down <= 5
"""

CADENCE_REPORT_SQL = """
WITH o AS (
  SELECT series_id, time_bucket,
         (epoch_us(time_bucket) - epoch_us(lag(time_bucket) OVER (PARTITION BY series_id ORDER BY time_bucket))) // 1000000
           AS step_seconds
  FROM hourly_signals),
s AS (SELECT series_id, min(time_bucket) AS start_time, max(time_bucket) AS end_time, count(*) AS row_count,
             count(*) - count(DISTINCT time_bucket) AS duplicate_times FROM hourly_signals GROUP BY series_id)
SELECT o.series_id, step_seconds, count(*) AS step_count, start_time, end_time, row_count, duplicate_times
FROM o JOIN s USING (series_id) WHERE step_seconds IS NOT NULL
GROUP BY o.series_id, step_seconds, start_time, end_time, row_count, duplicate_times
"""

MODEL_VERSION_METRICS_SQL = """
WITH r AS (
  SELECT model.version AS version, prediction.predicted_next_hour_cost AS p, actual.actual_next_hour_cost AS a
  FROM prediction_log WHERE status = 'completed' AND isfinite(prediction.predicted_next_hour_cost)
    AND isfinite(actual.actual_next_hour_cost))
SELECT version, count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse, avg(a - p) AS bias,
       CASE WHEN var_pop(a) * count(*) <> 0 THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2
FROM r GROUP BY version
"""

SHADOW_PROMOTION_GATE_SQL = """
WITH r AS (
  SELECT series_id, model.version AS version,
         abs(actual.actual_next_hour_cost - prediction.predicted_next_hour_cost) AS e
  FROM prediction_log WHERE status = 'completed' AND isfinite(prediction.predicted_next_hour_cost)
    AND isfinite(actual.actual_next_hour_cost)),
g AS (SELECT series_id, avg(e) FILTER (WHERE version = '1') AS champion_mae, avg(e) FILTER (WHERE version = '2') AS candidate_mae,
             least(count(*) FILTER (WHERE version = '1'), count(*) FILTER (WHERE version = '2')) AS evaluation_sample_count
      FROM r GROUP BY series_id HAVING count(*) FILTER (WHERE version = '1') > 0 AND count(*) FILTER (WHERE version = '2') > 0)
SELECT series_id, champion_mae, candidate_mae, evaluation_sample_count,
       (champion_mae - candidate_mae) / champion_mae * 100 AS improvement_pct,
       champion_mae * (1 - 2.0 / 100) AS required_mae, candidate_mae < champion_mae AS is_better,
       (champion_mae - candidate_mae) / champion_mae * 100 >= 2.0 AS meets_margin,
       evaluation_sample_count >= 30 AS enough_samples,
       CASE WHEN champion_mae <= 0 THEN 'invalid' WHEN evaluation_sample_count < 30 THEN 'insufficient_data'
            WHEN candidate_mae < champion_mae AND (champion_mae - candidate_mae) / champion_mae * 100 >= 2.0
            THEN 'promote_candidate' ELSE 'reject_candidate' END AS decision
FROM g
"""

LOG_REASON_CASE = """CASE
    WHEN status IS DISTINCT FROM 'completed' THEN 'incomplete_status'
    WHEN model.version IS DISTINCT FROM '1' THEN 'model_version_mismatch'
    WHEN data_quality.passed IS DISTINCT FROM true THEN 'data_quality_failed'
    WHEN coalesce(regexp_replace(prediction_id, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'invalid_prediction_id'
    WHEN prediction_timestamp_utc IS NULL THEN 'invalid_timestamp'
    WHEN NOT coalesce(isfinite(input_features['estimated_cost_index']) AND input_features['estimated_cost_index'] >= 0, false)
      THEN 'invalid_feature'
    WHEN NOT coalesce(isfinite(actual.actual_next_hour_cost) AND actual.actual_next_hour_cost >= 0, false)
      THEN 'invalid_target'
  END"""

LOG_RECORD_REASONS_SQL = f"""
SELECT regexp_replace(prediction_id, '^\\s+|\\s+$', '', 'g') AS prediction_id, prediction_timestamp_utc,
       {LOG_REASON_CASE} AS reason
FROM prediction_log
"""

LATEST_PER_PREDICTION_SQL = f"""
WITH acc AS (
  SELECT regexp_replace(prediction_id, '^\\s+|\\s+$', '', 'g') AS prediction_id, prediction_timestamp_utc,
         input_features['estimated_cost_index'] AS estimated_cost_index,
         actual.actual_next_hour_cost AS actual_next_hour_cost, model.version AS model_version
  FROM prediction_log WHERE {LOG_REASON_CASE} IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_timestamp_utc DESC,
                                    actual_next_hour_cost ASC, estimated_cost_index ASC) AS rn,
             count(*) OVER (PARTITION BY prediction_id) - 1 AS duplicates FROM acc)
SELECT prediction_id, prediction_timestamp_utc, estimated_cost_index, actual_next_hour_cost, model_version, duplicates
FROM r WHERE rn = 1
"""

RECENT_PREDICTIONS_SQL = """
SELECT * FROM (
  SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY prediction_timestamp_utc DESC NULLS LAST,
                                              prediction_id ASC) AS INTEGER) AS rank,
         prediction_id, prediction_timestamp_utc, status FROM prediction_log) WHERE rank <= 100
"""

RECENT_COMPLETED_SQL = """
SELECT * FROM (
  SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY prediction_timestamp_utc DESC,
                                              prediction_id ASC) AS INTEGER) AS rank,
         prediction_id, prediction_timestamp_utc, prediction.predicted_next_hour_cost AS predicted_next_hour_cost,
         actual.actual_next_hour_cost AS actual_next_hour_cost, model.version AS version
  FROM prediction_log WHERE status = 'completed' AND actual.actual_next_hour_cost IS NOT NULL
    AND prediction_timestamp_utc IS NOT NULL) WHERE rank <= 1000
"""

RECENT_FEATURE_VALUES_SQL = """
SELECT * FROM (
  SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY prediction_timestamp_utc DESC,
                                              prediction_id ASC) AS INTEGER) AS rank,
         prediction_id, prediction_timestamp_utc, input_features['estimated_cost_index'] AS value
  FROM prediction_log WHERE model.version = '1' AND prediction_timestamp_utc IS NOT NULL
    AND input_features['estimated_cost_index'] IS NOT NULL) WHERE rank <= 1000
"""

CLEAN_FEATURE_VALUES_SQL = f"""
SELECT series_id, rank, prediction_id, value FROM ({RECENT_FEATURE_VALUES_SQL}) WHERE isfinite(value)
"""

PREDICTION_PARITY_SQL = """
WITH r AS (
  SELECT prediction.predicted_next_hour_cost AS a, input_features['estimated_cost_index'] AS b FROM prediction_log
  WHERE model.version = '1' AND isfinite(input_features['estimated_cost_index'])
    AND input_features['estimated_cost_index'] >= 0 AND prediction.predicted_next_hour_cost IS NOT NULL)
SELECT count(*) AS compared_rows, count(*) FILTER (WHERE NOT coalesce(abs(a - b) <= 1e-6 + 1e-6 * abs(b), false)) AS mismatched_rows,
       max(abs(a - b)) AS max_abs_diff,
       count(*) FILTER (WHERE NOT coalesce(abs(a - b) <= 1e-6 + 1e-6 * abs(b), false)) = 0 AS parity
FROM r
"""

ATTACH_ACTUALS_SQL = """
WITH per_id AS (
  SELECT prediction_id, bool_or(status = 'awaiting_actual') AS awaiting,
         arg_max_null(prediction.predicted_next_hour_cost, coalesce(epoch_us(prediction_timestamp_utc), -9223372036854775807))
           FILTER (WHERE status = 'awaiting_actual') AS newest_pred
  FROM prediction_log GROUP BY prediction_id),
a AS (
  SELECT *, actual_next_hour_cost IS NOT NULL AND (isfinite(actual_next_hour_cost) OR isinf(actual_next_hour_cost)) AND actual_next_hour_cost >= 0 AS valid
  FROM actual_costs),
r AS (SELECT a.*, row_number() OVER (PARTITION BY a.prediction_id ORDER BY valid DESC, received_timestamp_utc,
                                       actual_next_hour_cost) AS rn FROM a),
o AS (
  SELECT r.prediction_id, r.actual_next_hour_cost, r.received_timestamp_utc,
         CASE WHEN NOT r.valid THEN 'invalid_actual' WHEN p.prediction_id IS NULL THEN 'unknown_id'
              WHEN NOT p.awaiting THEN 'not_awaiting' WHEN r.rn > 1 THEN 'duplicate' ELSE 'applied' END AS outcome,
         p.newest_pred
  FROM r LEFT JOIN per_id p USING (prediction_id))
SELECT prediction_id, actual_next_hour_cost, received_timestamp_utc, outcome,
       CASE WHEN outcome = 'applied' THEN newest_pred END AS predicted_next_hour_cost,
       CASE WHEN outcome = 'applied' THEN abs(newest_pred - actual_next_hour_cost) END AS absolute_error
FROM o
"""

VM_SUMMARY_SQL = """
WITH s AS (
  SELECT vm_id, trace_set, timestamp_ms,
         CASE WHEN (isfinite(cpu_usage_pct) OR isinf(cpu_usage_pct)) THEN cpu_usage_pct END AS cpu,
         CASE WHEN (isfinite(mem_usage_kb) OR isinf(mem_usage_kb)) THEN mem_usage_kb END AS mem,
         CASE WHEN (isfinite(disk_read_kbps) OR isinf(disk_read_kbps)) THEN disk_read_kbps END AS dr,
         CASE WHEN (isfinite(disk_write_kbps) OR isinf(disk_write_kbps)) THEN disk_write_kbps END AS dw,
         CASE WHEN (isfinite(net_rx_kbps) OR isinf(net_rx_kbps)) THEN net_rx_kbps END AS rx,
         CASE WHEN (isfinite(net_tx_kbps) OR isinf(net_tx_kbps)) THEN net_tx_kbps END AS tx
  FROM vm_samples WHERE timestamp_ms IS NOT NULL)
SELECT vm_id, min(trace_set) AS trace_set, count(*) AS rows, timezone('UTC', to_timestamp(min(timestamp_ms))) AS start_time,
       timezone('UTC', to_timestamp(max(timestamp_ms))) AS end_time, avg(cpu) AS cpu_mean, max(cpu) AS cpu_max,
       avg(mem) AS memory_mean_kb, avg(mem) / (1024.0 * 1024.0) AS memory_mean_gb, avg(dr) AS disk_read_mean_kbps,
       avg(dw) AS disk_write_mean_kbps, avg(rx) AS network_received_mean_kbps, avg(tx) AS network_transmitted_mean_kbps
FROM s GROUP BY vm_id
"""

VM_BUCKETS_SQL = """
WITH s AS (
  SELECT vm_id, trace_set, timestamp_ms - (timestamp_ms % 300 + 300) % 300 AS b,
         CASE WHEN (isfinite(cpu_usage_pct) OR isinf(cpu_usage_pct)) THEN cpu_usage_pct END AS cpu,
         CASE WHEN (isfinite(mem_usage_kb) OR isinf(mem_usage_kb)) THEN mem_usage_kb END AS mem,
         coalesce(CASE WHEN (isfinite(disk_read_kbps) OR isinf(disk_read_kbps)) THEN disk_read_kbps END, 0)
           + coalesce(CASE WHEN (isfinite(disk_write_kbps) OR isinf(disk_write_kbps)) THEN disk_write_kbps END, 0) AS disk,
         coalesce(CASE WHEN (isfinite(net_rx_kbps) OR isinf(net_rx_kbps)) THEN net_rx_kbps END, 0)
           + coalesce(CASE WHEN (isfinite(net_tx_kbps) OR isinf(net_tx_kbps)) THEN net_tx_kbps END, 0) AS net
  FROM vm_samples WHERE timestamp_ms IS NOT NULL)
SELECT vm_id, min(trace_set) AS trace_set, timezone('UTC', to_timestamp(b)) AS bucket_start, count(*) AS samples,
       avg(cpu) AS cpu_usage_pct, avg(mem) AS mem_usage_kb, avg(disk) AS disk_activity_kbps,
       avg(net) AS network_activity_kbps, coalesce(bool_or(cpu > 0), false) AS active
FROM s GROUP BY vm_id, b
"""

ORACLE_SQL = {
    "focus_charge_ingest": FOCUS_CHARGE_INGEST_SQL,
    "cost_history_ingest": COST_HISTORY_INGEST_SQL,
    "provider_cost_summary": PROVIDER_COST_SUMMARY_SQL,
    "billing_overview": BILLING_OVERVIEW_SQL,
    "billing_quality_report": BILLING_QUALITY_REPORT_SQL,
    "daily_cost": DAILY_COST_SQL,
    "daily_cost_reconciliation": DAILY_COST_RECONCILIATION_SQL,
    "service_period_change": SERVICE_PERIOD_CHANGE_SQL,
    "cost_by_service": COST_BY_SERVICE_SQL,
    "signed_cost_by_service": SIGNED_COST_BY_SERVICE_SQL,
    "charge_missing_profile": CHARGE_MISSING_PROFILE_SQL,
    "charge_duplicate_profile": CHARGE_DUPLICATE_PROFILE_SQL,
    "charge_cardinality": CHARGE_CARDINALITY_SQL,
    "charge_value_counts": CHARGE_VALUE_COUNTS_SQL,
    "charge_cost_describe": CHARGE_COST_DESCRIBE_SQL,
    "cost_sign_breakdown": COST_SIGN_BREAKDOWN_SQL,
    "cost_concentration": COST_CONCENTRATION_SQL,
    "top_charges": TOP_CHARGES_SQL,
    "non_usage_charges": NON_USAGE_CHARGES_SQL,
    "daily_service_cost": DAILY_SERVICE_COST_SQL,
    "hourly_validation": HOURLY_VALIDATION_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "next_hour_target": NEXT_HOUR_TARGET_SQL,
    "change_features": CHANGE_FEATURES_SQL,
    "trim_edge_buckets": TRIM_EDGE_BUCKETS_SQL,
    "cost_index_summary": COST_INDEX_SUMMARY_SQL,
    "spike_scan": SPIKE_SCAN_SQL,
    "extreme_hours": EXTREME_HOURS_SQL,
    "cadence_report": CADENCE_REPORT_SQL,
    "model_version_metrics": MODEL_VERSION_METRICS_SQL,
    "shadow_promotion_gate": SHADOW_PROMOTION_GATE_SQL,
    "log_record_reasons": LOG_RECORD_REASONS_SQL,
    "latest_per_prediction": LATEST_PER_PREDICTION_SQL,
    "recent_predictions": RECENT_PREDICTIONS_SQL,
    "recent_completed": RECENT_COMPLETED_SQL,
    "recent_feature_values": RECENT_FEATURE_VALUES_SQL,
    "clean_feature_values": CLEAN_FEATURE_VALUES_SQL,
    "prediction_parity": PREDICTION_PARITY_SQL,
    "attach_actuals": ATTACH_ACTUALS_SQL,
    "vm_summary": VM_SUMMARY_SQL,
    "vm_buckets": VM_BUCKETS_SQL,
}

FEATURES_SQL = VALID_ROWS + f"""
, f AS (
  SELECT series_id, time_bucket, cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
    resource_cost_index, estimated_cost_index, {CALENDAR},
    cpu_mean - lag(cpu_mean) OVER w AS cpu_change, memory_mean_gb - lag(memory_mean_gb) OVER w AS memory_change,
    disk_activity_kbps - lag(disk_activity_kbps) OVER w AS disk_change,
    network_activity_kbps - lag(network_activity_kbps) OVER w AS network_change,
    active_vms - lag(active_vms) OVER w AS active_vms_change,
    resource_cost_index - lag(resource_cost_index) OVER w AS resource_cost_change,
    lag(estimated_cost_index) OVER w AS cost_lag_1,
    lead(estimated_cost_index) OVER w AS target_next_hour_cost,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY series_id) AS n
  FROM valid WINDOW w AS (PARTITION BY series_id ORDER BY time_bucket)),
features AS (SELECT * EXCLUDE (rn, n) FROM f WHERE rn > 1 AND rn < n),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY time_bucket) - 1 AS INTEGER) AS position,
         count(*) OVER (PARTITION BY series_id) AS m FROM features),
sized AS (SELECT *, floor(CAST(m AS DOUBLE) * CAST(0.7 AS DOUBLE)) AS n_train,
                    floor(CAST(m AS DOUBLE) * CAST(0.15 AS DOUBLE)) AS n_val FROM numbered),
splits AS (
  SELECT * EXCLUDE (m, n_train, n_val),
    CASE WHEN position < n_train THEN 'train' WHEN position < n_train + n_val THEN 'validation' ELSE 'test' END AS split
  FROM sized WHERE n_train > 0 AND n_val > 0 AND m - n_train - n_val > 0)
"""

FORECASTING_FEATURES_SQL = FEATURES_SQL + "SELECT * FROM features"

CHRONOLOGICAL_SPLIT_SQL = FEATURES_SQL + """
SELECT series_id, time_bucket, position, split, split <> 'test' AS in_refit FROM splits
"""

SPLIT_SUMMARY_SQL = FEATURES_SQL + """
SELECT series_id, split, count(*) AS rows, min(time_bucket) AS start_time, max(time_bucket) AS end_time,
       avg(target_next_hour_cost) AS target_mean, stddev_samp(target_next_hour_cost) AS target_std,
       min(target_next_hour_cost) AS target_min, max(target_next_hour_cost) AS target_max
FROM splits GROUP BY series_id, split
"""

PERSISTENCE_BACKTEST_SQL = FEATURES_SQL + """
, e AS (SELECT series_id, split, target_next_hour_cost AS a, estimated_cost_index AS p FROM splits)
SELECT series_id, split, count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       avg(a - p) AS bias,
       CASE WHEN var_pop(a) * count(*) <> 0 THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2
FROM e GROUP BY series_id, split
"""

ROLLING_MEAN_SQL = FEATURES_SQL + """
, r AS (
  SELECT series_id, split, target_next_hour_cost AS a,
    CASE WHEN count(estimated_cost_index) OVER w6 = 6 THEN avg(estimated_cost_index) OVER w6 END AS p
  FROM splits WINDOW w6 AS (PARTITION BY series_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
"""

ROLLING_MEAN_BACKTEST_SQL = ROLLING_MEAN_SQL + """
SELECT series_id, split, count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       avg(a - p) AS bias
FROM r WHERE split IN ('validation', 'test') AND p IS NOT NULL GROUP BY series_id, split
"""

GENERALIZATION_GAP_SQL = ROLLING_MEAN_SQL + """
, both_models AS (
  SELECT series_id, 'persistence' AS model, split, abs(target_next_hour_cost - estimated_cost_index) AS e FROM splits
  UNION ALL
  SELECT series_id, 'rolling_mean_6' AS model, split, abs(a - p) AS e FROM r WHERE p IS NOT NULL),
g AS (SELECT series_id, model, avg(e) FILTER (WHERE split = 'validation') AS validation_mae,
             avg(e) FILTER (WHERE split = 'test') AS test_mae FROM both_models GROUP BY series_id, model)
SELECT series_id, model, validation_mae, test_mae, test_mae - validation_mae AS gap,
       CASE WHEN validation_mae <> 0 THEN (test_mae - validation_mae) / validation_mae * 100 END AS gap_pct,
       test_mae <= validation_mae AS acceptable
FROM g WHERE validation_mae IS NOT NULL AND test_mae IS NOT NULL
"""

ROLLING_ERROR_SQL_BODY = FEATURES_SQL + """
, t AS (SELECT series_id, time_bucket, abs(target_next_hour_cost - estimated_cost_index) AS abs_error
        FROM splits WHERE split = 'test'),
re AS (
  SELECT series_id, time_bucket, abs_error, abs_error * abs_error AS sq_error,
    avg(abs_error) OVER w AS rolling_mae_24, sqrt(avg(abs_error * abs_error) OVER w) AS rolling_rmse_24
  FROM t WINDOW w AS (PARTITION BY series_id ORDER BY time_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))
"""

ROLLING_ERROR_SQL = ROLLING_ERROR_SQL_BODY + "SELECT * FROM re"

SUSTAINED_DEGRADATION_SQL = ROLLING_ERROR_SQL_BODY + """
, b AS (SELECT *, avg(abs_error) OVER (PARTITION BY series_id) AS reference_mae FROM re),
b2 AS (SELECT *, CASE WHEN rolling_mae_24 > 1.2 * reference_mae THEN 1 ELSE 0 END AS breach FROM b),
al AS (SELECT *, sum(breach) OVER (PARTITION BY series_id ORDER BY time_bucket ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
              AS alert FROM b2)
SELECT series_id, any_value(reference_mae) AS reference_mae, sum(breach) AS breach_count,
       count(*) FILTER (WHERE alert) AS alert_count, min(time_bucket) FILTER (WHERE alert) AS first_alert_time,
       arg_min(rolling_mae_24, time_bucket) FILTER (WHERE alert) AS first_alert_mae
FROM al GROUP BY series_id
"""

LAG_ROLLING_FEATURES_SQL = VALID_ROWS + """
SELECT * EXCLUDE (rn) FROM (
  SELECT series_id, time_bucket, estimated_cost_index,
    lag(estimated_cost_index, 1) OVER w AS cost_lag_1, lag(estimated_cost_index, 2) OVER w AS cost_lag_2,
    lag(estimated_cost_index, 3) OVER w AS cost_lag_3, lag(estimated_cost_index, 6) OVER w AS cost_lag_6,
    lag(estimated_cost_index, 12) OVER w AS cost_lag_12, lag(estimated_cost_index, 24) OVER w AS cost_lag_24,
    avg(estimated_cost_index) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(estimated_cost_index) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
    stddev_samp(estimated_cost_index) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6,
    row_number() OVER w AS rn
  FROM valid WINDOW w AS (PARTITION BY series_id ORDER BY time_bucket)) WHERE rn > 24
"""

STANDARDIZE_SIGNALS_SQL = VALID_ROWS + "SELECT series_id, time_bucket, " + ", ".join(
    f"CASE WHEN stddev_pop({m}) OVER s = 0 THEN 0.0 ELSE ({m} - avg({m}) OVER s) / stddev_pop({m}) OVER s END AS {m}"
    for m in MEASURES) + " FROM valid WINDOW s AS (PARTITION BY series_id)"


def _fin(m: str) -> str:
    return f"CASE WHEN isfinite({m}) THEN {m} END"


MIN_MAX_SCALED_SIGNALS_SQL = "SELECT series_id, time_bucket, " + ", ".join(
    f"""CASE WHEN {_fin(m)} IS NULL THEN NULL
         WHEN max({_fin(m)}) OVER s = min({_fin(m)}) OVER s THEN 0.0
         ELSE ({_fin(m)} - min({_fin(m)}) OVER s) / (max({_fin(m)}) OVER s - min({_fin(m)}) OVER s) END AS {m}"""
    for m in MEASURES) + " FROM hourly_signals WINDOW s AS (PARTITION BY series_id)"

HOURLY_INTEGRITY_SQL = f"""
WITH per_time AS (
  SELECT series_id, time_bucket, count(*) AS n,
    sum({" + ".join(f"CASE WHEN {m} IS NULL THEN 1 ELSE 0 END" for m in MEASURES)}) AS nulls,
    sum({" + ".join(f"CASE WHEN {m} IS NOT NULL AND NOT isfinite({m}) THEN 1 ELSE 0 END" for m in MEASURES)}) AS nonfinite,
    sum({" + ".join(f"CASE WHEN isfinite({m}) AND {m} < 0 THEN 1 ELSE 0 END" for m in MEASURES)}) AS negative
  FROM hourly_signals GROUP BY series_id, time_bucket),
steps AS (
  SELECT *, epoch_us(time_bucket) - epoch_us(lag(time_bucket) OVER (PARTITION BY series_id ORDER BY time_bucket)) AS step
  FROM per_time),
s AS (
  SELECT series_id, sum(n) AS rows,
         floor((epoch_us(max(time_bucket)) - epoch_us(min(time_bucket))) / 3600000000) + 1 AS expected,
         sum(n - 1) AS dups, sum(nulls) AS nulls, sum(nonfinite) AS nonfinite, sum(negative) AS negative,
         count(*) FILTER (WHERE step IS NOT NULL AND step <> 3600000000) AS bad_steps
  FROM steps GROUP BY series_id)
SELECT series_id, c.name AS "check", CAST(c.observed AS BIGINT) AS observed,
       CASE WHEN c.name = 'rows' THEN CASE WHEN rows <> expected THEN 'FAIL' ELSE 'PASS' END
            WHEN c.observed > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM s, LATERAL (VALUES ('columns', 0), ('rows', rows), ('duplicate_times', dups), ('missing', nulls),
                        ('non_numeric', 0), ('non_finite', nonfinite), ('negative', negative),
                        ('non_hourly_steps', bad_steps)) AS c(name, observed)
"""

INFERENCE_FEATURES_BODY = f"""
WITH d AS (SELECT DISTINCT * FROM hourly_signals),
u AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY series_id, time_bucket) AS copies FROM d) WHERE copies = 1),
g AS (SELECT *, {" AND ".join(f"coalesce(isfinite({m}) AND {m} >= 0, false)" for m in MEASURES)} AS good FROM u),
p AS (
  SELECT g.*, {CALENDAR},
    cpu_mean - lag(cpu_mean) OVER w AS cpu_change, memory_mean_gb - lag(memory_mean_gb) OVER w AS memory_change,
    disk_activity_kbps - lag(disk_activity_kbps) OVER w AS disk_change,
    network_activity_kbps - lag(network_activity_kbps) OVER w AS network_change,
    active_vms - lag(active_vms) OVER w AS active_vms_change,
    resource_cost_index - lag(resource_cost_index) OVER w AS resource_cost_change,
    lag(estimated_cost_index) OVER w AS cost_lag_1,
    epoch_us(time_bucket) - epoch_us(lag(time_bucket) OVER w) = 3600000000 AND lag(good) OVER w AND good AS pair
  FROM g WINDOW w AS (PARTITION BY series_id ORDER BY time_bucket)),
inference AS (
  SELECT series_id, time_bucket, cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
    resource_cost_index, estimated_cost_index, CAST(hour AS DOUBLE) AS hour, CAST(day_of_week AS DOUBLE) AS day_of_week,
    CAST(day_of_month AS DOUBLE) AS day_of_month, CAST(is_weekend AS DOUBLE) AS is_weekend, hour_sin, hour_cos,
    dow_sin, dow_cos, cpu_change, memory_change, disk_change, network_change, active_vms_change,
    resource_cost_change, cost_lag_1
  FROM p WHERE pair)
"""

INFERENCE_FEATURES_SQL = INFERENCE_FEATURES_BODY + "SELECT * FROM inference"

SCORE_TELEMETRY_SQL = INFERENCE_FEATURES_BODY + """
, champion AS (SELECT DISTINCT registered_model, alias, version FROM model_versions WHERE alias = 'champion')
SELECT series_id, time_bucket, time_bucket + INTERVAL 1 HOUR AS forecast_for, estimated_cost_index AS predicted_next_hour_cost,
       champion.registered_model, champion.alias, champion.version
FROM inference, champion WHERE isfinite(estimated_cost_index) AND estimated_cost_index >= 0
"""

DISTRIBUTION_SHIFT_SQL = FEATURES_SQL + """
, long AS (SELECT series_id, split, f.feature, f.value FROM splits, LATERAL (VALUES """ + ", ".join(
    f"('{m}', {m})" for m in MEASURES + ["target_next_hour_cost"]) + """) AS f(feature, value))
SELECT series_id, feature,
  avg(value) FILTER (WHERE split = 'train') AS train_mean, stddev_samp(value) FILTER (WHERE split = 'train') AS train_std,
  min(value) FILTER (WHERE split = 'train') AS train_min, max(value) FILTER (WHERE split = 'train') AS train_max,
  avg(value) FILTER (WHERE split = 'test') AS test_mean, stddev_samp(value) FILTER (WHERE split = 'test') AS test_std,
  min(value) FILTER (WHERE split = 'test') AS test_min, max(value) FILTER (WHERE split = 'test') AS test_max,
  avg(value) FILTER (WHERE split = 'test') - avg(value) FILTER (WHERE split = 'train') AS mean_shift
FROM long GROUP BY series_id, feature
"""

VERSION_LEADERBOARD_SQL = f"""
WITH m AS ({MODEL_VERSION_METRICS_SQL}), b AS (SELECT max(mae) FILTER (WHERE version = '1') AS base FROM m)
SELECT version, CAST(row_number() OVER (ORDER BY mae, version) AS INTEGER) AS rank, mae,
       (base - mae) / base * 100 AS improvement_pct, mae < base AS accepted,
       row_number() OVER (ORDER BY mae, version) = 1 AS is_best
FROM m, b
"""

RETRAINING_DATASET_SQL = f"""
WITH c AS (SELECT {LOG_REASON_CASE} AS reason FROM prediction_log),
l AS ({LATEST_PER_PREDICTION_SQL}),
t AS (SELECT (SELECT count(*) FROM c) AS total, (SELECT count(*) FROM l) AS accepted,
             (SELECT coalesce(sum(duplicates), 0) FROM l) AS dups)
SELECT 'total_records' AS metric, total AS value FROM t
UNION ALL SELECT 'accepted_records', accepted FROM t
UNION ALL SELECT 'rejected_records', total - accepted FROM t
UNION ALL SELECT 'duplicate_prediction_id', dups FROM t
""" + "".join(f"UNION ALL SELECT '{r}', (SELECT count(*) FROM c WHERE reason = '{r}')\n" for r in [
    "incomplete_status", "model_version_mismatch", "data_quality_failed", "invalid_prediction_id", "invalid_timestamp",
    "invalid_feature", "invalid_target"]) + "UNION ALL SELECT 'enough_records', CASE WHEN accepted >= 200 THEN 1 ELSE 0 END FROM t"

PROFILE_CHECK_SQL = """
WITH p AS (
  SELECT d.*, m.version IS NOT NULL AS known FROM drift_profiles d
  LEFT JOIN (SELECT DISTINCT registered_model, version FROM model_versions) m
    ON d.registered_model = m.registered_model AND d.model_version = m.version),
c AS (
  SELECT *, CASE
    WHEN NOT known THEN 'unknown_model'
    WHEN coalesce(len(internal_bin_edges), 0) = 0 THEN 'no_edges'
    WHEN NOT list_bool_and(list_transform(internal_bin_edges, lambda e: coalesce(isfinite(e), false))) THEN 'edges_not_finite'
    WHEN len(internal_bin_edges) > 1 AND NOT list_bool_and(list_transform(range(1, len(internal_bin_edges)),
         lambda i: internal_bin_edges[i + 1] > internal_bin_edges[i])) THEN 'edges_not_rising'
    WHEN len(expected_bin_proportions) <> len(internal_bin_edges) + 1 THEN 'share_count'
    WHEN NOT coalesce(abs(list_sum(expected_bin_proportions) - 1) <= 1e-6, false) THEN 'shares_not_summing'
    WHEN NOT list_bool_and(list_transform(expected_bin_proportions, lambda x: coalesce(isfinite(x) AND x >= 0, false)))
      THEN 'bad_shares'
    WHEN NOT (moderate > 0 AND moderate < significant) THEN 'bad_thresholds'
    WHEN NOT (minimum_production_samples >= 1) THEN 'bad_minimum' END AS problem
  FROM p)
SELECT registered_model, model_version, feature, problem IS NULL AS valid, problem FROM c
"""

ORACLE_SQL.update({
    "forecasting_features": FORECASTING_FEATURES_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "persistence_backtest": PERSISTENCE_BACKTEST_SQL,
    "rolling_mean_backtest": ROLLING_MEAN_BACKTEST_SQL,
    "generalization_gap": GENERALIZATION_GAP_SQL,
    "rolling_error": ROLLING_ERROR_SQL,
    "sustained_degradation": SUSTAINED_DEGRADATION_SQL,
    "lag_rolling_features": LAG_ROLLING_FEATURES_SQL,
    "standardize_signals": STANDARDIZE_SIGNALS_SQL,
    "min_max_scaled_signals": MIN_MAX_SCALED_SIGNALS_SQL,
    "hourly_integrity": HOURLY_INTEGRITY_SQL,
    "inference_features": INFERENCE_FEATURES_SQL,
    "score_telemetry": SCORE_TELEMETRY_SQL,
    "distribution_shift": DISTRIBUTION_SHIFT_SQL,
    "version_leaderboard": VERSION_LEADERBOARD_SQL,
    "retraining_dataset": RETRAINING_DATASET_SQL,
    "profile_check": PROFILE_CHECK_SQL,
})

DECILE_LIST = "[" + ", ".join(f"{i / 10}" for i in range(11)) + "]"

REFERENCE_PROFILE_BUILD_SQL = FEATURES_SQL + f"""
, tr AS (SELECT series_id, estimated_cost_index AS v FROM splits WHERE split = 'train' AND isfinite(estimated_cost_index)),
st AS (SELECT series_id, count(*) AS n, min(v) AS minimum, max(v) AS maximum, avg(v) AS mean, stddev_pop(v) AS sd,
              list_sort(list_distinct(quantile_cont(v, {DECILE_LIST}))) AS q
       FROM tr GROUP BY series_id HAVING count(*) >= 30),
e AS (SELECT *, CASE WHEN len(q) < 3 THEN [mean - greatest(abs(mean) * 0.01, 1e-6), mean + greatest(abs(mean) * 0.01, 1e-6)]
                     ELSE q[2:-2] END AS edges FROM st),
b AS (SELECT tr.series_id, len(list_filter(e.edges, lambda x: x <= tr.v)) AS bin FROM tr JOIN e USING (series_id)),
c AS (SELECT series_id, bin, count(*) AS cnt FROM b GROUP BY series_id, bin),
spine AS (SELECT series_id, n, unnest(range(0, len(edges) + 1)) AS bin FROM e),
shares AS (SELECT spine.series_id, list(coalesce(c.cnt, 0) / spine.n ORDER BY spine.bin) AS props
           FROM spine LEFT JOIN c ON spine.series_id = c.series_id AND spine.bin = c.bin GROUP BY spine.series_id)
SELECT e.series_id, 'estimated_cost_index' AS feature, n AS training_sample_count, minimum, maximum, mean,
       sd AS standard_deviation, edges AS internal_bin_edges, props AS expected_bin_proportions
FROM e JOIN shares USING (series_id)
"""

CHAMPION_PROFILE = """
champion AS (SELECT DISTINCT registered_model, version, production_test_mae FROM model_versions WHERE alias = 'champion'),
profile AS (SELECT DISTINCT ON (d.registered_model, d.model_version, d.feature) d.* FROM drift_profiles d
            JOIN champion c ON d.registered_model = c.registered_model AND d.model_version = c.version
            WHERE d.feature = 'estimated_cost_index'),
vals AS (""" + CLEAN_FEATURE_VALUES_SQL + """),
binned AS (SELECT v.series_id, len(list_filter(p.internal_bin_edges, lambda e: e <= v.value)) AS bin
           FROM vals v, profile p),
counts AS (SELECT series_id, bin, count(*) AS row_count FROM binned GROUP BY series_id, bin),
totals AS (SELECT series_id, count(*) AS n FROM vals GROUP BY series_id),
spine AS (SELECT t.series_id, t.n, u.bin, u.expected_share
          FROM totals t, profile p,
          LATERAL (SELECT generate_subscripts(p.expected_bin_proportions, 1) - 1 AS bin,
                          unnest(p.expected_bin_proportions) AS expected_share) u),
psi_bins AS (
  SELECT s.series_id, CAST(s.bin AS INTEGER) AS bin, coalesce(c.row_count, 0) AS row_count, s.expected_share,
         coalesce(c.row_count, 0) / s.n AS actual_share,
         (greatest(coalesce(c.row_count, 0) / s.n, 1e-6) - greatest(s.expected_share, 1e-6))
           * ln(greatest(coalesce(c.row_count, 0) / s.n, 1e-6) / greatest(s.expected_share, 1e-6)) AS term
  FROM spine s LEFT JOIN counts c ON s.series_id = c.series_id AND s.bin = c.bin)
"""

PSI_BINS_SQL = "WITH " + CHAMPION_PROFILE + "SELECT * FROM psi_bins"

DRIFT_BODY = CHAMPION_PROFILE + """,
series AS (SELECT DISTINCT series_id FROM prediction_log),
psi AS (SELECT series_id, sum(term) AS psi, any_value(n) AS n FROM psi_bins JOIN totals USING (series_id)
        GROUP BY series_id),
drift AS (
  SELECT s.series_id, coalesce(psi.n, 0) AS sample_count,
         CASE WHEN coalesce(psi.n, 0) >= p.minimum_production_samples THEN psi.psi END AS psi,
         CASE WHEN coalesce(psi.n, 0) < p.minimum_production_samples THEN 'insufficient_data'
              WHEN psi.psi < p.moderate THEN 'stable' WHEN psi.psi < p.significant THEN 'moderate'
              ELSE 'significant' END AS status
  FROM series s LEFT JOIN psi USING (series_id), profile p),
completed AS (SELECT * FROM (""" + RECENT_COMPLETED_SQL + """)
              WHERE isfinite(predicted_next_hour_cost) AND isfinite(actual_next_hour_cost)),
perf_stats AS (
  SELECT series_id, count(*) AS n, avg(abs(actual_next_hour_cost - predicted_next_hour_cost)) AS mae,
    sqrt(avg((actual_next_hour_cost - predicted_next_hour_cost) ^ 2)) AS rmse,
    avg(actual_next_hour_cost - predicted_next_hour_cost) AS bias,
    avg(abs(actual_next_hour_cost - predicted_next_hour_cost) / abs(actual_next_hour_cost) * 100)
      FILTER (WHERE actual_next_hour_cost <> 0) AS mape
  FROM completed GROUP BY series_id),
performance AS (
  SELECT s.series_id, coalesce(ps.n, 0) AS sample_count, ps.mae, ps.rmse, ps.bias, ps.mape,
         c.production_test_mae AS baseline_mae, 1.2 * c.production_test_mae AS limit_mae,
         (ps.mae - c.production_test_mae) / c.production_test_mae * 100 AS degradation_pct,
         CASE WHEN coalesce(ps.n, 0) < 30 THEN 'insufficient_data' WHEN ps.mae > 1.2 * c.production_test_mae
              THEN 'degraded' ELSE 'stable' END AS status
  FROM series s LEFT JOIN perf_stats ps USING (series_id), champion c)
"""

DRIFT_REPORT_SQL = "WITH " + DRIFT_BODY + """
SELECT series_id, sample_count, psi, status, status IN ('moderate', 'significant') AS drift_detected,
       status = 'significant' AS retraining_recommended FROM drift
"""

PERFORMANCE_REPORT_SQL = "WITH " + DRIFT_BODY + "SELECT * FROM performance"

RETRAINING_DECISION_SQL = "WITH " + DRIFT_BODY + """
, j AS (SELECT coalesce(d.series_id, p.series_id) AS series_id, coalesce(d.status, 'unavailable') AS ds,
               coalesce(p.status, 'unavailable') AS ps
        FROM drift d FULL OUTER JOIN performance p USING (series_id))
SELECT series_id, ds AS drift_status, ps AS performance_status,
  CASE WHEN ds = 'significant' OR ps = 'degraded' THEN 'trigger_retraining' WHEN ds = 'moderate' THEN 'monitor_closely'
       WHEN ds IN ('unavailable', 'insufficient_data') AND ps IN ('unavailable', 'insufficient_data') THEN 'wait_for_data'
       ELSE 'no_retraining' END AS decision,
  CASE WHEN ds = 'significant' OR ps = 'degraded' THEN
         list_filter([CASE WHEN ds = 'significant' THEN 'drift_significant' END,
                      CASE WHEN ps = 'degraded' THEN 'performance_degraded' END], lambda x: x IS NOT NULL)
       WHEN ds = 'moderate' THEN ['drift_moderate'] ELSE [] END AS reasons
FROM j
"""

NONFINITE_MARKED = ("regexp_replace(payload, ':\\s*(-?Infinity|NaN)\\s*([,}])', ': \"__nonfinite__\\1\"\\2', 'g')")


def request_checks_sql(minimum: str, maximum: str | None, prefixed: bool) -> str:
    name = "estimated_cost_index"

    def tag(e: str) -> str:
        return f"'{e}:{name}'" if prefixed else f"'{e}'"

    over = f" OR v > {maximum}" if maximum else ""
    range_error = "out_of_range" if prefixed else "below_minimum"
    return f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
m AS (SELECT *, {NONFINITE_MARKED} AS p2 FROM r),
t0 AS (SELECT *, coalesce(json_valid(p2), false) AS parses FROM m),
t1 AS (SELECT *, CASE WHEN parses THEN p2 ELSE '[]' END AS p3 FROM t0),
t AS (SELECT *, parses AND json_type(p3) = 'OBJECT' AS ok FROM t1),
t2 AS (SELECT *, CASE WHEN ok THEN p3 ELSE '{{}}' END AS p4 FROM t),
k AS (SELECT *, json_keys(p4) AS keys, json_type(p4, '$.{name}') AS jt,
             json_extract_string(p4, '$.{name}') AS js FROM t2),
v AS (SELECT *, jt IS NOT NULL AS present,
             jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (jt = 'VARCHAR' AND js LIKE '__nonfinite__%') AS numeric,
             CASE WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(js AS DOUBLE)
                  WHEN jt = 'VARCHAR' AND js LIKE '__nonfinite__%' THEN CAST(replace(js, '__nonfinite__', '') AS DOUBLE)
             END AS v FROM k),
e AS (SELECT *, CASE WHEN NOT ok THEN ['invalid_payload']
                     WHEN NOT present THEN [{tag('missing')}] WHEN NOT numeric THEN [{tag('non_numeric')}]
                     WHEN NOT isfinite(v) THEN [{tag('non_finite')}] WHEN v < {minimum}{over} THEN [{tag(range_error)}]
                     ELSE [] END AS errors,
             CASE WHEN ok THEN list_transform(list_sort(list_filter(keys, lambda x: x <> '{name}')),
                                              lambda x: 'unexpected:' || x) ELSE [] END AS warnings
      FROM v)
"""


VALIDATE_REQUEST_FEATURES_SQL = request_checks_sql("0", "100", True) + """
SELECT request_id, len(errors) = 0 AS passed,
       CAST(ok AS INTEGER) AS checked_feature_count, errors, warnings
FROM e
"""

SCORE_REQUESTS_BATCH_SQL = request_checks_sql("0", None, False) + """
, champion AS (SELECT DISTINCT registered_model, alias, version, forecast_horizon FROM model_versions WHERE alias = 'champion')
SELECT request_id, series_id, submitted_at, CASE WHEN ok AND isfinite(v) THEN v END AS estimated_cost_index,
       len(errors) = 0 AS passed, errors, warnings,
       CASE WHEN len(errors) = 0 AND isfinite(v) AND v >= 0 THEN v END AS predicted_next_hour_cost,
       champion.registered_model, champion.alias, champion.version, '1_hour' AS forecast_horizon,
       CASE WHEN len(errors) = 0 THEN 'awaiting_actual' ELSE 'rejected' END AS status
FROM e, champion
"""

STREAM_ACTUALS_SQL = ATTACH_ACTUALS_SQL.replace(
    "arg_max_null(prediction.predicted_next_hour_cost,",
    "arg_max_null(struct_pack(p := prediction.predicted_next_hour_cost, t := prediction_timestamp_utc),").replace(
    "           FILTER (WHERE status = 'awaiting_actual') AS newest_pred",
    "           FILTER (WHERE status = 'awaiting_actual') AS newest").replace(
    "         p.newest_pred\n", "         p.newest.p AS newest_pred, p.newest.t AS pred_time\n").replace(
    "FROM o\n", "FROM o WHERE outcome = 'applied' AND received_timestamp_utc <= pred_time + INTERVAL 48 HOUR\n")

ORACLE_SQL.update({
    "reference_profile_build": REFERENCE_PROFILE_BUILD_SQL,
    "psi_bins": PSI_BINS_SQL,
    "drift_report": DRIFT_REPORT_SQL,
    "performance_report": PERFORMANCE_REPORT_SQL,
    "retraining_decision": RETRAINING_DECISION_SQL,
    "validate_request_features": VALIDATE_REQUEST_FEATURES_SQL,
    "score_requests_batch": SCORE_REQUESTS_BATCH_SQL,
})

FLEET_BODY = f"""
WITH buckets AS ({VM_BUCKETS_SQL}),
fleet AS (
  SELECT trace_set, bucket_start, avg(cpu_usage_pct) AS cpu_mean, avg(mem_usage_kb) / (1024.0 * 1024.0) AS memory_mean_gb,
         avg(disk_activity_kbps) AS disk_activity_kbps, avg(network_activity_kbps) AS network_activity_kbps,
         count(*) FILTER (WHERE active) AS active_vms
  FROM buckets GROUP BY trace_set, bucket_start),
scaled AS (
  SELECT *, """ + " + ".join(
    f"""{w} * (CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER t = min({c}) OVER t THEN 0.0
              ELSE ({c} - min({c}) OVER t) / (max({c}) OVER t - min({c}) OVER t) END)"""
    for w, c in [("0.40", "cpu_mean"), ("0.30", "memory_mean_gb"), ("0.15", "disk_activity_kbps"),
                 ("0.15", "network_activity_kbps")]) + """ AS resource_cost_index
  FROM fleet WINDOW t AS (PARTITION BY trace_set)),
fleet_index AS (
  SELECT *, CASE WHEN max(resource_cost_index) OVER t = min(resource_cost_index) OVER t THEN NULL
                 ELSE 100 * (resource_cost_index - min(resource_cost_index) OVER t)
                      / (max(resource_cost_index) OVER t - min(resource_cost_index) OVER t) END AS estimated_cost_index
  FROM scaled WINDOW t AS (PARTITION BY trace_set))
"""

FLEET_COST_INDEX_5MIN_SQL = FLEET_BODY + """
SELECT trace_set, bucket_start, cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
       resource_cost_index, estimated_cost_index FROM fleet_index
"""

TELEMETRY_HOURLY_SIGNAL_SQL = FLEET_BODY + """
, hourly AS (
  SELECT trace_set, time_bucket(INTERVAL 1 HOUR, bucket_start) AS time_bucket, avg(cpu_mean) AS cpu_mean,
         avg(memory_mean_gb) AS memory_mean_gb, avg(disk_activity_kbps) AS disk_activity_kbps,
         avg(network_activity_kbps) AS network_activity_kbps, avg(CAST(active_vms AS DOUBLE)) AS active_vms,
         avg(resource_cost_index) AS resource_cost_index, avg(estimated_cost_index) AS estimated_cost_index
  FROM fleet_index GROUP BY 1, 2),
bounds AS (SELECT trace_set, min(time_bucket) AS lo, max(time_bucket) AS hi FROM hourly GROUP BY trace_set),
spine AS (SELECT trace_set, lo, hi, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time_bucket FROM bounds)
SELECT s.trace_set, s.time_bucket, h.cpu_mean, h.memory_mean_gb, h.disk_activity_kbps, h.network_activity_kbps,
       h.active_vms, h.resource_cost_index, h.estimated_cost_index
FROM spine s LEFT JOIN hourly h ON s.trace_set = h.trace_set AND s.time_bucket = h.time_bucket
WHERE s.time_bucket <> s.lo AND s.time_bucket <> s.hi
"""

VM_FEATURES_BODY = f"""
WITH summary AS ({VM_SUMMARY_SQL}),
f AS (
  SELECT vm_id, (epoch_us(end_time) - epoch_us(start_time)) / 3600000000.0 AS span_hours, cpu_max - cpu_mean AS burst_gap,
         disk_read_mean_kbps + disk_write_mean_kbps AS disk_total,
         network_received_mean_kbps + network_transmitted_mean_kbps AS network_total,
         disk_read_mean_kbps + disk_write_mean_kbps + network_received_mean_kbps + network_transmitted_mean_kbps AS io_total,
         cpu_mean / 100 AS cpu_mean_ratio, cpu_max / 100 AS cpu_peak_ratio, memory_mean_gb,
         CASE WHEN disk_read_mean_kbps + disk_write_mean_kbps > 0
              THEN disk_read_mean_kbps / (disk_read_mean_kbps + disk_write_mean_kbps) ELSE 0.0 END AS read_ratio,
         CASE WHEN network_received_mean_kbps + network_transmitted_mean_kbps > 0
              THEN network_received_mean_kbps / (network_received_mean_kbps + network_transmitted_mean_kbps) ELSE 0.0 END
              AS receive_ratio
  FROM summary),
features AS (
  SELECT *, """ + " + ".join(
    f"""{w} * (CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0
              ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END)"""
    for w, c in [("0.40", "cpu_mean_ratio"), ("0.30", "memory_mean_gb"), ("0.15", "read_ratio"),
                 ("0.15", "receive_ratio")]) + """ AS vm_cost_index
  FROM f)
"""

VM_FEATURE_INDEX_SQL = VM_FEATURES_BODY + "SELECT * FROM features"

VM_COST_INDEX_SUMMARY_SQL = VM_FEATURES_BODY + """
SELECT count(vm_cost_index) AS count, min(vm_cost_index) AS min, avg(vm_cost_index) AS mean,
       quantile_cont(vm_cost_index, 0.5) AS median, max(vm_cost_index) AS max, stddev_samp(vm_cost_index) AS std,
       count(*) FILTER (WHERE vm_cost_index < 0.001) AS near_zero_count
FROM features WHERE vm_cost_index IS NOT NULL
"""

COST_HISTOGRAM_SQL = ENRICHED_CHARGES + """
, v AS (SELECT 'linear' AS scale, BilledCost AS x FROM enriched WHERE BilledCost > 0
        UNION ALL SELECT 'log1p' AS scale, ln(1 + BilledCost) AS x FROM enriched WHERE BilledCost > 0),
b AS (SELECT scale, min(x) AS lo, max(x) AS hi FROM v GROUP BY scale),
s AS (SELECT scale, lo, hi, (hi - lo) / 100.0 AS width FROM (SELECT * FROM (VALUES ('linear'), ('log1p')) t(scale)) LEFT JOIN b USING (scale)),
binned AS (SELECT v.scale, CASE WHEN s.hi = s.lo THEN 0 ELSE least(CAST(floor((v.x - s.lo) / s.width) AS INTEGER), 99) END AS bin
           FROM v JOIN s USING (scale)),
counts AS (SELECT scale, bin, count(*) AS n FROM binned GROUP BY scale, bin),
spine AS (SELECT s.*, CAST(unnest(range(0, 100)) AS INTEGER) AS bin FROM s)
SELECT spine.scale, spine.bin, lo + spine.bin * width AS bin_start, lo + (spine.bin + 1) * width AS bin_end,
       coalesce(counts.n, 0) AS row_count
FROM spine LEFT JOIN counts USING (scale, bin)
"""

ORACLE_SQL.update({
    "fleet_cost_index_5min": FLEET_COST_INDEX_5MIN_SQL,
    "telemetry_hourly_signal": TELEMETRY_HOURLY_SIGNAL_SQL,
    "vm_feature_index": VM_FEATURE_INDEX_SQL,
    "vm_cost_index_summary": VM_COST_INDEX_SUMMARY_SQL,
    "cost_histogram": COST_HISTOGRAM_SQL,
})

QUANTILES_0_TO_1 = "[" + ", ".join(f"{i / 10}" for i in range(11)) + "]"

TWO_SAMPLE_CTES = """
, long AS (SELECT series_id, split, f.feature, f.value FROM splits, LATERAL (VALUES """ + ", ".join(
    f"('{m}', {m})" for m in MEASURES) + f""") AS f(feature, value) WHERE split IN ('train', 'test')),
edges AS (SELECT series_id, feature,
                 list_sort(list_distinct(quantile_cont(value, {QUANTILES_0_TO_1}) FILTER (WHERE split = 'train'))) AS e,
                 count(*) FILTER (WHERE split = 'train') AS ne, count(*) FILTER (WHERE split = 'test') AS na
          FROM long GROUP BY series_id, feature),
binned AS (
  SELECT l.series_id, l.feature, l.split,
         CASE WHEN l.value = e[len(e)] THEN len(e) - 2 ELSE len(list_filter(e, lambda x: x <= l.value)) - 1 END AS bin
  FROM long l JOIN edges USING (series_id, feature)
  WHERE len(e) >= 3 AND l.value >= e[1] AND l.value <= e[len(e)]),
counts AS (SELECT series_id, feature, bin, count(*) FILTER (WHERE split = 'train') AS ce,
                  count(*) FILTER (WHERE split = 'test') AS ca FROM binned GROUP BY series_id, feature, bin),
shares AS (SELECT c.series_id, c.feature,
                  CASE WHEN ce / ne = 0 THEN 1e-6 ELSE ce / ne END AS ex, CASE WHEN ca / na = 0 THEN 1e-6 ELSE ca / na END AS ac
           FROM counts c JOIN edges USING (series_id, feature)),
terms AS (SELECT series_id, feature, sum((ac - ex) * ln(ac / ex)) AS psi FROM shares GROUP BY series_id, feature),
two_sample AS (
  SELECT edges.series_id, edges.feature, coalesce(terms.psi, 0.0) AS psi,
         CAST(row_number() OVER (PARTITION BY edges.series_id ORDER BY coalesce(terms.psi, 0.0) DESC, edges.feature)
              AS INTEGER) AS rank
  FROM edges LEFT JOIN terms USING (series_id, feature))
"""

TWO_SAMPLE_PSI_SQL = FEATURES_SQL + TWO_SAMPLE_CTES + "SELECT * FROM two_sample"

MULTI_FEATURE_POLICY_SQL = ROLLING_ERROR_SQL_BODY + TWO_SAMPLE_CTES + """
, b AS (SELECT *, avg(abs_error) OVER (PARTITION BY series_id) AS reference_mae FROM re),
b2 AS (SELECT *, CASE WHEN rolling_mae_24 > 1.2 * reference_mae THEN 1 ELSE 0 END AS breach FROM b),
al AS (SELECT series_id, count(*) FILTER (WHERE alert) AS alerts FROM (
         SELECT *, sum(breach) OVER (PARTITION BY series_id ORDER BY time_bucket
                                     ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 AS alert FROM b2) GROUP BY series_id),
d AS (SELECT series_id, list_sort(list(feature) FILTER (WHERE psi > 0.25)) AS drifted FROM two_sample GROUP BY series_id)
SELECT d.series_id, CAST(len(coalesce(drifted, [])) AS INTEGER) AS drifted_feature_count,
       coalesce(drifted, []) AS drifted_features, coalesce(al.alerts > 0, false) AS degradation_alert,
       len(coalesce(drifted, [])) > 0 OR coalesce(al.alerts > 0, false) AS trigger
FROM d LEFT JOIN al USING (series_id)
"""

ORACLE_SQL.update({
    "two_sample_psi": TWO_SAMPLE_PSI_SQL,
    "multi_feature_policy": MULTI_FEATURE_POLICY_SQL,
})

DAILY_PROVIDER_COST_SQL = f"""
WITH h AS ({COST_HISTORY_INGEST_SQL})
SELECT CAST(time_bucket AS DATE) AS usage_date, upper(trim(provider)) AS provider_name, service,
       sum(cost_usd) AS net_cost_usd, coalesce(sum(cost_usd) FILTER (WHERE cost_usd > 0), 0) AS positive_cost_usd,
       count(*) AS row_count
FROM h GROUP BY 1, 2, 3
"""

ORACLE_SQL["daily_provider_cost"] = DAILY_PROVIDER_COST_SQL

#: Cost columns of a group of enriched charges.
COST_SUMS = """count(*) AS row_count, coalesce(sum(BilledCost), 0) AS net_cost,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0) AS positive_cost"""

RESOURCE_COST_REPORT_SQL = ENRICHED_CHARGES + f""", named AS (
  SELECT 'resource_type' AS level, ResourceType AS name, BilledCost FROM enriched
  UNION ALL SELECT 'resource', ResourceId, BilledCost FROM enriched
)
SELECT level, name, {COST_SUMS}, coalesce(sum(BilledCost) FILTER (WHERE BilledCost < 0), 0) AS negative_cost,
       avg(BilledCost) AS mean_cost, median(BilledCost) AS median_cost,
       coalesce(sum(BilledCost), 0) / nullif((SELECT sum(BilledCost) FROM enriched), 0) * 100 AS pct_of_net_total,
       coalesce(sum(BilledCost) FILTER (WHERE BilledCost > 0), 0)
         / nullif((SELECT sum(BilledCost) FROM enriched WHERE BilledCost > 0), 0) * 100 AS pct_of_positive_total
FROM named GROUP BY level, name
"""

TAG_COST_ALLOCATION_SQL = ENRICHED_CHARGES + f""", tagged AS (
  SELECT t.tag, BillingCurrency, BilledCost,
         CASE WHEN json_valid(Tags) AND json_type(Tags) = 'OBJECT' THEN json_extract_string(Tags, '$."' || t.tag || '"') END AS value
  FROM enriched, (VALUES ('cost-center'), ('env'), ('team')) t(tag)
), costs AS (SELECT tag, BillingCurrency, value, {COST_SUMS} FROM tagged GROUP BY ALL)
SELECT *, positive_cost / nullif(sum(positive_cost) OVER (PARTITION BY tag, BillingCurrency), 0) * 100 AS pct_of_positive_total
FROM costs
"""

BILLING_REPORT_RUN_SQL = ENRICHED_CHARGES + """, total AS (
  SELECT coalesce(sum(BilledCost), 0) AS cost, coalesce(sum(BilledCost) FILTER (WHERE ChargeDate IS NOT NULL), 0) AS dated_cost,
         coalesce(min(ChargeDate) = DATE '2026-03-01' AND max(ChargeDate) = DATE '2026-04-30', false) AS expected
  FROM enriched
), tables AS (
  SELECT 'charges' AS report, count(*) AS row_count FROM enriched
  UNION ALL SELECT 'daily', count(DISTINCT ChargeDate) FROM enriched
  UNION ALL SELECT 'service', count(*) FROM (SELECT DISTINCT ServiceName FROM enriched)
  UNION ALL SELECT 'resource_type', count(*) FROM (SELECT DISTINCT ResourceType FROM enriched)
  UNION ALL SELECT 'resource', count(*) FROM (SELECT DISTINCT ResourceId FROM enriched)
)
SELECT report, row_count, CASE report WHEN 'daily' THEN dated_cost ELSE cost END AS net_cost, net_cost AS detail_cost,
       true AS reconciled, expected AS export_as_expected
FROM tables, total
"""

#: Least squares on two inputs from their covariances; collinear inputs share the slope of one.
FITTED_MODEL_SCORING_SQL = FEATURES_SQL.rstrip() + """,
c AS (SELECT series_id, avg(estimated_cost_index) AS m1, avg(cost_lag_1) AS m2, avg(target_next_hour_cost) AS my,
        var_pop(estimated_cost_index) AS v1, var_pop(cost_lag_1) AS v2, covar_pop(estimated_cost_index, cost_lag_1) AS v12,
        covar_pop(estimated_cost_index, target_next_hour_cost) AS c1, covar_pop(cost_lag_1, target_next_hour_cost) AS c2
      FROM splits WHERE split <> 'test' GROUP BY series_id),
d AS (SELECT *, v1 * v2 - v12 * v12 AS det, v1 * v2 - v12 * v12 > 1e-12 * v1 * v2 AS free FROM c),
slopes AS (SELECT *, CASE WHEN free THEN (c1 * v2 - c2 * v12) / det WHEN v1 > 0 THEN c1 / v1 ELSE 0 END AS b1,
                     CASE WHEN free THEN (c2 * v1 - c1 * v12) / det ELSE 0 END AS b2 FROM d),
scored AS (SELECT i.series_id, i.time_bucket, my + b1 * (i.estimated_cost_index - m1) + b2 * (i.cost_lag_1 - m2) AS p
           FROM (""" + INFERENCE_FEATURES_SQL + """) i JOIN slopes USING (series_id))
SELECT series_id, time_bucket, time_bucket + INTERVAL 1 HOUR AS forecast_for, p AS predicted_next_hour_cost,
       registered_model, version
FROM scored, (SELECT DISTINCT registered_model, version FROM model_versions WHERE version = '3')
WHERE isfinite(p) AND p >= 0
"""

#: The log after the arrived actuals: each applied one completes the newest awaiting row of its id.
COMPLETED_LOG = """ranked_log AS (
  SELECT *, row_number() OVER (PARTITION BY prediction_id, status ORDER BY prediction_timestamp_utc DESC NULLS LAST) AS turn FROM prediction_log),
merged_log AS (
  SELECT l.* EXCLUDE (turn, status, actual), o.outcome IS NOT NULL AS completed_now,
         CASE WHEN o.outcome IS NOT NULL THEN 'completed' ELSE l.status END AS status,
         CASE WHEN o.outcome IS NOT NULL THEN struct_pack(
                actual_next_hour_cost := o.actual_next_hour_cost, absolute_error := o.absolute_error,
                received_timestamp_utc := o.received_timestamp_utc) ELSE l.actual END AS actual
  FROM ranked_log l LEFT JOIN (SELECT * FROM (""" + ATTACH_ACTUALS_SQL + """) WHERE outcome = 'applied') o
    ON l.prediction_id = o.prediction_id AND l.status = 'awaiting_actual' AND l.turn = 1),
"""

NIGHTLY_MONITORING_SQL = ("WITH " + COMPLETED_LOG + DRIFT_BODY.replace("FROM prediction_log", "FROM merged_log") + """
, decisions AS (""" + RETRAINING_DECISION_SQL.replace("FROM prediction_log", "FROM merged_log").replace("WITH ", "WITH " + COMPLETED_LOG, 1) + """)
SELECT r.series_id, (SELECT count(*) FROM merged_log m WHERE m.series_id = r.series_id AND m.completed_now) AS completed_now,
       p.sample_count, p.mae, p.degradation_pct, d.psi, r.drift_status, r.performance_status, r.decision, r.reasons
FROM decisions r JOIN performance p USING (series_id) JOIN drift d USING (series_id)
""")

RESOURCE_TURNOVER_SQL = ENRICHED_CHARGES + """, days AS (
  SELECT DISTINCT ServiceName, ResourceId, ChargeDate FROM enriched WHERE ChargeDate IS NOT NULL AND ResourceId IS NOT NULL),
seen AS (SELECT ServiceName, ResourceId, ChargeDate, true AS today, false AS before FROM days
         UNION ALL SELECT ServiceName, ResourceId, ChargeDate + 1, false, true FROM days),
each AS (SELECT ServiceName, ResourceId, ChargeDate, bool_or(today) AS today, bool_or(before) AS before FROM seen GROUP BY ALL)
SELECT ServiceName, ChargeDate, count(*) FILTER (WHERE today AND NOT before) AS new_resources,
       count(*) FILTER (WHERE today AND before) AS kept_resources, count(*) FILTER (WHERE before AND NOT today) AS gone_resources
FROM each WHERE ChargeDate <= (SELECT max(ChargeDate) FROM enriched) GROUP BY ServiceName, ChargeDate
"""

SPEND_CHANGE_DRIVERS_SQL = ENRICHED_CHARGES + """, months AS (
  SELECT BillingCurrency, ServiceName, ResourceId, BilledCost, month(ChargeDate) = 4 AS late
  FROM enriched WHERE ChargeDate BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'),
life AS (SELECT BillingCurrency, ResourceId, bool_and(late) AS is_new, bool_and(NOT late) AS gone FROM months GROUP BY ALL),
named AS (SELECT m.*, CASE WHEN m.ResourceId IS NULL THEN 'no_resource' WHEN is_new THEN 'new' WHEN gone THEN 'gone' ELSE 'kept' END AS driver
          FROM months m LEFT JOIN life USING (BillingCurrency, ResourceId))
SELECT BillingCurrency, ServiceName, driver, count(DISTINCT ResourceId) AS resources,
       coalesce(sum(BilledCost) FILTER (WHERE NOT late), 0) AS cost_before, coalesce(sum(BilledCost) FILTER (WHERE late), 0) AS cost_after,
       coalesce(sum(BilledCost) FILTER (WHERE late), 0) - coalesce(sum(BilledCost) FILTER (WHERE NOT late), 0) AS change
FROM named GROUP BY BillingCurrency, ServiceName, driver
"""

ORACLE_SQL |= {
    "resource_cost_report": RESOURCE_COST_REPORT_SQL,
    "tag_cost_allocation": TAG_COST_ALLOCATION_SQL,
    "billing_report_run": BILLING_REPORT_RUN_SQL,
    "resource_turnover": RESOURCE_TURNOVER_SQL,
    "spend_change_drivers": SPEND_CHANGE_DRIVERS_SQL,
    "fitted_model_scoring": FITTED_MODEL_SCORING_SQL,
    "nightly_monitoring": NIGHTLY_MONITORING_SQL,
}

VM_HEADROOM_SQL = """
WITH s AS (
  SELECT trace_set, vm_id, CASE WHEN isfinite(cpu_cores) THEN cpu_cores END AS cores, CASE WHEN isfinite(cpu_usage_pct) THEN cpu_usage_pct END AS cpu,
         CASE WHEN isfinite(mem_capacity_kb) THEN mem_capacity_kb / 1024.0 ^ 2 END AS capacity,
         CASE WHEN isfinite(mem_usage_kb) THEN mem_usage_kb / 1024.0 ^ 2 END AS memory
  FROM vm_samples WHERE timestamp_ms IS NOT NULL)
SELECT trace_set, vm_id, count(*) AS samples, max(cores) AS cpu_cores, quantile_cont(cpu, 0.95) AS cpu_p95_pct, max(capacity) AS memory_capacity_gb,
       quantile_cont(memory, 0.95) AS memory_p95_gb, max(cores) * (1 - quantile_cont(cpu, 0.95) / 100) AS spare_cores,
       max(capacity) - quantile_cont(memory, 0.95) AS spare_memory_gb
FROM s GROUP BY trace_set, vm_id
"""

PROVIDER_SPEND_FORECAST_SQL = f"""
WITH h AS ({COST_HISTORY_INGEST_SQL}),
sums AS (SELECT upper(trim(provider)) AS provider, time_bucket(INTERVAL 1 HOUR, time_bucket) AS t, sum(cost_usd) AS c FROM h GROUP BY 1, 2),
spine AS (SELECT provider, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM sums GROUP BY provider),
hourly AS (SELECT s.provider, s.t, coalesce(c, 0) AS c, isfinite(coalesce(c, 0)) AND coalesce(c, 0) >= 0 AS usable
           FROM spine s LEFT JOIN sums u ON s.provider IS NOT DISTINCT FROM u.provider AND s.t = u.t),
pairs AS (SELECT *, CASE WHEN usable AND lead(usable) OVER w THEN lead(c) OVER w - c END AS err FROM hourly WINDOW w AS (PARTITION BY provider ORDER BY t)),
stats AS (SELECT provider, count(*) AS hours, count(*) FILTER (WHERE usable) AS forecasts, count(err) AS scored, avg(abs(err)) AS mae,
                 sqrt(avg(err ^ 2)) AS rmse, avg(err) AS bias, max(t) + INTERVAL 1 HOUR AS next_hour,
                 arg_max_null(CASE WHEN usable THEN c END, t) AS next_hour_forecast, avg(c) FILTER (WHERE isfinite(c)) AS mean,
                 stddev_pop(c) FILTER (WHERE isfinite(c)) AS std, max(c) FILTER (WHERE isfinite(c)) AS peak
          FROM pairs GROUP BY provider),
z AS (SELECT *, CASE WHEN std = 0 THEN 0 ELSE abs(peak - mean) / std END AS z, peak / greatest(mean, 1e-9) AS ratio FROM stats)
SELECT provider, hours, forecasts, scored, mae, rmse, bias, next_hour, next_hour_forecast,
       CASE WHEN peak IS NULL THEN 'none' WHEN z < 3 AND ratio < 2.5 THEN 'normal' WHEN z >= 6 OR ratio >= 5 THEN 'critical'
            WHEN z >= 4 OR ratio >= 3 THEN 'high' ELSE 'moderate' END AS severity
FROM z
"""

#: Every day's fit from all rows known before it; collinear inputs share the slope of one.
NIGHTLY_REFIT_BACKTEST_SQL = FEATURES_SQL.rstrip() + """,
hours AS (SELECT series_id, time_bucket AS t, estimated_cost_index AS x1, cost_lag_1 AS x2, target_next_hour_cost AS y, CAST(time_bucket AS DATE) AS day FROM features),
forecast_days AS (SELECT DISTINCT series_id, day FROM hours),
moments AS (SELECT d.series_id, d.day, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v1, var_pop(x2) AS v2,
             covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2
      FROM forecast_days d JOIN hours h ON h.series_id = d.series_id AND h.t + INTERVAL 1 HOUR < d.day GROUP BY ALL HAVING count(*) >= 200),
slopes AS (SELECT *, v1 * v2 - v12 * v12 > 1e-12 * v1 * v2 AS free,
                  CASE WHEN free THEN (c1 * v2 - c2 * v12) / (v1 * v2 - v12 * v12) WHEN v1 > 0 THEN c1 / v1 ELSE 0 END AS b1,
                  CASE WHEN free THEN (c2 * v1 - c1 * v12) / (v1 * v2 - v12 * v12) ELSE 0 END AS b2 FROM moments),
forecast AS (SELECT h.*, my + b1 * (x1 - m1) + b2 * (x2 - m2) AS p FROM hours h JOIN slopes USING (series_id, day)),
errors AS (SELECT series_id, count(DISTINCT day) AS days, count(*) AS forecasts, avg(abs(y - x1)) AS champion_mae, avg(abs(y - p)) AS challenger_mae,
             count(*) FILTER (WHERE NOT (isfinite(p) AND p >= 0)) AS refused FROM forecast GROUP BY series_id)
SELECT series_id, days, forecasts, champion_mae, challenger_mae, (champion_mae - challenger_mae) / nullif(champion_mae, 0) * 100 AS improvement_pct, refused,
       CASE WHEN refused > 0 THEN 'reject_candidate' WHEN champion_mae <= 0 THEN 'invalid' WHEN forecasts < 30 THEN 'insufficient_data'
            WHEN challenger_mae < champion_mae AND improvement_pct >= 2 THEN 'promote_candidate' ELSE 'reject_candidate' END AS decision
FROM errors
"""

COLLECT_ACTUALS_SQL = """
WITH awaiting AS (
  SELECT DISTINCT ON (prediction_id) prediction_id, series_id, prediction.predicted_next_hour_cost AS p,
         time_bucket(INTERVAL 1 HOUR, prediction_timestamp_utc) + INTERVAL 1 HOUR AS target_hour
  FROM prediction_log WHERE status = 'awaiting_actual' AND regexp_matches(prediction_id, '\\S')
  ORDER BY prediction_id, prediction_timestamp_utc DESC NULLS LAST),
found AS (SELECT a.*, count(DISTINCT h.estimated_cost_index) AS n, min(h.estimated_cost_index) AS v
          FROM awaiting a LEFT JOIN hourly_signals h ON h.series_id = a.series_id AND h.time_bucket = a.target_hour
            AND isfinite(h.estimated_cost_index) AND h.estimated_cost_index >= 0 GROUP BY ALL)
SELECT prediction_id, series_id, target_hour, CASE n WHEN 0 THEN 'missing' WHEN 1 THEN 'collected' ELSE 'conflicting' END AS outcome,
       CASE n WHEN 1 THEN v END AS actual_next_hour_cost, CASE n WHEN 1 THEN abs(p - v) END AS absolute_error
FROM found
"""

#: The monitoring reports over forecasts made from the trace sets' hourly signal.
TELEMETRY_TO_DECISION_SQL = TELEMETRY_HOURLY_SIGNAL_SQL.replace("SELECT s.trace_set", ", signal AS (SELECT s.trace_set", 1) + """),
good AS (SELECT * FROM signal WHERE """ + " AND ".join(f"isfinite({m}) AND {m} >= 0" for m in (
    "cpu_mean", "memory_mean_gb", "disk_activity_kbps", "network_activity_kbps", "active_vms", "resource_cost_index", "estimated_cost_index")) + """),
champion AS (SELECT DISTINCT registered_model, version, production_test_mae AS base FROM model_versions WHERE alias = 'champion'),
profile AS (SELECT DISTINCT ON (d.registered_model) d.* FROM drift_profiles d JOIN champion c
            ON d.registered_model = c.registered_model AND d.model_version = c.version WHERE feature = 'estimated_cost_index'),
forecasts AS (SELECT g.trace_set, g.estimated_cost_index AS p, n.estimated_cost_index AS a,
                     len(list_filter(internal_bin_edges, lambda e: e <= g.estimated_cost_index)) + 1 AS bin
              FROM profile, good g JOIN good b ON b.trace_set = g.trace_set AND b.time_bucket = g.time_bucket - INTERVAL 1 HOUR
              LEFT JOIN signal n ON n.trace_set = g.trace_set AND n.time_bucket = g.time_bucket + INTERVAL 1 HOUR),
sets AS (SELECT t.trace_set, count(f.p) AS forecasts, count(f.a) AS sample_count, avg(abs(f.a - f.p)) AS mae
         FROM (SELECT DISTINCT trace_set FROM signal) t LEFT JOIN forecasts f USING (trace_set) GROUP BY t.trace_set),
bins AS (SELECT trace_set, forecasts, unnest(expected_bin_proportions) AS e, generate_subscripts(expected_bin_proportions, 1) AS bin FROM sets, profile),
shares AS (SELECT b.trace_set, greatest(b.e, 1e-6) AS e, greatest(count(f.p) / b.forecasts, 1e-6) AS s
           FROM bins b LEFT JOIN forecasts f ON f.trace_set = b.trace_set AND f.bin = b.bin GROUP BY b.trace_set, b.bin, b.e, b.forecasts),
psi AS (SELECT trace_set, sum((s - e) * ln(s / e)) AS psi FROM shares GROUP BY trace_set),
status AS (
  SELECT t.*, CASE WHEN forecasts >= minimum_production_samples THEN p.psi END AS psi,
         CASE WHEN forecasts < minimum_production_samples THEN 'insufficient_data' WHEN p.psi < moderate THEN 'stable'
              WHEN p.psi < significant THEN 'moderate' ELSE 'significant' END AS drift_status,
         CASE WHEN sample_count < 30 THEN 'insufficient_data' WHEN mae > 1.2 * base THEN 'degraded' ELSE 'stable' END AS performance_status
  FROM sets t LEFT JOIN psi p USING (trace_set), profile, champion)
SELECT *, CASE WHEN drift_status = 'significant' OR performance_status = 'degraded' THEN 'trigger_retraining'
               WHEN drift_status = 'moderate' THEN 'monitor_closely'
               WHEN drift_status = 'insufficient_data' AND performance_status = 'insufficient_data' THEN 'wait_for_data' ELSE 'no_retraining' END AS decision,
       CASE WHEN decision = 'trigger_retraining' THEN list_filter([CASE WHEN drift_status = 'significant' THEN 'drift_significant' END,
                 CASE WHEN performance_status = 'degraded' THEN 'performance_degraded' END], lambda r: r IS NOT NULL)
            WHEN decision = 'monitor_closely' THEN ['drift_moderate'] ELSE [] END AS reasons
FROM status
"""

ORACLE_SQL |= {
    "vm_headroom": VM_HEADROOM_SQL,
    "provider_spend_forecast": PROVIDER_SPEND_FORECAST_SQL,
    "nightly_refit_backtest": NIGHTLY_REFIT_BACKTEST_SQL,
    "collect_actuals": COLLECT_ACTUALS_SQL,
    "telemetry_to_decision": TELEMETRY_TO_DECISION_SQL,
}
