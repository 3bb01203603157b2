"""Rule-level cases built in the tests: ramps, splits, validation failures, gates, drift,
spikes, decisions and metrics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spendlens.operators import drift as dr
from spendlens.operators import monitoring as mon
from spendlens.operators import series as ser
from spendlens.sources.tables import SCHEMAS

START = dt.datetime(2026, 1, 1)


def ramp(spark, n, series="s", start=START, step_hours=1, shuffle=False):
    rows = []
    for i in range(n):
        rows.append((series, start + dt.timedelta(hours=i * step_hours), 10.0 + i, 2 + 0.1 * i, 5.0 + 2 * i,
                     3 + 0.5 * i, 20.0 + i, 4 + 1.5 * i, 5.0 + 2 * i))
    if shuffle:
        rows = rows[::2] + rows[1::2]
    return spark.createDataFrame(rows, SCHEMAS["hourly_signals"])


def test_ramp_features(spark):
    out = ser.forecasting_features(ramp(spark, 12)).orderBy("time_bucket").collect()
    assert len(out) == 10
    first = out[0]
    assert first["time_bucket"] == START + dt.timedelta(hours=1)
    assert first["cost_lag_1"] == 5.0
    assert first["target_next_hour_cost"] == 9.0
    assert first["cpu_change"] == 1.0 and first["active_vms_change"] == 1.0


def test_shuffled_ramp_is_accepted_and_faults_fail(spark):
    ok = ser.validate_hourly(ramp(spark, 12, shuffle=True)).collect()[0]
    assert ok["passed"] and ok["failure"] is None
    base = ramp(spark, 12)
    repeated = base.unionByName(base.limit(1))
    assert ser.validate_hourly(repeated).collect()[0]["failure"] == "duplicate_time"
    nan = base.withColumn("cpu_mean", F.when(F.col("cpu_mean") == 12.0, F.lit(float("nan"))).otherwise(F.col("cpu_mean")))
    assert ser.validate_hourly(nan).collect()[0]["failure"] == "non_finite"
    gap = base.filter(F.col("cpu_mean") != 15.0)
    assert ser.validate_hourly(gap).collect()[0]["failure"] == "irregular_step"
    assert ser.validate_hourly(ramp(spark, 2)).collect()[0]["failure"] == "too_few_rows"
    neg = base.withColumn("disk_activity_kbps", F.col("disk_activity_kbps") - 100)
    assert ser.validate_hourly(neg).collect()[0]["failure"] == "negative"


@pytest.mark.parametrize("n,expected", [(100, (70, 15, 15)), (90, (62, 13, 15)), (717, (501, 107, 109))])
def test_split_sizes_use_double_arithmetic(spark, n, expected):
    # n modelling rows come from n + 2 hourly rows.
    feats = ser.forecasting_features(ramp(spark, n + 2))
    counts = {r["split"]: r["count"] for r in ser.chronological_split(feats).groupBy("split").count().collect()}
    assert (counts["train"], counts["validation"], counts["test"]) == expected


def test_inference_pair(spark):
    rows = [("p", dt.datetime(2026, 8, 29, 4), 20.0, 4.0, 10.0, 5.0, 30.0, 22.0, 24.0),
            ("p", dt.datetime(2026, 8, 29, 5), 22.0, 4.2, 12.0, 6.0, 31.0, 23.0, 25.0)]
    df = spark.createDataFrame(rows, SCHEMAS["hourly_signals"])
    out = ser.inference_features(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r["cpu_change"] == 2.0 and r["cost_lag_1"] == 24.0
    assert r["day_of_week"] == 5.0 and r["is_weekend"] == 1.0
    far = spark.createDataFrame([rows[0], ("p", dt.datetime(2026, 8, 29, 7)) + rows[1][2:]], SCHEMAS["hourly_signals"])
    assert ser.inference_features(far).count() == 0
    bad = spark.createDataFrame([rows[0], rows[1][:2] + (-1.0,) + rows[1][3:]], SCHEMAS["hourly_signals"])
    assert ser.inference_features(bad).count() == 0


def test_inference_features_equal_modelling_features_on_shared_rows(spark):
    df = ramp(spark, 30)
    inf = ser.inference_features(df).select("time_bucket", *ser.MODEL_FEATURES)
    model = ser.forecasting_features(df).select("time_bucket", *[F.col(c).cast("double") for c in ser.MODEL_FEATURES])
    assert inf.join(model, "time_bucket", "left_semi").count() == model.count()
    assert model.exceptAll(inf).count() == 0


def test_spike_verdict(spark):
    df = spark.createDataFrame([("s", float(v)) for v in [100, 101, 102, 105, 99, 600]], "series_id string, v double")
    r = mon.spike_verdicts(df, "v", ["series_id"]).collect()[0]
    assert r["flagged"] and r["severity"] == "high"
    assert r["score"] == pytest.approx(2.2360, abs=1e-4)
    empty = spark.createDataFrame([("e", float("nan"))], "series_id string, v double")
    e = mon.spike_verdicts(empty, "v", ["series_id"]).collect()[0]
    assert e["severity"] == "none" and not e["flagged"] and e["score"] == 0.0 and e["mean"] is None


# A made-up profile: nine edges ten apart, a tenth of the values in each bin.
PROFILE = {"internal_bin_edges": [10.0 * i for i in range(1, 10)], "expected_bin_proportions": [0.1] * 10,
           "minimum_production_samples": 30, "moderate": 0.10, "significant": 0.25}


def test_drift_insufficient_stable_and_significant(spark):
    keys = ["series_id"]
    few = spark.createDataFrame([("s", v) for v in [20.0, 24.0, 28.0]], "series_id string, value double")
    r = dr.drift_report(few, few, PROFILE, keys).collect()[0]
    assert r["status"] == "insufficient_data" and r["psi"] is None and not r["drift_detected"]
    edges = PROFILE["internal_bin_edges"]
    mids = [edges[0] - 1] + [(a + b) / 2 for a, b in zip(edges, edges[1:])] + [edges[-1] + 1]
    matched = [("s", mids[i]) for i, share in enumerate(PROFILE["expected_bin_proportions"])
               for _ in range(round(share * 1000))]
    m = spark.createDataFrame(matched, "series_id string, value double")
    assert dr.drift_report(m, m, PROFILE, keys).collect()[0]["status"] == "stable"
    spiked = spark.createDataFrame([("s", 2439.7998)] * 40, "series_id string, value double")
    s = dr.drift_report(spiked, spiked, PROFILE, keys).collect()[0]
    assert s["status"] == "significant" and s["retraining_recommended"]
    # All values in the last bin: nine bins at the floor of 1e-6, one at 1.
    assert s["psi"] == pytest.approx(9 * (1e-6 - 0.1) * math.log(1e-5) + 0.9 * math.log(10), abs=1e-9)


def test_value_on_an_edge_goes_to_the_upper_bin(spark):
    df = spark.createDataFrame([("s", 20.0)], "series_id string, value double")
    bins = dr.psi_bins(df, PROFILE, ["series_id"]).filter("row_count > 0").collect()
    assert [b["bin"] for b in bins] == [2]


@pytest.mark.parametrize("drift,perf,decision,reasons", [
    (None, None, "wait_for_data", []), ("insufficient_data", "insufficient_data", "wait_for_data", []),
    ("stable", "stable", "no_retraining", []), ("moderate", "stable", "monitor_closely", ["drift_moderate"]),
    ("significant", "stable", "trigger_retraining", ["drift_significant"]),
    ("stable", "degraded", "trigger_retraining", ["performance_degraded"]),
    ("significant", "degraded", "trigger_retraining", ["drift_significant", "performance_degraded"])])
def test_retraining_decision(spark, drift, perf, decision, reasons):
    d = spark.createDataFrame([("s", drift)] if drift else [], "series_id string, status string")
    p = spark.createDataFrame([("s", perf)] if perf else [("t", "stable")] if drift is None else [],
                              "series_id string, status string")
    if drift is None and perf is None:
        d = spark.createDataFrame([], "series_id string, status string")
        p = spark.createDataFrame([], "series_id string, status string")
        # With neither report the key list is empty; a key known to only one side is 'unavailable' on the other.
        d = spark.createDataFrame([("s", "unavailable")], "series_id string, status string")
    out = mon.retraining_decision(d, p, ["series_id"]).filter("series_id = 's'").collect()[0]
    assert out["decision"] == decision and list(out["reasons"]) == reasons


def test_performance_report_single_record(spark):
    keys = spark.createDataFrame([("s",)], "series_id string")
    done = spark.createDataFrame([("s", 24.397998, 30.0)],
                                 "series_id string, predicted_next_hour_cost double, actual_next_hour_cost double")
    r = mon.performance_report(keys, done, 7.882846, ["series_id"]).collect()[0]
    assert r["sample_count"] == 1 and r["status"] == "insufficient_data"
    assert r["mae"] == pytest.approx(5.602002)
    with pytest.raises(ValueError):
        mon.performance_report(keys, done, 0.0, ["series_id"])


def test_reference_profile_of_a_constant_series(spark):
    df = spark.createDataFrame([("s", 5.0)] * 40, "series_id string, v double")
    r = dr.reference_profile(df, ["series_id"], "v").collect()[0]
    assert r["internal_bin_edges"] == pytest.approx([4.95, 5.05])
    assert r["expected_bin_proportions"] == pytest.approx([0.0, 1.0, 0.0])
    assert r["standard_deviation"] == 0.0
    assert math.isclose(sum(r["expected_bin_proportions"]), 1.0)
