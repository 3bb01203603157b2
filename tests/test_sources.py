"""Readers and writers on small files written by the tests (made-up rows, odd ones included)."""

import json
import os
import tempfile

import pytest


from spendlens.operators.predlog import frame_parity
from spendlens.sources import files


def tmpdir():
    return tempfile.mkdtemp(prefix="spendlens-src-")


def test_cost_history_csv(spark):
    d = tmpdir()
    with open(f"{d}/history.csv", "w") as fh:
        fh.write("time_bucket,provider,service,cost_usd,extra\n"
                 "2026-03-01T02:00:00Z,AWS,EC2,12.5,x\n2026-03-01 01:00:00,AWS,EC2,10.0,y\n"
                 "not a date,AWS,S3,1.0,z\n2026-03-01T03:00:00+02:00,gcp,,NaN,w\n")
    out = files.read_cost_history_csv(spark, f"{d}/history.csv").orderBy("time_bucket").collect()
    assert [r["cost_usd"] for r in out] == [10.0, 12.5]
    assert out[0].asDict().keys() == {"time_bucket", "provider", "service", "cost_usd"}
    with pytest.raises(Exception):
        files.read_cost_history_csv(spark, f"{d}/absent.csv").collect()


def test_focus_csv_names_absent_columns(spark):
    d = tmpdir()
    with open(f"{d}/focus.csv", "w") as fh:
        fh.write("ChargePeriodStart,ChargePeriodEnd,BilledCost,ServiceName\n"
                 "2026-03-01T00:00:00Z,2026-03-01T01:00:00Z,1.5,VM\n")
    with pytest.raises(ValueError, match="ResourceId, ResourceType, ChargeCategory"):
        files.read_focus_csv(spark, f"{d}/focus.csv")


def test_focus_csv_coerces_and_keeps_rows(spark):
    d = tmpdir()
    with open(f"{d}/focus.csv", "w") as fh:
        fh.write("ChargePeriodStart,ChargePeriodEnd,BilledCost,ServiceName,ResourceId,ResourceType,ChargeCategory\n"
                 "2026-03-01T00:00:00Z,2026-03-01T01:00:00Z, 1.5e0 ,VM,r1,t,Usage\n"
                 "31/03/2026 10:00,2026-03-01T01:00:00Z,#VALUE!,VM,r1,t,Usage\n"
                 "2026-03-02T00:00:00Z,2026-03-01T00:00:00Z,-2,VM,,t,Credit\n")
    rows = files.read_focus_csv(spark, f"{d}/focus.csv").orderBy("BilledCost").collect()
    assert len(rows) == 3
    assert [r["BilledCost"] for r in rows] == [None, -2.0, 1.5]
    assert rows[1]["InvertedPeriod"] is True and rows[1]["ChargePeriodDurationSeconds"] == -86400
    assert rows[0]["ChargeDate"] is None


def test_vm_traces_round_trip(spark):
    d = tmpdir()
    header = ["Timestamp [ms]"] + list(files.TRACE_COLUMNS)
    data = {7: [(1773632700, 4, 10400, 1230.0, 11.8, 4194304, 2629057, 3.7, 16.2, 2.3, 24.2),
                (1773633000, 4, 10400, 808.2, 7.7, 4194304, 2685025, 18.6, 21.3, 19.8, 55.5)],
            12: [(1773632701, 2, 5200, 0.0, 0.0, 2097152, 100000, 0.0, 0.0, 0.0, 0.0),
                 ("bad", 2, 5200, 0.0, 0.0, 2097152, 100000, 0.0, 0.0, 0.0, 0.0)]}
    for vm, rows in data.items():
        with open(f"{d}/{vm}.csv", "w") as fh:
            fh.write(";\t".join(f" {h} " for h in header) + "\n")
            for r in rows:
                fh.write(";\t".join(str(x) for x in r) + "\n")
    out = files.read_vm_traces(spark, d, "pool-x").orderBy("vm_id", "timestamp_ms").collect()
    assert [(r["vm_id"], r["timestamp_ms"]) for r in out] == [(7, 1773632700), (7, 1773633000), (12, 1773632701)]
    assert out[0]["cpu_usage_pct"] == 11.8 and out[0]["net_tx_kbps"] == 24.2 and out[0]["trace_set"] == "pool-x"


def test_profile_json_round_trip(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/drift_profiles.parquet")
    d = tmpdir()
    files.write_profiles(stored, f"{d}/profiles")
    back = files.read_profiles(spark, f"{d}/profiles")
    cols = stored.columns
    assert back.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    assert stored.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_pretty_printed_profile_document(spark):
    d = tmpdir()
    doc = {"schema_version": "1.0", "registered_model": "m", "model_version": "1", "minimum_production_samples": 30,
           "psi_thresholds": {"moderate": 0.1, "significant": 0.25},
           "features": {"estimated_cost_index": {"dtype": "float64", "training_sample_count": 501, "minimum": 1.0,
                                                 "maximum": 90.0, "mean": 41.0, "standard_deviation": 19.0,
                                                 "internal_bin_edges": [10.0, 20.0],
                                                 "expected_bin_proportions": [0.3, 0.4, 0.3]}}}
    with open(f"{d}/profile.json", "w") as fh:
        json.dump(doc, fh, indent=2)
    rows = files.read_profiles(spark, f"{d}/profile.json").collect()
    assert len(rows) == 1 and rows[0]["internal_bin_edges"] == [10.0, 20.0] and rows[0]["moderate"] == 0.1
    broken = dict(doc)
    del broken["psi_thresholds"]
    os.makedirs(f"{d}/broken")
    with open(f"{d}/broken/profile.json", "w") as fh:
        json.dump(broken, fh, indent=2)
    with pytest.raises(ValueError, match="psi_thresholds"):
        files.read_profiles(spark, f"{d}/broken")


def test_frame_parity(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None)], "k int, predicted_next_hour_cost double")
    b = spark.createDataFrame([(1, 10.0 + 1e-9), (2, 20.5), (4, 1.0), (3, None)], "k int, predicted_next_hour_cost double")
    r = frame_parity(a, b, ["k"]).collect()[0]
    assert (r["compared_rows"], r["mismatched_rows"], r["only_in_a"], r["only_in_b"]) == (3, 1, 0, 1)
    assert r["max_abs_diff"] == pytest.approx(0.5) and not r["parity"]
    assert frame_parity(a, a, ["k"]).collect()[0]["parity"]



def test_filter_charges(spark):
    import datetime as dt

    from spendlens.operators.billing import filter_charges
    d1, d2 = dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    rows = spark.createDataFrame([("Usage", 1.0, d1), ("usage", -1.0, d1), (None, 2.0, d2), ("Credit", -3.0, d2)],
                                 "ChargeCategory string, BilledCost double, ChargeDate date")
    assert filter_charges(rows, non_usage_only=True).count() == 3
    assert filter_charges(rows, sign="negative").count() == 2
    assert filter_charges(rows, non_usage_only=True, sign="positive", day="2026-04-01").count() == 1
    with pytest.raises(ValueError):
        filter_charges(rows, sign="zero")
