"""Odd inputs with hand-written results: payload tokens, gaps, repeated predictions, empty and zero totals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.operators import billing, drift, predlog
from spendlens.operators import series as ser
from spendlens.operators.fingerprint import fingerprint
from spendlens.sources.files import TRACE_COLUMNS, TRACE_TIME, read_hourly_csv, read_vm_traces
from tests.test_rules import START, ramp


def test_equal_values_of_two_series_have_two_fingerprints(spark):
    both = ramp(spark, 5).unionByName(ramp(spark, 5, series="t"))
    assert len({r.fingerprint for r in fingerprint(both, ["series_id"]).collect()}) == 2


def test_no_features_across_a_gap(spark):
    gap = ramp(spark, 12).where(F.col("cpu_mean") != 15.0)
    hours = [(r.time_bucket - START).seconds // 3600 for r in ser.forecasting_features(gap, validate=False).collect()]
    assert sorted(hours) == [1, 2, 3, 7, 8, 9, 10]


def test_one_actual_completes_one_prediction(spark):
    at = lambda h: dt.datetime(2026, 3, 1, h)
    log = spark.createDataFrame(
        [("a", at(1), "awaiting_actual", (10.0,), None), ("a", at(2), "awaiting_actual", (20.0,), None), ("b", at(1), "completed", (5.0,), None)],
        "prediction_id string, prediction_timestamp_utc timestamp, status string, prediction struct<predicted_next_hour_cost:double>, "
        "actual struct<actual_next_hour_cost:double,absolute_error:double,received_timestamp_utc:timestamp>")
    actuals = spark.createDataFrame([("a", 12.0, at(3))], "prediction_id string, actual_next_hour_cost double, received_timestamp_utc timestamp")
    applied = predlog.attach_actuals(log, actuals).where("outcome = 'applied'")
    done = {(r.prediction_id, r.prediction_timestamp_utc.hour): (r.status, r.actual and r.actual.absolute_error)
            for r in predlog.complete_log(log, applied).collect()}
    assert done == {("a", 1): ("awaiting_actual", None), ("a", 2): ("completed", 8.0), ("b", 1): ("completed", None)}


def test_zero_total_and_empty_table_give_null_shares(spark):
    charges = spark.createDataFrame([("s", 5.0), ("t", -5.0)], "ServiceName string, BilledCost double")
    assert [r.pct_of_net_total for r in billing.cost_by(charges).collect()] == [None, None]
    assert [r.cumulative_pct for r in billing.cost_concentration(charges).collect()] == [None, None]
    assert [r.missing_pct for r in billing.missing_profile(charges.limit(0)).collect()] == [None, None]


def test_short_trace_line_is_kept(spark, tmp_path):
    names = [TRACE_TIME, *TRACE_COLUMNS]
    (tmp_path / "7.csv").write_text(";\t".join(names) + "\n" + ";\t".join(["1000", *"1" * len(TRACE_COLUMNS)]) + "\n1300;\t2\n")
    rows = read_vm_traces(spark, str(tmp_path)).orderBy("timestamp_ms").collect()
    assert [r.timestamp_ms for r in rows] == [1000, 1300] and rows[1][-1] is None


def test_profile_edges_leave_out_the_extremes(spark):
    values = [0.0] * 20 + [float(v) for v in range(1, 21)]  # half of the values equal the minimum
    (row,) = drift.reference_profile(spark.createDataFrame([("s", v) for v in values], "series_id string, v double"), ["series_id"], "v").collect()
    assert row.internal_bin_edges == pytest.approx([0.5, 4.4, 8.3, 12.2, 16.1])
    assert row.expected_bin_proportions == [20 / 40, 4 / 40, 4 / 40, 4 / 40, 4 / 40, 4 / 40]


def test_hourly_csv_by_column_name(spark, tmp_path):
    measures = ser.BASE_MEASURES[::-1]
    line = ",".join(["note, with comma".join('""'), *map(str, range(6)), "oops", "2026-03-01T05:00:00+02:00", "s"])
    (tmp_path / "a.csv").write_text(",".join(["a.note", *measures, "time_bucket", "series_id"]) + "\n" + line + "\n")
    (row,) = read_hourly_csv(spark, str(tmp_path / "a.csv")).collect()
    assert row.time_bucket == dt.datetime(2026, 3, 1, 3) and row["a.note"] == "note, with comma"
    assert [row[m] for m in measures] == [0, 1, 2, 3, 4, 5, None]
    (tmp_path / "b.csv").write_text("series_id,cpu_mean,active_vms\ns,1,2\n")
    with pytest.raises(ValueError, match="time_bucket, memory_mean_gb, disk_activity_kbps, network_activity_kbps, resource_cost_index, estimated"):
        read_hourly_csv(spark, str(tmp_path / "b.csv"))


def test_tags_are_json_objects(spark):
    # Made-up charges.
    tags = [None, "[1]", "no json", '{"env": null}', '{"env": " Prod "}', '{"env": "test", "x": {"env": "no"}}', '{"Env": "test"}']
    rows = [("USD", 1.0, t) for t in tags] + [("EUR", None, '{"env": "test"}'), ("EUR", -2.0, '{"env": "test"}')]
    found = billing.tag_costs(spark.createDataFrame(rows, "BillingCurrency string, BilledCost double, Tags string"), ["env"]).collect()
    assert {(r.BillingCurrency, r.value): (r.row_count, r.net_cost, r.pct_of_positive_total) for r in found} == {
        ("USD", None): (5, 5.0, pytest.approx(500 / 7)), ("USD", " Prod "): (1, 1.0, pytest.approx(100 / 7)),
        ("USD", "test"): (1, 1.0, pytest.approx(100 / 7)), ("EUR", "test"): (2, -2.0, None)}
