"""Actual costs merged into the prediction log by appended changes, and linear models saved per series."""

import datetime as dt

import numpy as np
import pytest
from spendlens.operators.linear import fit_linear
from spendlens.plans.predictions import current_log, merge_outcomes, record_actuals
from spendlens.sources.tables import SCHEMAS

HOUR = lambda h, day=1: dt.datetime(2026, 3, day, h)


def log_of(spark, rows):
    """Made-up log rows from (id, hour, status, predicted)."""
    full = [(i, "s", HOUR(h), {}, (True, [], []), (p,), (None, None, None), ("m", None, "1"), status) for i, h, status, p in rows]
    return spark.createDataFrame(full, SCHEMAS["prediction_log"])


def test_runs_see_earlier_completions(spark, tmp_path):
    log = log_of(spark, [("a", 1, "awaiting_actual", 10.0), ("a", 2, "awaiting_actual", 20.0), ("b", 1, "awaiting_actual", 5.0),
                         ("c", 1, "completed", 1.0)])
    store = f"{tmp_path}/store"
    runs = [[("a", 21.0, HOUR(3)), ("b", -1.0, HOUR(3)), ("c", 1.0, HOUR(3)), ("x", 1.0, HOUR(3))]]
    runs.append(runs[0])  # a rerun
    runs.append([*runs[0], ("a", 9.0, HOUR(5)), ("b", 7.0, HOUR(1, day=2)), ("b", 7.0, HOUR(1, day=2))])
    outcomes = []
    for n, actuals in enumerate(runs):
        found = record_actuals(log, spark.createDataFrame(actuals, SCHEMAS["actual_costs"]), store, f"{tmp_path}/run{n}").collect()
        outcomes.append(sorted((r.prediction_id, r.outcome, r.absolute_error) for r in found))
    assert outcomes == [
        [("a", "applied", 1.0), ("b", "invalid_actual", None), ("c", "not_awaiting", None), ("x", "unknown_id", None)], [],
        [("a", "duplicate", None), ("b", "applied", 2.0), ("b", "duplicate", None)]]
    merge_outcomes(spark, store, f"{tmp_path}/merged")
    for place in (store, f"{tmp_path}/merged"):
        state = {(r.prediction_id, r.prediction_timestamp_utc.hour): (r.status, r.actual.actual_next_hour_cost) for r in current_log(log, place).collect()}
        assert state == {("a", 1): ("awaiting_actual", None), ("a", 2): ("completed", 21.0), ("b", 1): ("completed", 7.0),
                         ("c", 1): ("completed", None)}


def test_fits_equal_least_squares(spark):
    rng = np.random.default_rng(1)
    rows = []
    for series in ("p", "q"):
        x = rng.uniform(0, 100, size=(80, 3))
        rows += [(series, *map(float, r), float(3 + r @ [0.5, -2, 1] + e)) for r, e in zip(x, rng.normal(size=80))]
    rows += [("constant", 4.0, 4.0, 4.0, 7.0)] * 3 + [("same", float(i), float(i), 0.0, 2.0 * i) for i in range(5)] + [("none", None, 1.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "series_id string, a double, b double, c double, y double")
    fits = {r.series_id: r for r in fit_linear(frame, ["a", "b", "c"], target="y").collect()}
    assert sorted(fits) == ["constant", "p", "q", "same"]
    for series in ("p", "q"):
        own = np.array([r[1:] for r in rows if r[0] == series])
        want = np.linalg.lstsq(np.column_stack([np.ones(len(own)), own[:, :3]]), own[:, 3], rcond=None)[0]
        assert [fits[series].intercept, *fits[series].coefficients] == pytest.approx(want.tolist(), rel=1e-9)
    assert fits["constant"].intercept == 7 and fits["constant"].coefficients == [0, 0, 0]
    assert fits["same"].coefficients == pytest.approx([1, 1, 0])
