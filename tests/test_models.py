"""Invariants of the learning, anomaly, attribution, fingerprint and logging jobs, on small
inputs built here (including odd rows)."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from spendlens.operators import isoforest as iso
from spendlens.operators.fingerprint import fingerprint
from spendlens.plans import predictions
from spendlens.sources.tables import SCHEMAS
from tests.test_rules import ramp


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = random.Random(7)
    rows = [("s", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(400)]
    planted = {dt.datetime(2026, 1, 1) + dt.timedelta(hours=i) for i in (50, 150, 250)}
    rows = [(s, t, 12.0, -12.0) if t in planted else (s, t, a, b) for s, t, a, b in rows]
    df = spark.createDataFrame(rows, "series_id string, time_bucket timestamp, a double, b double")
    scored = iso.isolation_forest(df, ["a", "b"], trees=50, sample_size=64, contamination=0.05)
    top = scored.orderBy(F.col("anomaly_score").desc()).limit(3).collect()
    assert {r["time_bucket"] for r in top} == planted
    assert all(r["is_anomaly"] for r in top)
    assert scored.filter("is_anomaly").count() <= 20


def test_fingerprint_ignores_order_and_partitioning_but_sees_changes(spark):
    df = ramp(spark, 50)
    a = fingerprint(df, ["series_id"]).collect()[0]["fingerprint"]
    b = fingerprint(df.orderBy(F.desc("time_bucket")).repartition(7), ["series_id"]).collect()[0]["fingerprint"]
    assert a == b and len(a) == 64
    changed = df.withColumn("cpu_mean", F.when(F.col("cpu_mean") == 12.0, 12.5).otherwise(F.col("cpu_mean")))
    assert fingerprint(changed, ["series_id"]).collect()[0]["fingerprint"] != a
    doubled = df.unionByName(df.limit(1))
    assert fingerprint(doubled, ["series_id"]).collect()[0]["fingerprint"] != a


def test_scoring_log_append_is_idempotent(spark, odd):
    log = tempfile.mkdtemp(prefix="spendlens-log-") + "/log"
    first = predictions.score_requests_batch(spark, odd, log_path=log)
    n = spark.read.parquet(log).count()
    assert n == first.filter("passed").count()
    predictions.score_requests_batch(spark, odd, log_path=log)
    assert spark.read.parquet(log).count() == n


def test_attach_actuals_outcomes_on_made_up_rows(spark):
    t = dt.datetime(2026, 3, 1, 10)
    log = spark.createDataFrame([
        ("a", "s", t, {"estimated_cost_index": 10.0}, (True, [], []), (10.0,), (None, None, None), ("m", "champion", "1"),
         "awaiting_actual"),
        ("b", "s", t, {"estimated_cost_index": 10.0}, (True, [], []), (10.0,), (9.0, 1.0, t), ("m", "champion", "1"),
         "completed")], SCHEMAS["prediction_log"])
    actuals = spark.createDataFrame([
        ("a", 12.0, t + dt.timedelta(hours=2)), ("a", 11.0, t + dt.timedelta(hours=1)), ("a", -1.0, t),
        ("b", 5.0, t), ("zzz", 5.0, t), ("a", float("nan"), t)], SCHEMAS["actual_costs"])
    from spendlens.operators.predlog import attach_actuals
    out = {(r["prediction_id"], r["actual_next_hour_cost"]): r for r in attach_actuals(log, actuals).collect()
           if r["actual_next_hour_cost"] == r["actual_next_hour_cost"]}
    assert out[("a", 11.0)]["outcome"] == "applied" and out[("a", 11.0)]["absolute_error"] == 1.0
    assert out[("a", 12.0)]["outcome"] == "duplicate"
    assert out[("a", -1.0)]["outcome"] == "invalid_actual"
    assert out[("b", 5.0)]["outcome"] == "not_awaiting"
    assert out[("zzz", 5.0)]["outcome"] == "unknown_id"


def _conditional(tree, x, subset, j=0):
    """E[f(x) | x_S] with the tree's covers: the brute-force definition behind Tree SHAP."""
    if tree["left"][j] < 0:
        return tree["value"][j]
    f = tree["feature"][j]
    left, right = tree["left"][j], tree["right"][j]
    if f in subset:
        return _conditional(tree, x, subset, left if x[f] <= tree["threshold"][j] else right)
    c = tree["cover"]
    return (c[left] * _conditional(tree, x, subset, left) + c[right] * _conditional(tree, x, subset, right)) / c[j]


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    import numpy as np

    from spendlens.operators.quantiles import exact_quantiles
    rng = random.Random(5)
    # Made-up values: one group holds most rows and many exact ties; a null group; a single value.
    rows = [("hot", rng.choice([0.0, 0.0, 1.5, rng.random() * 10])) for _ in range(5000)]
    rows += [(None, float(i)) for i in range(6)] + [("single", 7.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    qs = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(qs))] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g in ("hot", None, "single"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g] == pytest.approx(list(np.quantile(values, qs)))


def test_exact_quantiles_send_a_common_value_once_per_task(spark, monkeypatch):
    from spendlens.operators import quantiles
    stored = []
    keep = quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    # Made-up values: four of five are equal.
    df = spark.range(20_000).selectExpr("if(id % 5 = 0, id, 3600) AS v")
    got = quantiles.exact_quantiles(df, [], "v", [0.05, 0.5, 0.95]).first()
    values = sorted(i if i % 5 == 0 else 3600 for i in range(20_000))
    assert list(got) == pytest.approx([values[int(q * 19_999)] + (q * 19_999) % 1 * (values[int(q * 19_999) + 1] - values[int(q * 19_999)])
                                       for q in (0.05, 0.5, 0.95)])
    assert stored[0].where("_v = 3600").count() == 1


def test_trees_of_a_series_grow_in_tasks_of_their_own(spark):
    rows = spark.range(40).selectExpr("string(id % 2) as series_id", "timestamp_seconds(id * 3600) as time_bucket", "double(id) as x")
    plan = iso.isolation_forest(rows, ["x"], trees=8)._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(series_id" in line and "tree" in line for line in plan.splitlines())


def test_isolation_trees_grown_together_split_their_samples():
    x = np.random.default_rng(3).normal(size=(500, 3)).round(1)
    feature, threshold, left, length = forest = iso.grow_trees(x, 20, 64, 6, np.random.default_rng(4))
    slow = np.zeros(len(x))
    for r, row in enumerate(x):
        for at in range(20):
            while left[at] != at:
                at = left[at] + (row[feature[at]] >= threshold[at])
            slow[r] += length[at]
    assert iso.path_lengths(x, forest, 20, 6) == pytest.approx(slow)
    assert len(left) == 20 + 2 * np.isfinite(threshold).sum() and length.max() <= 6 + iso.average_path(59)
    same = iso.grow_trees(np.ones((9, 2)), 5, 64, 6, np.random.default_rng(4))
    assert len(same[0]) == 5 and same[3] == pytest.approx(iso.average_path(np.full(5, 9)))


def test_contrast_covers_normal_and_flagged_hours(spark, monkeypatch):
    from spendlens.plans import learning as jobs

    monkeypatch.setattr(jobs, "hourly", lambda *_: ramp(spark, 60))
    flagged = {r.time_bucket for r in jobs.isolation_forest_scan(spark, "").collect() if r.is_anomaly}
    cpu = {r.time_bucket: r.cpu_mean for r in ramp(spark, 60).collect()}
    found = {(r.group, r.feature): r for r in jobs.anomaly_contrast(spark, "").collect()}
    assert len(found) == 14 and 0 < len(flagged) <= 3
    for group, hours in (("anomaly", flagged), ("normal", cpu.keys() - flagged)):
        values, r = [cpu[h] for h in hours], found[group, "cpu_mean"]
        assert (r.rows, r.min, r.max) == (len(values), min(values), max(values))
        assert (r["mean"], r.median) == (pytest.approx(np.mean(values)), pytest.approx(np.median(values)))
