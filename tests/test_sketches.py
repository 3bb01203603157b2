"""Quantiles and distinct counts from stored daily sketches, against the charges themselves."""

import datetime as dt
import random

from pyspark.sql import functions as F

from spendlens.operators import billing


def test_trailing_quantiles_within_the_rank_error(spark):
    rng = random.Random(1)
    day = dt.date(2026, 3, 1)
    # Made-up charges: a busy service, one with pauses, and rows that don't count.
    rows = [("USD", "busy", day + dt.timedelta(rng.randrange(45)), rng.choice([1.0, round(rng.lognormvariate(0, 2), 4)])) for _ in range(60_000)]
    rows += [("USD", "rare", day + dt.timedelta(d), float(d + 1)) for d in (0, 1, 29, 30, 44)]
    rows += [("EUR", "busy", day, 5.0), ("USD", "busy", None, 9.0), ("USD", "busy", day, -9.0), ("USD", "busy", day, None)]
    frame = spark.createDataFrame(rows, "BillingCurrency string, ServiceName string, ChargeDate date, BilledCost double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    found = billing.trailing_quantiles(billing.daily_cost_sketches(frame), qs).collect()
    good = [r for r in rows if r[2] and r[3] and r[3] > 0]
    assert len(found) == len({r[:3] for r in good}) == 45 + 5 + 1
    for r in found:
        costs = sorted(c for cur, s, d, c in good if (cur, s) == (r.BillingCurrency, r.ServiceName) and 0 <= (r.ChargeDate - d).days < 30)
        n = len(costs)
        assert r.charge_count == n and r.p50 <= r.p90 <= r.p99
        for name, q in qs.items():
            first, last = costs.index(r[name]) + 1, n - costs[::-1].index(r[name])
            assert max(first - q * n, q * n - last, 0) <= max(1, 0.01 * n)


def test_turnover_of_many_resources(spark):
    on = lambda d, low, high: spark.range(low, high).select(F.lit(d).cast("date").alias("ChargeDate"), F.lit("s").alias("ServiceName"), F.col("id").cast("string").alias("ResourceId"))
    charges = on("2026-03-01", 0, 60_000).unionByName(on("2026-03-02", 40_000, 120_000))
    rows = {r.ChargeDate.day: r[2:] for r in billing.resource_turnover(billing.daily_resource_sketches(charges), F.lit("2026-03-03").cast("date")).collect()}
    for day, exact in {1: (60_000, 0, 0), 2: (60_000, 20_000, 40_000), 3: (0, 0, 80_000)}.items():
        assert all(abs(a - b) <= 0.05 * 120_000 for a, b in zip(rows[day], exact))
